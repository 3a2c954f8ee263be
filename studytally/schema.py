"""Column names, declared schemas and fixed values shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Learner column: every per-learner report groups by it.
LEARNER = ("user_id",)

# Tag stored when the form left the tag empty.
NONE_TAG = "none"
# Tag that the hierarchy and cumulative reports leave out.
SPECIAL_TAG = "special case"

# Header of the semicolon CSV files that learners upload and export.
CSV_COLUMNS = ("date", "activity", "time", "tag", "comment")
CSV_HEADER = ";".join(CSV_COLUMNS)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("activity", T.StringType()),
        T.StructField("minutes", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("activity", T.StringType()),
        T.StructField("minutes", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)

LEARNER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("study_language", T.StringType()),
        T.StructField("daily_target_minutes", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

_TEXT_LIST = T.ArrayType(T.StringType())
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("date_min", T.DateType()),
        T.StructField("date_max", T.DateType()),
        T.StructField("include_activities", _TEXT_LIST),
        T.StructField("include_tags", _TEXT_LIST),
        T.StructField("exclude_activities", _TEXT_LIST),
        T.StructField("exclude_tags", _TEXT_LIST),
    ]
)

PRESET_SCHEMA = T.StructType(
    [
        T.StructField("preset_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("offered", T.BooleanType()),
        T.StructField("sort_order", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "log_entries": LOG_SCHEMA,
    "csv_uploads": UPLOAD_SCHEMA,
    "entry_submissions": SUBMISSION_SCHEMA,
    "learners": LEARNER_SCHEMA,
    "report_requests": REQUEST_SCHEMA,
    "category_presets": PRESET_SCHEMA,
}
