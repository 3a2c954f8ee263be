"""Log files of any size, read by many tasks although quoted fields hold line breaks.

Whether a line break ends a record depends on the quotes before it, from the start of the file. Each block of a file is first
counted on its own: an odd number of quotes turns "outside a field" into "inside one" for all that follows.
From the counts of the blocks before it, every block then knows how it begins, and its task splits it
into records alone. Only records that cross the edge of a block are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studytally.functions.timeparts import parse_ts
from studytally.sources.csv_log import CSV_FILE_SCHEMA, CSV_OPTIONS

#: What a piece of text is: a whole record, the end of one that began in an earlier block, the start of one that goes on.
WHOLE, END, START = 0, 1, 2

PIECES = "file string, block long, kind int, text string"


def _whole_size(spark: SparkSession) -> int:
    """Files of up to so many bytes are one block each: Spark cuts no file into blocks smaller than this."""
    sizes = (re.match(r"(\d+)([kmgtp]?)", spark.conf.get(f"spark.sql.files.{name}").lower()) for name in ("maxPartitionBytes", "openCostInBytes"))
    return min(int(size[1]) * 1024 ** " kmgtp".index(size[2] or " ") for size in sizes)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files with the ``file``, its ``size`` and the start of the ``block`` that one task reads."""
    text = spark.read.schema("text string").option("lineSep", "\n").text(path)
    return text.select("text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"))


def block_starts(lines: DataFrame) -> DataFrame:
    """``file``, ``block``, ``inside`` and ``open``: whether each block begins and ends within quotes."""
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    odd = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd"))
    so_far = F.sum("odd").over(Window.partitionBy("file").orderBy("block"))
    return odd.select("file", "block", ((so_far - F.col("odd")) % 2 == 1).alias("inside"), (so_far % 2 == 1).alias("open"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and parts of records of the lines of whole blocks, in order."""
    at: tuple | None = None
    held: list[str] = []
    inside = continued = False
    for batch in batches:
        out: list[tuple] = []
        for text, file, block, begins_inside in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (file, block) != at:
                if held:
                    out.append((*at, END if continued else START, "\n".join(held)))
                    held = []
                at, inside = (file, block), begins_inside
                continued = inside
                if not block:
                    continue
            held.append(text)
            inside ^= text.count('"') % 2 == 1
            if not inside:
                out.append((*at, END if continued else WHOLE, "\n".join(held)))
                held, continued = [], False
        if out:
            yield _batch(out)
    if held:
        yield _batch([(*at, END if continued else START, "\n".join(held))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["file", "block", "kind", "text"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``record``: the text of every record below ``path``, without headers and blank lines.

    The first line of a file is its header. Records end in LF or CRLF; a field with a quote or a line break is quoted as a whole.
    Files are read once for their records, and those that may have several blocks once before to count quotes. The
    blocks at whose edges a record is open go through Python a second time. Nothing but a row per block and the records cut by an edge is shuffled.
    """
    lines = _lines(spark, path)
    large = lines.where(F.col("size") > _whole_size(spark))
    starts = block_starts(large)
    inside = F.broadcast(starts.where("inside").select("file", "block", "inside"))
    marked = lines.join(inside, ["file", "block"], "left").select("text", "file", "block", F.coalesce("inside", F.lit(False)).alias("inside"))
    whole = marked.mapInArrow(_pieces, PIECES).where(F.col("kind") == WHOLE).select("file", F.col("text").alias("record"))

    edges = F.broadcast(starts.where("inside OR open").select("file", "block", "inside"))
    cut = large.join(edges, ["file", "block"]).select("text", "file", "block", "inside").mapInArrow(_pieces, PIECES).where(F.col("kind") != WHOLE)
    # A record is its start and all ends up to the next start.
    place = Window.partitionBy("file").orderBy("block", "kind")
    parts = cut.withColumn("nth", F.count_if(F.col("kind") == START).over(place))
    joined = parts.groupBy("file", "nth").agg(F.sort_array(F.collect_list(F.struct("block", "kind", "text"))).alias("parts"))
    return whole.unionByName(joined.select("file", F.array_join("parts.text", "\n").alias("record"))).select("file", F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def read_large_log_csv(spark: SparkSession, path: str, with_learner: bool = False) -> DataFrame:
    """Read semicolon log CSV files with the fixed schema, each by as many tasks as it has blocks.

    Gives the same rows as :func:`studytally.sources.csv_log.read_log_csv`, but line breaks within quotes stay as they are
    written also in files whose lines end in CRLF. An unreadable field fails the read. With ``with_learner``
    the ``user_id=<id>`` folders of an export give the ``user_id`` column.
    """
    schema = T.StructType([T.StructField("date", T.StringType()), *CSV_FILE_SCHEMA.fields[1:]])
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"} | {"mode": "FAILFAST"}
    learner = [F.regexp_extract("file", r"/user_id=(\d+)/[^/]*\z", 1).cast("bigint").alias("user_id")] if with_learner else []
    fields = read_records(spark, path).select(*learner, F.from_csv("record", schema.simpleString()[7:-1].replace(":", " "), options).alias("f"))
    return fields.select(*(["user_id"] if with_learner else []), parse_ts("f.date").alias("ts"), "f.activity", F.col("f.time").alias("minutes"), "f.tag", "f.comment")
