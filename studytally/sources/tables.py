"""Reading the stored tables with their declared schemas.

Every table is read with an explicit schema, never an inferred one, so an
empty or missing partition cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studytally.schema import LOG_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log of every learner."""
    return read_table(spark, tables_dir, "log_entries")


def open_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open the log stored at ``path``, creating an empty one when it is missing.

    The create step writes with mode ``ignore``: it does nothing when the
    location exists, so opening never touches a stored log, and a second open
    of a freshly created log reads it back empty.  Rows are returned exactly
    as stored; nothing is validated on load.
    """
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").format(fmt).save(path)
    return spark.read.schema(LOG_SCHEMA).format(fmt).load(path)
