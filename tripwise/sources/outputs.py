"""Stored tables: every job output is a Parquet folder that each run replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def output_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_output(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                 compact: bool = True) -> str:
    """Write ``df`` as ``<root>/<name>``, replacing the previous run's table entirely.

    A partitioned write is rebalanced on the partition columns first (an
    optimized write): adaptive execution splits large partitions and merges
    small ones, so each partition folder gets a few well-sized files rather than
    one small file from every task that held some of its rows, at the price of
    shuffling the rows once. ``compact=False`` keeps the input's task layout,
    which suits inputs already laid out by the partition columns.
    """
    path = output_path(root, name)
    if partition_by and compact:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_output(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reload a stored table. A partitioned table without rows has no file that tells its
    columns, so pass ``schema`` where the table may be empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(output_path(root, name))


def write_split(df: DataFrame, root: str, name: str, label: str, partition_by: list[str] | None = None) -> None:
    """Write one DataFrame as several tables in a single pass, one per value of ``label``.

    Rows land in ``<root>/<name>/<label>=<value>/``, and each such folder is a
    table of its own (partitioned by ``partition_by``), so splitting one scan
    into several outputs reads the input once. Read a table with :func:`read_split`.
    """
    write_output(df, root, name, [label, *(partition_by or [])])


def split_path(root: str, name: str, label: str, value: str) -> str:
    return f"{output_path(root, name)}/{label}={value}"


def read_split(spark: SparkSession, root: str, name: str, label: str, value: str,
               schema: StructType) -> DataFrame:
    """One table of a split write, read with ``schema``; empty when no row carried ``value``."""
    return read_if_stored(spark, split_path(root, name, label, value), schema)


def read_if_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if there is no such folder yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
