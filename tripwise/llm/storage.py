"""Tables that a job writes between its steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.session import shared_dir

FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Holds one of the session's settings at ``value`` for the jobs that run within."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class Workspace:
    """A fresh folder in the cluster's shared folder for one run's intermediate tables.

    Writing a step's result and reading it back cuts lineage: when an executor is
    lost, later steps reread files instead of repeating all earlier work, and
    every later use of the table costs a scan only.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/tripwise-{job}-{uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, table: DataFrame, name: str, partition_by: list[str] | None = None, rows_per_file: int = 0,
             frees_shuffles: bool = False) -> DataFrame:
        """Write ``table`` once and return it as read back (also when it has no rows).

        0 rows a file means no limit. ``frees_shuffles`` removes the step's shuffle files as soon as it is written.
        """
        before = self.spark.conf.get(FREES_SHUFFLES)
        self.spark.conf.set(FREES_SHUFFLES, str(frees_shuffles or before == "true").lower())
        try:
            table.write.option("maxRecordsPerFile", rows_per_file).parquet(
                self.path(name), partitionBy=partition_by, compression="zstd")
        finally:
            self.spark.conf.set(FREES_SHUFFLES, before)
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table of this workspace that no later step reads."""
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        jvm_path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(jvm_path, True)


def numbered(table: DataFrame, name: str) -> DataFrame:
    """``table``, which is read from stored files, with each row's place in it as ``name`` (long): by file, then
    within the file.

    Every scan gives a row the same number, however the files are split among tasks and whatever cores there are.
    """
    files = sorted(r.file_path for r in table.select("_metadata.file_path").distinct().collect())
    starts = table.sparkSession.createDataFrame([(path, i << 40) for i, path in enumerate(files)], "_file string, _start long")
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    return placed.join(F.broadcast(starts), "_file").select(
        *[F.col(f"`{c}`") for c in table.columns], (F.col("_start") + F.col("_at")).alias(name))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
