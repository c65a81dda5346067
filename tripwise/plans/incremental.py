"""Incremental jobs: appending landed feed files, and keeping monthly KPIs current.

Both jobs process feed files (the distinct ``source_file`` values) in landing
order, a batch at a time, and may be stopped and restarted at any point:

* Every stored table is partitioned by ``source_file`` and written with dynamic
  partition overwrite, so writing a file's rows again replaces them instead of
  adding a second copy.
* A done-log records a batch's files only after its rows are written. Restarts
  skip logged files; a file written but not yet logged is simply written again.
* Readers take only logged files, so a batch interrupted mid-write is never seen.

The file list is the landing manifest (one row per file), the only thing
collected to the driver; trip rows are never collected. A batch selects its
files with a ``source_file IN (...)`` filter; with the landed feeds stored
partitioned by ``source_file`` (or as one Parquet file per month, read by
path) that filter prunes the scan to the batch's files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.config import DEFAULT, JobConfig
from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast
from tripwise.operators import quality
from tripwise.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripwise.sources.feeds import unified_trips
from tripwise.sources.outputs import read_if_stored

LOG_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("batch", T.LongType())])


def state_name(root: str) -> str:
    """A stable folder name for the state that belongs to one input location."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]


def file_order(yellow: DataFrame, green: DataFrame, landed: DataFrame) -> list[str]:
    """Feed files in landing order (earliest copy; ties and unlisted files by name)."""
    files = (yellow.select("source_file").distinct()
             .unionByName(green.select("source_file").distinct()).distinct())
    first = landed.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    ordered = (files.join(first, "source_file", "left")
               .orderBy(F.col("landed_at").asc_nulls_last(), "source_file"))
    return [r.source_file for r in ordered.collect()]


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_if_stored(spark, path, LOG_SCHEMA)


def _done_files(spark: SparkSession, path: str) -> set[str]:
    return {r.source_file for r in _read_log(spark, path).select("source_file").distinct().collect()}


def _batches(pending: list[str], size: int):
    for i in range(0, len(pending), max(1, size)):
        yield pending[i:i + max(1, size)]


def _write_files(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(path))


def _log(spark: SparkSession, path: str, files: list[str], batch: int) -> None:
    spark.createDataFrame([(f, batch) for f in files], LOG_SCHEMA).write.mode("append").parquet(path)


INGEST_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def ingest_batch(yellow: DataFrame, green: DataFrame, files: list[str], table: str) -> None:
    """Write the rows of ``files`` into the unified table, replacing any earlier copy of them."""
    rows = unified_trips(yellow.where(F.col("source_file").isin(files)),
                         green.where(F.col("source_file").isin(files)), keep=("source_file",))
    _write_files(rows, f"{table}/data")


def ingest_feed_files(spark: SparkSession, yellow: DataFrame, green: DataFrame, landed: DataFrame,
                      table: str, batch_size: int = 4, max_batches: int | None = None) -> DataFrame:
    """Append pending feed files to the unified table at ``table``; return the committed rows.

    ``max_batches`` stops the run early (as an interrupted run would); calling
    again resumes with the first file not yet logged.
    """
    log = f"{table}/_done"
    done = _done_files(spark, log)
    pending = [f for f in file_order(yellow, green, landed) if f not in done]
    next_batch = _read_log(spark, log).agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    for i, files in enumerate(_batches(pending, batch_size)):
        if max_batches is not None and i >= max_batches:
            break
        ingest_batch(yellow, green, files, table)
        _log(spark, log, files, next_batch + i)
    return committed_rows(spark, table)


def committed_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows of logged files only; a partially written batch stays invisible."""
    log = _read_log(spark, f"{table}/_done").select("source_file").distinct()
    data = read_if_stored(spark, f"{table}/data", INGEST_SCHEMA)
    return data.join(bounded_broadcast(log), "source_file", "left_semi").select(*TRIP_COLUMNS, "source_file")


# Mergeable per-(file, month) partial sums of the monthly KPIs.
PARTIAL_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("sum_total", T.DoubleType()), T.StructField("sum_surcharge", T.DoubleType()),
    T.StructField("sum_distance", T.DoubleType()), T.StructField("n_distance", T.LongType()),
    T.StructField("sum_minutes", T.DoubleType()), T.StructField("n_minutes", T.LongType()),
    T.StructField("source_file", T.StringType()),
])
KPI_SCHEMA = T.StructType([
    T.StructField("total_trips", T.LongType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("congestion_revenue", T.DoubleType()), T.StructField("avg_distance", T.DoubleType()),
    T.StructField("avg_duration_minutes", T.DoubleType()), T.StructField("month", T.DateType()),
])


def kpi_partials(clean: DataFrame) -> DataFrame:
    """Per source file and pickup month: counts and sums from which monthly KPIs merge."""
    minutes = X.duration_minutes(X.trip_seconds())
    return (clean.groupBy("source_file", X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("sum_total"),
                 F.sum("congestion_surcharge").alias("sum_surcharge"),
                 F.sum("trip_distance").alias("sum_distance"), F.count("trip_distance").alias("n_distance"),
                 F.sum(minutes).alias("sum_minutes"), F.count(minutes).alias("n_minutes"))
            .select(*[f.name for f in PARTIAL_SCHEMA.fields]))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Monthly KPIs from partials; sums over only nulls stay null, as in a direct aggregate."""
    return (partials.groupBy("month")
            .agg(F.sum("n").alias("total_trips"), F.sum("sum_total").alias("total_revenue"),
                 F.sum("sum_surcharge").alias("congestion_revenue"),
                 F.try_divide(F.sum("sum_distance"), F.sum("n_distance")).alias("avg_distance"),
                 F.try_divide(F.sum("sum_minutes"), F.sum("n_minutes")).alias("avg_duration_minutes"))
            .select(*[f.name for f in KPI_SCHEMA.fields]))


def merge_kpi_batch(spark: SparkSession, yellow: DataFrame, green: DataFrame, files: list[str], table: str,
                    cfg: JobConfig = DEFAULT) -> None:
    """Store the partials of ``files`` and rewrite the KPI rows of the months they touch.

    Months are recomputed from the partials of logged files plus this batch's
    files, so replaying a batch writes the same partials and the same months.
    """
    parts, kpis, log = f"{table}/partials", f"{table}/kpis", f"{table}/_done"
    unified = unified_trips(yellow.where(F.col("source_file").isin(files)),
                            green.where(F.col("source_file").isin(files)), keep=("source_file",),
                            where=X.since_year("pickup_time", cfg.clean_since_year))
    clean = quality.clean_trips(quality.with_trip_metrics(unified), cfg.max_mph, cfg.min_minutes, cfg.short_fare)
    _write_files(kpi_partials(clean), parts)
    stored = spark.read.schema(PARTIAL_SCHEMA).parquet(parts)
    touched = stored.where(F.col("source_file").isin(files)).select("month").distinct()
    logged = _read_log(spark, log).select("source_file").unionByName(
        spark.createDataFrame([(f,) for f in files], "source_file string"))
    merged = merge_partials(stored.join(bounded_broadcast(logged), "source_file", "left_semi")
                            .join(touched, "month", "left_semi"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(kpis))


def stored_kpis(spark: SparkSession, table: str) -> DataFrame:
    return read_if_stored(spark, f"{table}/kpis", KPI_SCHEMA).select(
        "month", "total_trips", "total_revenue", "congestion_revenue", "avg_distance", "avg_duration_minutes")


def upsert_monthly_kpis(spark: SparkSession, yellow: DataFrame, green: DataFrame, landed: DataFrame,
                        table: str, cfg: JobConfig = DEFAULT, batch_size: int = 4,
                        max_batches: int | None = None) -> DataFrame:
    """Merge each batch's recomputed months into the stored monthly KPI table.

    A batch stores its files' partial sums (replacing any earlier copy of those
    files), then recomputes only the months those files touch from all partials
    received so far and overwrites just those month partitions of the KPI table.
    Replaying a batch rewrites identical partials and months, so it is harmless.
    """
    log = f"{table}/_done"
    done = _done_files(spark, log)
    pending = [f for f in file_order(yellow, green, landed) if f not in done]
    next_batch = _read_log(spark, log).agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    for i, files in enumerate(_batches(pending, batch_size)):
        if max_batches is not None and i >= max_batches:
            break
        merge_kpi_batch(spark, yellow, green, files, table, cfg)
        _log(spark, log, files, next_batch + i)
    return stored_kpis(spark, table)
