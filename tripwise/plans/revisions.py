"""Stored trips and monthly KPIs whose feed files may be published again with corrections.

Every arrival of files is a version. A file's rows are stored under ``version`` and
``source_file`` and never changed again; a log then names the version of each file, and
readers take the latest one. Writing a line of the log is thus the one step that replaces
all earlier rows of a file, also when the new file has fewer rows or none:

* stopped before the log is written, readers still see the old rows, and running the same
  version again overwrites what the stopped run had written;
* running a finished version again writes the same rows and the same log lines.

The monthly KPIs are kept as sums per file and month next to the trips, so that a revision
recomputes only the months that its files touch, before or after, and any earlier version's
figures can still be worked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.config import DEFAULT, JobConfig
from tripwise.functions.joins import bounded_broadcast
from tripwise.operators import quality
from tripwise.plans.incremental import INGEST_SCHEMA, KPI_SCHEMA, PARTIAL_SCHEMA, kpi_partials, merge_partials
from tripwise.schema import TRIP_COLUMNS
from tripwise.sources.feeds import unified_trips
from tripwise.sources.outputs import read_if_stored

_VERSION = T.StructField("version", T.LongType())
LOG_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), _VERSION])
KPI_COLUMNS = ["total_trips", "total_revenue", "congestion_revenue", "avg_distance", "avg_duration_minutes"]


def _versioned(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, _VERSION])


def _replace_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows``, replacing only the partitions that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _current(spark: SparkSession, table: str, part: str, schema: T.StructType, version: int | None) -> DataFrame:
    """Rows of ``part`` that belong to each file's latest logged version, or its latest up to ``version``."""
    log = read_if_stored(spark, f"{table}/_log", LOG_SCHEMA)
    if version is not None:
        log = log.where(F.col("version") <= version)
    latest = bounded_broadcast(log.groupBy("source_file").agg(F.max("version").alias("version")))
    return read_if_stored(spark, f"{table}/{part}", _versioned(schema)).join(latest, ["source_file", "version"], "left_semi")


def stored_trips(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """Unified trips with ``source_file``, as they are now or were after ``version``."""
    return _current(spark, table, "trips", INGEST_SCHEMA, version).select(*TRIP_COLUMNS, "source_file")


def stored_kpis(spark: SparkSession, table: str) -> DataFrame:
    """The stored monthly KPIs. A month that lost all its trips is stored with none, and left out here."""
    return read_if_stored(spark, f"{table}/kpis", KPI_SCHEMA).where("total_trips > 0").select("month", *KPI_COLUMNS)


def store_files(spark: SparkSession, yellow: DataFrame, green: DataFrame, files: list[str], table: str, version: int,
                cfg: JobConfig = DEFAULT) -> None:
    """Store the rows of ``files`` as ``version``; readers do not see them yet."""
    arrived = F.col("source_file").isin(files)
    trips = unified_trips(yellow.where(arrived), green.where(arrived), keep=("source_file",))
    _replace_parts(trips.withColumn("version", F.lit(version).cast("long")), f"{table}/trips", "version", "source_file")
    stored = read_if_stored(spark, f"{table}/trips", _versioned(INGEST_SCHEMA)).where(
        (F.col("version") == version) & arrived)
    clean = quality.clean_trips(quality.prepared_trips(stored, cfg.clean_since_year), cfg.max_mph, cfg.min_minutes,
                                cfg.short_fare)
    _replace_parts(kpi_partials(clean).withColumn("version", F.lit(version).cast("long")), f"{table}/partials",
                   "version", "source_file")


def publish_files(spark: SparkSession, files: list[str], table: str, version: int) -> None:
    """Make ``version`` the one that readers of ``files`` see, instead of all earlier rows."""
    spark.createDataFrame([(name, version) for name in files], LOG_SCHEMA).write.mode("append").parquet(f"{table}/_log")


def refresh_kpis(spark: SparkSession, files: list[str], table: str) -> None:
    """Recompute the stored KPIs of every month in which some version of ``files`` holds clean trips."""
    every = read_if_stored(spark, f"{table}/partials", _versioned(PARTIAL_SCHEMA))
    months = every.where(F.col("source_file").isin(files)).select("month").distinct()
    kpis = months.join(merge_partials(_current(spark, table, "partials", PARTIAL_SCHEMA, None)), "month", "left")
    _replace_parts(kpis.withColumn("total_trips", F.coalesce("total_trips", F.lit(0))), f"{table}/kpis", "month")


def apply_files(spark: SparkSession, yellow: DataFrame, green: DataFrame, files: list[str], table: str, version: int,
                cfg: JobConfig = DEFAULT) -> DataFrame:
    """Store arrived ``files``, replacing all their earlier rows, and bring the KPIs up to date.

    ``version`` numbers the arrival, later ones higher. A run that was stopped is finished by
    calling this again with the same arguments. Returns :func:`revision_report`.
    """
    store_files(spark, yellow, green, files, table, version, cfg)
    publish_files(spark, files, table, version)
    refresh_kpis(spark, files, table)
    return revision_report(spark, files, table, version)


def revision_report(spark: SparkSession, files: list[str], table: str, version: int) -> DataFrame:
    """Per pickup month with clean trips in the files of ``version``: trips and surcharge revenue before and after."""
    months = read_if_stored(spark, f"{table}/partials", _versioned(PARTIAL_SCHEMA)).where(
        (F.col("version") == version) & F.col("source_file").isin(files)).select("month").distinct()
    report = months
    for name, last in (("before", version - 1), ("after", version)):
        kpis = merge_partials(_current(spark, table, "partials", PARTIAL_SCHEMA, last))
        report = report.join(kpis.select("month", F.col("total_trips").alias(f"trips_{name}"),
                                         F.col("congestion_revenue").alias(f"congestion_revenue_{name}")), "month", "left")
    return report.select("month", *[F.coalesce(f"trips_{x}", F.lit(0)).alias(f"trips_{x}") for x in ("before", "after")],
                         "congestion_revenue_before", "congestion_revenue_after")


def kpi_versions(clean: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of the monthly KPIs, with the time during which it applied.

    ``clean`` carries ``source_file``; a file lands with its earliest copy in ``landed``, and
    files that are not listed are left out. A month gets a new version when files with
    clean trips of it land; its figures cover all such files landed until then. Returns
    ``month, version`` (from 1), ``valid_from, valid_to`` (null for the latest) and the KPIs.
    """
    landing = landed.groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("valid_from"))
    parts = kpi_partials(clean).join(landing, "source_file")
    moments = parts.select("month", "valid_from").distinct()
    # a month has at most one version per file, so this grows with files, not with trips
    until = moments.join(parts.withColumnRenamed("valid_from", "landed_at"), "month").where("landed_at <= valid_from")
    figures = merge_partials(until.withColumn("month", F.struct("month", "valid_from"))).select(
        "month.month", "month.valid_from", *KPI_COLUMNS)
    return figures.select(
        "month", F.expr("row_number() over (partition by month order by valid_from)").alias("version"), "valid_from",
        F.expr("lead(valid_from) over (partition by month order by valid_from)").alias("valid_to"), *KPI_COLUMNS)
