"""Structured Streaming jobs over arriving feed files.

All jobs run with a checkpoint folder, so a stopped job restarts where it left
off: file sinks commit each micro-batch exactly once through their metadata log,
and aggregate sinks are written by ``foreachBatch`` in a way that replaying a
micro-batch rewrites the same result. By default a job uses the ``availableNow``
trigger, which processes everything that has arrived and stops; pass
``trigger={"processingTime": "5 minutes"}`` to keep it running, in which case the
call returns when the query is stopped.

Pickup times are wall-clock ``timestamp_ntz`` values, which ``withWatermark``
does not accept, and no row may be dropped for lateness; aggregates therefore
keep state for every key. Keys are months or hours, so the state stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripwise.config import DEFAULT, JobConfig
from tripwise.functions import exprs as X
from tripwise.operators import audit, quality, zones
from tripwise.operators.reports import monthly_kpis
from tripwise.schema import CLEAN_COLUMNS, FLEETS
from tripwise.sources.feeds import normalize_feed
from tripwise.streaming.sources import feed_stream, unified_stream


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A sink's table, or an empty one when no micro-batch has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


CATCH_UP = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _prepared_stream(spark, paths, cfg: JobConfig, files_per_trigger, keep=()):
    trips = unified_stream(spark, paths, keep, files_per_trigger)
    return quality.with_trip_metrics(quality.since_year(trips, cfg.clean_since_year))


def stream_clean_trips(spark: SparkSession, paths: dict[str, str], out: str, checkpoint: str,
                       cfg: JobConfig = DEFAULT, files_per_trigger: int | None = 4, trigger: dict | None = None) -> DataFrame:
    """Append clean rows to ``out/clean_trips`` and ghost rows to ``out/audit_log`` as files arrive.

    Two queries share the source definition; each has its own checkpoint and a
    Parquet file sink partitioned by pickup month, which commits every
    micro-batch exactly once. Returns the clean table read back.
    """
    prepared = _prepared_stream(spark, paths, cfg, files_per_trigger)
    rule = quality.is_ghost(cfg.max_mph, cfg.min_minutes, cfg.short_fare)
    schema, queries = None, []
    for name, cond in (("clean_trips", ~rule), ("audit_log", rule)):
        rows = prepared.where(cond).withColumn("month", X.month_start())
        schema = rows.schema
        queries.append(rows.writeStream.format("parquet").partitionBy("month")
                       .option("checkpointLocation", f"{checkpoint}/{name}")
                       .trigger(**(trigger or CATCH_UP))
                       .start(f"{out}/{name}"))
    for q in queries:
        _run(q)
    return _read_or_empty(spark, f"{out}/clean_trips", schema).select(*CLEAN_COLUMNS)


def _upsert_months(path: str):
    """foreachBatch writer: replace the month partitions present in the micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(path))
    return write


def _replace_table(path: str):
    """foreachBatch writer for complete-mode results: replace the whole table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


KPI_COLUMNS = ["month", "total_trips", "total_revenue", "congestion_revenue", "avg_distance",
               "avg_duration_minutes"]


def stream_monthly_kpis(spark: SparkSession, paths: dict[str, str], out: str, checkpoint: str,
                        cfg: JobConfig = DEFAULT, files_per_trigger: int | None = 4, trigger: dict | None = None) -> DataFrame:
    """Monthly KPIs by a streaming aggregation; each micro-batch upserts the months it touched.

    Update mode emits a touched month with its full running aggregate, and the
    writer overwrites exactly that month's partition, so late rows update earlier
    months and a replayed micro-batch writes the same values again.
    """
    prepared = _prepared_stream(spark, paths, cfg, files_per_trigger)
    clean = prepared.where(~quality.is_ghost(cfg.max_mph, cfg.min_minutes, cfg.short_fare))
    kpis = monthly_kpis(clean)
    q = (kpis.writeStream.outputMode("update")
         .foreachBatch(_upsert_months(f"{out}/monthly_kpis"))
         .option("checkpointLocation", f"{checkpoint}/monthly_kpis")
         .trigger(**(trigger or CATCH_UP)).start())
    _run(q)
    return _read_or_empty(spark, f"{out}/monthly_kpis", kpis.schema).select(*KPI_COLUMNS)


def _entering_stream(spark, paths, zone: DataFrame, cfg: JobConfig, files_per_trigger):
    prepared = _prepared_stream(spark, paths, cfg, files_per_trigger)
    clean = prepared.where(~quality.is_ghost(cfg.max_mph, cfg.min_minutes, cfg.short_fare))
    return zones.entering_zone(quality.since_year(clean, cfg.audit_since_year), zone)


def stream_leakage_counts(spark: SparkSession, paths: dict[str, str], zone: DataFrame, out: str,
                          checkpoint: str, cfg: JobConfig = DEFAULT,
                          files_per_trigger: int | None = 4, trigger: dict | None = None) -> DataFrame:
    """Running monthly entering, compliant and leaking counts (stream-static joins to the zone)."""
    entering = _entering_stream(spark, paths, zone, cfg, files_per_trigger)
    counts = (entering.groupBy(X.month_start().alias("month"))
              .agg(F.count(F.lit(1)).alias("entering"), X.count_if(audit.paid()).alias("compliant"),
                   X.count_if(audit.leaking()).alias("leaking")))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(_upsert_months(f"{out}/leakage_counts"))
         .option("checkpointLocation", f"{checkpoint}/leakage_counts")
         .trigger(**(trigger or CATCH_UP)).start())
    _run(q)
    return _read_or_empty(spark, f"{out}/leakage_counts", counts.schema).select(
        "month", "entering", "compliant", "leaking")


def stream_hourly_zone_entries(spark: SparkSession, paths: dict[str, str], zone: DataFrame, out: str,
                               checkpoint: str, cfg: JobConfig = DEFAULT,
                               files_per_trigger: int | None = 4, trigger: dict | None = None) -> DataFrame:
    """Event-time one-hour windows of zone entries and paid entries.

    Complete mode re-emits every window after each micro-batch and the writer
    replaces the table; one row per hour keeps that output small.
    """
    entering = _entering_stream(spark, paths, zone, cfg, files_per_trigger)
    counts = (entering.groupBy(F.window("pickup_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("entries"), X.count_if(audit.paid()).alias("paid"))
              .select(F.col("w.start").alias("window_start"), "entries", "paid"))
    q = (counts.writeStream.outputMode("complete")
         .foreachBatch(_replace_table(f"{out}/hourly_zone_entries"))
         .option("checkpointLocation", f"{checkpoint}/hourly_zone_entries")
         .trigger(**(trigger or CATCH_UP)).start())
    _run(q)
    return _read_or_empty(spark, f"{out}/hourly_zone_entries", counts.schema)


def _dedup_writer(path: str, columns: list[str]):
    """foreachBatch writer that keeps only rows not stored before.

    Rows are stored partitioned by ``source_file`` and micro-batch id. A
    micro-batch first collapses its own copies, then anti-joins (null-safe on
    every source column) against rows stored by earlier micro-batches for the
    same files only, so the comparison never reads other files. Writing with
    dynamic partition overwrite makes a replayed micro-batch replace its own
    partitions instead of adding rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(columns)
        files = [r.source_file for r in fresh.select("source_file").distinct().collect()]
        if not files:
            return
        try:
            seen = (spark.read.parquet(path)
                    .where(F.col("source_file").isin(files) & (F.col("batch_id") < batch_id))
                    .select(*columns))
            cond = [fresh[c].eqNullSafe(seen[c]) for c in columns]
            fresh = fresh.join(seen, cond, "left_anti")
        except AnalysisException:
            pass  # nothing stored yet: every row of the first micro-batch is new
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file", "batch_id").parquet(path))
    return write


def stream_dedup_trips(spark: SparkSession, paths: dict[str, str], out: str, checkpoint: str,
                       files_per_trigger: int | None = 4, trigger: dict | None = None) -> DataFrame:
    """Drop verbatim repeated source rows as files stream in; return the distinct rows mapped.

    Each fleet streams separately because repeats are judged on the fleet's own
    source columns (two rows differing only in an unmapped column are distinct).
    """
    queries, targets = [], {}
    for fleet, p in paths.items():
        columns = [f.name for f in FLEETS[fleet].schema.fields]
        targets[fleet] = f"{out}/dedup_{fleet}"
        queries.append(feed_stream(spark, p, fleet, files_per_trigger).writeStream
                       .foreachBatch(_dedup_writer(targets[fleet], columns))
                       .option("checkpointLocation", f"{checkpoint}/dedup_{fleet}")
                       .trigger(**(trigger or CATCH_UP)).start())
    for q in queries:
        _run(q)
    parts = []
    for fleet, target in targets.items():
        schema: T.StructType = FLEETS[fleet].schema
        stored = _read_or_empty(spark, target, T.StructType(
            [f for f in schema.fields if f.name != "source_file"]
            + [T.StructField("source_file", T.StringType()), T.StructField("batch_id", T.LongType())]))
        parts.append(normalize_feed(stored, fleet, keep=("source_file",)))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
