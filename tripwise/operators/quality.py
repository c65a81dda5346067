"""Trip metrics, the ghost rule, and feed-level quality measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast, checked_small_result
from tripwise.sources.feeds import file_month, normalize_feed
from tripwise.schema import CLEAN_COLUMNS, FLEETS


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Append ``duration_minutes`` (secs / 60) and ``avg_speed_mph`` (0 unless secs > 0)."""
    secs = X.trip_seconds()
    return trips.withColumns({
        "duration_minutes": X.duration_minutes(secs),
        "avg_speed_mph": X.cleaning_speed(F.col("trip_distance"), secs),
    })


def since_year(trips: DataFrame, year: int = 2023, ts: str = "pickup_time") -> DataFrame:
    """Pickups on or after ``year``-01-01; null pickups drop. Pushes down as a range."""
    return trips.where(X.since_year(ts, year))


def is_ghost(max_mph: float = 65.0, min_minutes: float = 1.0, short_fare: float = 20.0):
    """The ghost predicate over a table that carries the trip metrics."""
    return X.ghost_rule(F.col("avg_speed_mph"), F.col("duration_minutes"),
                        F.col("trip_distance"), F.col("fare"), max_mph, min_minutes, short_fare)


def ghost_trips(trips: DataFrame, max_mph: float = 65.0, min_minutes: float = 1.0,
                short_fare: float = 20.0) -> DataFrame:
    """Rows whose ghost rule is true (the audit log)."""
    return trips.where(is_ghost(max_mph, min_minutes, short_fare))


def clean_trips(trips: DataFrame, max_mph: float = 65.0, min_minutes: float = 1.0,
                short_fare: float = 20.0) -> DataFrame:
    """Rows whose ghost rule is false. A null rule value puts a row in neither table."""
    return trips.where(~is_ghost(max_mph, min_minutes, short_fare))


def with_verdict(prepared: DataFrame, max_mph: float = 65.0, min_minutes: float = 1.0,
                 short_fare: float = 20.0, ghost: str = "audit_log", clean: str = "clean_trips") -> DataFrame:
    """Label each row ``ghost`` or ``clean`` in a ``verdict`` column; rows whose rule is null are dropped.

    One labelled table lets a single scan feed both the audit log and the clean trips.
    """
    rule = is_ghost(max_mph, min_minutes, short_fare)
    verdict = F.when(rule, F.lit(ghost)).when(~rule, F.lit(clean))
    return prepared.withColumn("verdict", verdict).where(F.col("verdict").isNotNull())


def prepared_trips(unified: DataFrame, since: int = 2023) -> DataFrame:
    """Unified trips in scope for cleaning, with metrics: the input of both splits."""
    return with_trip_metrics(since_year(unified, since))


def ghost_rule_breakdown(prepared: DataFrame, max_mph: float = 65.0, min_minutes: float = 1.0,
                         short_fare: float = 20.0) -> DataFrame:
    """Per pickup month and fleet: rows, hits of each rule, and ghost / clean / undecided."""
    speed = F.col("avg_speed_mph") > F.lit(max_mph)
    short = (F.col("duration_minutes") < F.lit(min_minutes)) & (F.col("fare") > F.lit(short_fare))
    still = (F.col("trip_distance") == 0) & (F.col("fare") > 0)
    rule = is_ghost(max_mph, min_minutes, short_fare)
    return (prepared.groupBy(X.month_start().alias("month"), "taxi_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 X.count_if(speed).alias("speed_rule"),
                 X.count_if(short).alias("short_rule"),
                 X.count_if(still).alias("stationary_rule"),
                 X.count_if(rule).alias("ghosts"),
                 X.count_if(~rule).alias("clean"),
                 X.count_if(rule.isNull()).alias("undecided")))


def feed_quality(raw: DataFrame, fleet: str, lookup: DataFrame) -> DataFrame:
    """Per source file of one raw feed: rows and the count of rows failing each check.

    ``unknown_location`` needs each id's borough; the lookup is joined twice as a
    broadcast dimension (it has one row per id), so trip rows never shuffle for it.
    """
    f = FLEETS[fleet]
    trips = normalize_feed(raw, fleet, keep=("source_file",))
    known = lookup.select(F.col("LocationID").cast("int").alias("id"),
                          (F.col("Borough").isNotNull() & (F.col("Borough") != "Unknown")).alias("ok"))
    known = bounded_broadcast(known)
    pu = known.select(F.col("id").alias("pickup_loc"), F.col("ok").alias("pu_ok"))
    do = known.select(F.col("id").alias("dropoff_loc"), F.col("ok").alias("do_ok"))
    t = with_trip_metrics(trips).join(pu, "pickup_loc", "left").join(do, "dropoff_loc", "left")
    fmonth = F.to_date(F.concat(file_month("source_file"), F.lit("-01")))
    pmonth = X.month_start()
    unknown = ((F.col("pickup_loc").isNotNull() & ~F.coalesce(F.col("pu_ok"), F.lit(False)))
               | (F.col("dropoff_loc").isNotNull() & ~F.coalesce(F.col("do_ok"), F.lit(False))))
    return (t.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 X.count_if(F.col("dropoff_time").isNull()).alias("null_dropoff"),
                 X.count_if(F.col("dropoff_time") <= F.col("pickup_time")).alias("dropoff_not_after_pickup"),
                 X.count_if(F.col("pickup_loc").isNull() | F.col("dropoff_loc").isNull()).alias("null_location"),
                 X.count_if(unknown).alias("unknown_location"),
                 X.count_if(F.coalesce(pmonth != fmonth, F.lit(True))).alias("pickup_outside_file_month"),
                 X.count_if(F.coalesce(F.col("fare") <= 0, F.lit(True))).alias("nonpositive_fare"),
                 X.count_if(F.col("congestion_surcharge").isNull()).alias("null_surcharge"),
                 X.count_if(is_ghost()).alias("ghost"))
            .select("source_file", F.lit(f.key).alias("fleet"), "rows", "null_dropoff",
                    "dropoff_not_after_pickup", "null_location", "unknown_location",
                    "pickup_outside_file_month", "nonpositive_fare", "null_surcharge", "ghost"))


def duplicate_rows(raw: DataFrame, fleet: str, candidate_limit: int = 2_000_000) -> DataFrame:
    """Per source file: groups of verbatim repeated rows and the surplus copies.

    Rows are equal when every source column is equal (nulls match nulls). Most
    rows are unique, so shuffling every full row to find the few repeats wastes
    the network. The search runs in two phases instead:

    1. Count rows per (file, 64-bit hash of the whole row), shuffling only the
       hash; partial aggregation collapses heavily repeated rows map-side.
    2. Keep the (file, hash) pairs seen more than once (the true repeats plus
       rare hash collisions), cache them, broadcast them after a size
       check, and group only the matching rows on every column for the exact
       answer.

    If the candidates exceed ``candidate_limit`` rows the second phase joins
    without a broadcast; the result is exact either way.
    """
    cols = raw.columns
    hashed = raw.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    candidates = (hashed.groupBy("source_file", "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("source_file", "_h"))
    repeats = hashed.join(checked_small_result(candidates, candidate_limit), ["source_file", "_h"], "left_semi")
    copies = repeats.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return (copies.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("duplicate_groups"),
                 F.sum(F.col("copies") - 1).alias("surplus_rows"))
            .select("source_file", F.lit(FLEETS[fleet].key).alias("fleet"),
                    "duplicate_groups", "surplus_rows"))


def misdated_trips(raw: DataFrame, fleet: str) -> DataFrame:
    """Per source file and non-zero month offset between the file's month and the pickup's."""
    f = FLEETS[fleet]
    fmonth = F.to_date(F.concat(file_month("source_file"), F.lit("-01")))
    offset = F.months_between(X.month_start(f.pickup), fmonth).cast("int")
    return (raw.select("source_file", F.col(f.pickup).alias("pickup"), offset.alias("month_offset"))
            .where(F.col("month_offset") != 0)
            .groupBy("source_file", "month_offset")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.min("pickup").alias("first_pickup"), F.max("pickup").alias("last_pickup"))
            .select("source_file", "month_offset", F.lit(f.key).alias("fleet"),
                    "trips", "first_pickup", "last_pickup"))


__all__ = ["CLEAN_COLUMNS", "with_trip_metrics", "since_year", "is_ghost", "ghost_trips",
           "clean_trips", "prepared_trips", "ghost_rule_breakdown", "feed_quality",
           "duplicate_rows", "misdated_trips"]


def refund_rows(raw: DataFrame, fleet: str) -> DataFrame:
    """Per source file: rows, refund rows (negative total) and the amount they take back."""
    refund = F.col("total_amount") < 0
    return (raw.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), X.count_if(refund).alias("refund_rows"),
                 F.sum(F.when(refund, F.col("total_amount"))).alias("refund_total"))
            .select("source_file", F.lit(FLEETS[fleet].key).alias("fleet"), "rows", "refund_rows",
                    (F.col("refund_rows") / F.col("rows")).alias("refund_share"), "refund_total"))
