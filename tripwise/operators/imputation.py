"""Statistics of landed file months, and estimates for a month that has not landed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.sources.feeds import file_month

STAT_COLUMNS = ["avg_distance", "avg_fare", "avg_total", "avg_surcharge"]
_SOURCES = {"avg_distance": "trip_distance", "avg_fare": "fare_amount",
            "avg_total": "total_amount", "avg_surcharge": "congestion_surcharge"}


def feed_values(*raw_feeds: DataFrame) -> DataFrame:
    """The columns the period statistics read, from any number of raw feeds, stacked."""
    cols = ["source_file", *_SOURCES.values()]
    return reduce(lambda a, b: a.unionByName(b), [r.select(*cols) for r in raw_feeds])


def period_stats(values: DataFrame) -> DataFrame:
    """Per file month tag (YYYY-MM in ``source_file``): row count and the four means.

    Rows belong to the month their file names, whatever their pickup date.
    """
    return (values.groupBy(file_month("source_file").alias("period"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 *[F.avg(src).alias(name) for name, src in _SOURCES.items()]))


def donor_files(periods, fleets=("yellow", "green")) -> list[str]:
    return [f"{fleet}_tripdata_{p}.parquet" for p in periods for fleet in fleets]


def impute_period(values: DataFrame, weights=(("2023-12", 0.3), ("2024-12", 0.7)),
                  fleets=("yellow", "green")) -> DataFrame:
    """One row estimating a month as the weighted sum of its donor months' statistics.

    Donor rows are chosen by file name. Each donor's count and means are taken in
    one conditional pass; a statistic is null when any donor's value is null, and
    the blended trip count may be fractional.
    """
    weights = list(weights)
    files = donor_files([p for p, _ in weights], fleets)
    donors = values.where(F.col("source_file").isin(files)).withColumn("period", file_month("source_file"))
    aggs = []
    for i, (p, _) in enumerate(weights):
        hit = F.col("period") == p
        aggs.append(F.count(F.when(hit, F.lit(1))).cast("double").alias(f"trips_{i}"))
        for name, src in _SOURCES.items():
            aggs.append(F.avg(F.when(hit, F.col(src))).alias(f"{name}_{i}"))
    per = donors.agg(*aggs)

    def blend(name):
        return reduce(lambda a, b: a + b, [F.lit(w) * F.col(f"{name}_{i}") for i, (_, w) in enumerate(weights)])

    return per.select(blend("trips").alias("trips"), *[blend(n).alias(n) for n in STAT_COLUMNS])


def forecast_period(stats: DataFrame, target: str = "2025-12") -> DataFrame:
    """Forecast a month's statistics from the monthly history (seasonal naive with drift).

    For each statistic the forecast is last year's value for the same month,
    scaled by the year-over-year ratio observed over all months
    before the target (ratio of sums over months that are also present a year earlier).
    ``basis_months`` reports how many month pairs supported the ratio. The
    history holds one row per month; each month is joined to the month a year
    earlier and a single aggregation yields the forecast row.
    """
    s = stats.where(F.col("period").rlike(r"^\d{4}-\d{2}$")).withColumn(
        "m", F.to_date(F.concat("period", F.lit("-01"))))
    t = F.to_date(F.lit(target + "-01"))
    names = ["trips", *STAT_COLUMNS]
    prev = s.select(F.add_months("m", 12).alias("m"), *[F.col(n).alias(f"prev_{n}") for n in names])
    h = s.join(prev, "m", "left")
    window = (F.col("m") < t) & F.col("prev_trips").isNotNull()
    base = F.col("m") == F.add_months(t, -12)
    out = h.agg(
        X.count_if(window).alias("basis_months"),
        *[F.max(F.when(base, F.col(n))).alias(f"base_{n}") for n in names],
        *[F.try_divide(F.sum(F.when(window, F.col(n))), F.sum(F.when(window, F.col(f"prev_{n}")))).alias(f"g_{n}")
          for n in names],
    )
    return out.select(F.lit(target).alias("period"),
                      *[(F.col(f"base_{n}") * F.col(f"g_{n}")).cast("double").alias(n) for n in names],
                      "basis_months")


def feed_gap(landed: DataFrame, feed_rows: DataFrame, first: str = "2023-01", last: str = "2025-12",
             fleets=("yellow", "green")) -> DataFrame:
    """Per fleet and month of a range: landed copies, smallest size and delivered rows.

    ``feed_rows`` holds ``fleet, source_file`` per feed row. The fleet-by-month
    grid is generated from the parameters by two explodes; the rest are grouped
    left joins on the file name.
    """
    spark = landed.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")),
                             F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.explode(F.array(*[F.lit(f) for f in fleets])).alias("fleet"),
             F.date_format("m", "yyyy-MM").alias("month"))
    grid = grid.withColumn("file_name", F.concat("fleet", F.lit("_tripdata_"), "month", F.lit(".parquet")))
    lc = landed.groupBy("file_name").agg(F.count(F.lit(1)).alias("landed_copies"),
                                         F.min("size_bytes").alias("min_size_bytes"))
    rows = feed_rows.groupBy("fleet", F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("feed_rows"))
    return (grid.join(lc, "file_name", "left")
            .join(rows, ["fleet", "file_name"], "left")
            .select("fleet", "month", "file_name",
                    F.coalesce("landed_copies", F.lit(0)).cast("long").alias("landed_copies"),
                    "min_size_bytes",
                    F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows")))
