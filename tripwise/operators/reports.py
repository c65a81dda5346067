"""Monthly KPIs and the report series built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast
from tripwise.operators.zones import entering_flag, with_zone_flags


def _kpi_aggs():
    return [F.count(F.lit(1)).alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("congestion_surcharge").alias("congestion_revenue"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg(X.duration_minutes(X.trip_seconds())).alias("avg_duration_minutes")]


def monthly_kpis(clean: DataFrame) -> DataFrame:
    """Per pickup month: trips, revenue, surcharge revenue, mean distance and duration."""
    return clean.groupBy(X.month_start().alias("month")).agg(*_kpi_aggs())


def fleet_monthly_kpis(clean: DataFrame) -> DataFrame:
    """The monthly KPIs split by fleet."""
    return clean.groupBy(X.month_start().alias("month"), "taxi_type").agg(*_kpi_aggs())


def borough_monthly_kpis(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per month and pickup borough (as written; unknown ids form one null group)."""
    boroughs = bounded_broadcast(lookup.select(F.col("LocationID").cast("int").alias("pickup_loc"),
                                               F.col("Borough").alias("pickup_borough")))
    return (clean.join(boroughs, "pickup_loc", "left")
            .groupBy(X.month_start().alias("month"), "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.sum("congestion_surcharge").alias("congestion_revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


def zone_trip_counts(clean: DataFrame) -> DataFrame:
    """Per pickup location, all years: trips and revenue."""
    return (clean.groupBy("pickup_loc")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("revenue")))


def yearly_kpis(monthly: DataFrame, year: int = 2025) -> DataFrame:
    """One row of year totals; the distance is a mean of monthly means (months weigh equally)."""
    m = monthly.where(F.year("month") == year)
    return m.agg(
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("total_trips"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("congestion_revenue"), F.lit(0.0)).alias("congestion_revenue"),
        F.avg("avg_distance").alias("avg_distance"),
    )


def before_after(monthly: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """After-year totals with changes against the before year; empty unless both have months."""
    y = F.year("month")

    def s(c, yr):
        return F.coalesce(F.sum(F.when(y == yr, F.col(c))), F.lit(0))

    agg = monthly.agg(
        X.count_if(y == before).alias("n_before"), X.count_if(y == after).alias("n_after"),
        s("total_trips", before).cast("long").alias("tb"), s("total_trips", after).cast("long").alias("ta"),
        s("total_revenue", before).cast("double").alias("rb"), s("total_revenue", after).cast("double").alias("ra"),
        F.avg(F.when(y == before, F.col("avg_duration_minutes"))).alias("db"),
        F.avg(F.when(y == after, F.col("avg_duration_minutes"))).alias("da"),
    )
    return (agg.where((F.col("n_before") > 0) & (F.col("n_after") > 0))
            .select(F.col("ta").alias("after_trips"),
                    X.percent_change(F.col("tb"), F.col("ta")).alias("trips_change_pct"),
                    F.col("ra").alias("after_revenue"),
                    X.percent_change(F.col("rb"), F.col("ra")).alias("revenue_change_pct"),
                    F.col("da").alias("after_avg_duration"),
                    (F.col("da") - F.col("db")).alias("duration_change")))


def monthly_year_over_year(monthly: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per calendar month: trips and revenue in each year, with percent changes."""
    y = F.year("month")
    m = monthly.where(y.isin(before, after))
    agg = m.groupBy(F.month("month").alias("month_of_year")).agg(
        F.coalesce(F.sum(F.when(y == before, F.col("total_trips"))), F.lit(0)).cast("long").alias("trips_before"),
        F.coalesce(F.sum(F.when(y == after, F.col("total_trips"))), F.lit(0)).cast("long").alias("trips_after"),
        F.coalesce(F.sum(F.when(y == before, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_before"),
        F.coalesce(F.sum(F.when(y == after, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_after"),
    )
    return agg.select(
        "month_of_year", "trips_before", "trips_after",
        X.percent_change(F.col("trips_before"), F.col("trips_after")).alias("trips_change_pct"),
        "revenue_before", "revenue_after",
        X.percent_change(F.col("revenue_before"), F.col("revenue_after")).alias("revenue_change_pct"),
    )


HOURS = list(range(24))


def velocity_matrix(heatmap: DataFrame) -> DataFrame:
    """Weekday by hour grid: columns h00-h23 always present, null where no cell exists."""
    grid = heatmap.groupBy("weekday").pivot("hour", HOURS).agg(F.max("avg_speed"))
    return grid.select("weekday", *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in HOURS])


def top_revenue_zones(zone_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup locations with the highest revenue, ranked; null revenue last."""
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("pickup_loc")]
    top = zone_counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "pickup_loc", "trip_count", "revenue")


def trend_series(monthly: DataFrame, leakage: DataFrame, tipping: DataFrame | None = None) -> DataFrame:
    """One ordered series per month present in any input, numbered from 1.

    ``tipping`` may be omitted when ``monthly`` already carries ``avg_tip_ratio``.
    Each input holds one row per month,
    so the joins and the numbering run over at most a few hundred rows, however
    many trips produced them.
    """
    lk = leakage.select("month", "leakage_trips", "leakage_revenue")
    if tipping is None:
        # A month with trips but no tip ratio still has a KPI row; keep it.
        m = monthly.select("month", "total_trips", "total_revenue", "congestion_revenue", "avg_tip_ratio")
        joined = m.join(lk, "month", "full")
    else:
        m = monthly.select("month", "total_trips", "total_revenue", "congestion_revenue")
        tp = tipping.select("month", "avg_tip_ratio")
        joined = m.join(lk, "month", "full").join(tp, "month", "full")
    return (joined.select(F.row_number().over(Window.orderBy("month")).cast("int").alias("seq"),
                          "month", "total_trips", "total_revenue", "congestion_revenue",
                          "leakage_trips", "leakage_revenue", "avg_tip_ratio")
            .orderBy("seq"))


def _long(df: DataFrame, panel: str, item: Column, metrics: list[str]) -> DataFrame:
    """Stack ``metrics`` of ``df`` into rows ``panel, item, metric, value``."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(panel).alias("panel"), item.cast("string").alias("item"), F.inline(cells))


def dashboard_figures(monthly: DataFrame, zone_counts: DataFrame, leakage: DataFrame, heatmap: DataFrame,
                      border: DataFrame, tipping: DataFrame, rain: DataFrame,
                      year: int = 2025, before: int = 2024, after: int = 2025, k: int = 10) -> DataFrame:
    """Every figure of the dashboard page as rows ``panel, item, metric, value``.

    Panels: headline KPIs of ``year``, the before/after comparison (absent unless
    both years have months), monthly trend, top revenue zones, leakage by month,
    the weekday-by-hour speed grid, the border effect, tipping by month and daily
    rain demand. Inputs are the stored summary tables, each small.
    """
    speed_metrics = [f"h{h:02d}" for h in HOURS]
    parts = [
        _long(yearly_kpis(monthly, year), "kpis", F.lit(str(year)),
              ["total_trips", "total_revenue", "congestion_revenue", "avg_distance"]),
        _long(before_after(monthly, before, after), "before_after", F.lit(f"{before}-{after}"),
              ["after_trips", "trips_change_pct", "after_revenue", "revenue_change_pct",
               "after_avg_duration", "duration_change"]),
        _long(monthly, "trend", F.col("month"), ["total_trips", "total_revenue", "congestion_revenue"]),
        _long(top_revenue_zones(zone_counts, k), "top_revenue_zones", F.col("pickup_loc"),
              ["rank", "trip_count", "revenue"]),
        _long(leakage, "leakage", F.col("month"), ["leakage_trips", "leakage_revenue"]),
        _long(velocity_matrix(heatmap), "velocity", F.col("weekday"), speed_metrics),
        _long(border, "border_effect", F.col("dropoff_loc"), [f"trips_{before}", f"trips_{after}", "percent_change"]),
        _long(tipping, "tipping", F.col("month"), ["avg_surcharge", "avg_tip_ratio"]),
        _long(rain, "rain", F.col("trip_date"), ["rainy", "trip_count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_series(table: DataFrame, columns: list[str], by: str = "month", descending: bool = False) -> DataFrame:
    """A report table projected to ``columns`` and ordered by ``by`` (ties by the other columns).

    Used last, on small summary tables: monthly series ascending, locations by
    trip count descending.
    """
    key = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    rest = [F.col(c).asc_nulls_last() for c in columns if c != by]
    return table.select(*columns).orderBy(key, *rest)


def monthly_series(clean: DataFrame, zone: DataFrame, audit_since_year: int = 2024) -> DataFrame:
    """The monthly trend series from a single pass over clean trips.

    KPIs, the tip ratio, and the leaking zone entries (clean trips from
    ``audit_since_year`` entering the zone without a positive surcharge) are all
    conditional aggregates of one grouping by month; every month with leakage or
    tipping rows also has clean trips, so the month set is the same as joining
    the three separate summaries. Months without leaking entries have null
    leakage columns.
    """
    flagged = with_zone_flags(clean, zone)
    leak = (entering_flag() & X.since_year("pickup_time", audit_since_year)
            & (F.col("congestion_surcharge").isNull() | (F.col("congestion_surcharge") <= 0)))
    ratio = F.when(F.col("fare") > 0, F.col("tip_amount") / F.col("fare"))
    leaks = X.count_if(leak)
    m = flagged.groupBy(X.month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"),
        F.sum("congestion_surcharge").alias("congestion_revenue"),
        F.when(leaks > 0, leaks).alias("leakage_trips"),
        F.sum(F.when(leak, F.col("total_amount"))).alias("leakage_revenue"),
        F.avg(ratio).alias("avg_tip_ratio"))
    return (m.select(F.row_number().over(Window.orderBy("month")).cast("int").alias("seq"),
                     "month", "total_trips", "total_revenue", "congestion_revenue",
                     "leakage_trips", "leakage_revenue", "avg_tip_ratio")
            .orderBy("seq"))


def location_month_rollup(clean: DataFrame, zone: DataFrame, audit_since_year: int = 2024) -> DataFrame:
    """Per pickup location and month: trips and revenue, plus leaking zone entries and what they paid.

    One pass over clean trips feeds both dashboard summaries; the result has at
    most (locations x months) rows, so it is cached and rolled up twice.
    """
    flagged = with_zone_flags(clean, zone)
    leak = (entering_flag() & X.since_year("pickup_time", audit_since_year)
            & (F.col("congestion_surcharge").isNull() | (F.col("congestion_surcharge") <= 0)))
    return (flagged.groupBy("pickup_loc", X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 X.count_if(leak).alias("leak_trips"),
                 F.sum(F.when(leak, F.col("total_amount"))).alias("leak_revenue")))


def zone_counts_from_rollup(rollup: DataFrame) -> DataFrame:
    """:func:`zone_trip_counts` from a location-month rollup."""
    return rollup.groupBy("pickup_loc").agg(F.sum("trips").alias("trip_count"), F.sum("revenue").alias("revenue"))


def monthly_leakage_from_rollup(rollup: DataFrame) -> DataFrame:
    """Monthly leakage (trips and what they paid) from a location-month rollup."""
    return (rollup.where(F.col("leak_trips") > 0).groupBy("month")
            .agg(F.sum("leak_trips").alias("leakage_trips"), F.sum("leak_revenue").alias("leakage_revenue")))


def whole_year_kpis(monthly: DataFrame, landed: DataFrame, year: int = 2025, two_back: float = 0.3,
                    one_back: float = 0.7) -> DataFrame:
    """The twelve months of ``year`` with totals to date; months without a landed file are estimated.

    An estimate is the weighted sum of the same month's figures two years and one year
    earlier, null when either is missing; stray trips dated in such a month are ignored.
    ``monthly`` has one row per month, so the joins and the running sums are tiny.
    """
    figures = {"trips": "total_trips", "revenue": "total_revenue", "congestion": "congestion_revenue"}
    has_file = [F.coalesce(F.bool_or(F.col("file_name").contains(f"{year}-{m:02d}")), F.lit(False)) for m in range(1, 13)]
    months = landed.agg(F.array(*has_file).alias("landed")).select(F.posexplode("landed").alias("at", "landed")).select(
        F.make_date(F.lit(year), F.col("at") + 1, F.lit(1)).alias("month"), (~F.col("landed")).alias("imputed"))
    # each month counts for itself and for the same month one and two years later
    known = monthly.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))).groupBy(
        F.add_months("month", 12 * F.col("back")).alias("month")).agg(
        *[F.max(F.when(F.col("back") == b, F.col(c))).cast("double").alias(f"{n}_{b}") for n, c in figures.items() for b in range(3)])
    filled = months.join(known, "month", "left").withColumn("trips_0", F.coalesce("trips_0", F.lit(0.0)))
    filled = filled.select("month", "imputed", *[
        F.when(F.col("imputed"), two_back * F.col(f"{n}_2") + one_back * F.col(f"{n}_1")).otherwise(F.col(f"{n}_0")).alias(c)
        for n, c in figures.items()])
    to_date = Window.orderBy("month")
    return filled.select("*", *[F.coalesce(F.sum(c).over(to_date), F.lit(0.0)).alias(f"{n}_to_date") for n, c in figures.items()])
