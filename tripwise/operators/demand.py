"""When demand shifted, how certain yearly changes are, and which locations payments show to be priced.

All three start from counts that Spark aggregates first. What is left is bounded by the
calendar or by the list of locations, however many trips there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast
from tripwise.schema import FLEETS
from tripwise.sources.feeds import file_month

ROUTE = ("taxi_type", "pickup_loc", "dropoff_loc")
#: Series searched at once: their arrays stay in the processor's cache.
SERIES = 32


def in_file_month(clean: DataFrame) -> DataFrame:
    """Trips whose pickup lies in the month of their ``source_file``: late and misdated rows are left out."""
    return clean.where(F.date_format("pickup_time", "yyyy-MM") == file_month())


def delivered_months(yellow: DataFrame, green: DataFrame) -> dict[str, list[str]]:
    """The months ('YYYY-MM') for which each fleet's feed has files, in order."""
    found = {}
    for raw, key in ((yellow, "yellow"), (green, "green")):
        months = raw.select("source_file").distinct().select(file_month().alias("m")).where("m is not null").distinct()
        found[FLEETS[key].label] = sorted(r.m for r in months.collect())
    return found


def _days(months: list[str]) -> list[dt.date]:
    days = []
    for month in months:
        day = dt.date.fromisoformat(f"{month}-01")
        while day.isoformat()[:7] == month:
            days.append(day)
            day += dt.timedelta(days=1)
    return days


def best_spans(counts: np.ndarray, penalty: float, min_days: int) -> list[int]:
    """Where the spans of a daily series begin, with its length at the end."""
    return all_best_spans(counts[None], penalty, min_days)[0]


def all_best_spans(counts: np.ndarray, penalty: float, min_days: int) -> list[list[int]]:
    """Where the spans of each row of ``counts``, a daily series, begin, with its length at the end.

    A span of S trips in n days scores S ln(S / n), which is how well a steady rate explains
    it; every cut costs ``penalty``. Of equal scores, fewer cuts win, then earlier ones.
    """
    size = counts.shape[1]
    found = [[0, size] for _ in counts]
    rows = np.flatnonzero(counts.any(axis=1))
    if size < 2 * min_days or not len(rows):
        return found
    total = np.zeros((len(rows), size + 1))
    np.cumsum(counts[rows], axis=1, out=total[:, 1:])
    every = total[:, -1]
    # no span has more trips a day than the busiest short one, which bounds what cuts can gain
    busiest = np.max([(total[:, n:] - total[:, :-n]).max(axis=1) / n for n in range(min_days, 2 * min_days) if n <= size], axis=0)
    most = every * np.log(busiest * size / every)
    cut = np.arange(min_days, size - min_days + 1)
    for i in np.flatnonzero((most >= penalty) & (most < 2 * penalty)).tolist():  # one cut at most
        left, right = total[i, cut], every[i] - total[i, cut]
        gain = left * np.log(np.maximum(left, 1) / cut) + right * np.log(np.maximum(right, 1) / (size - cut))
        gain -= every[i] * np.log(every[i] / size) + penalty
        if gain.max() > 1e-9:
            found[rows[i]] = [0, int(cut[np.argmax(gain >= gain.max() - 1e-9)]), size]
    many = np.flatnonzero(most >= 2 * penalty)
    for part in (many[i : i + SERIES] for i in range(0, len(many), SERIES)):
        for i, spans in zip(rows[part].tolist(), _search(total[part], penalty, min_days)):
            found[i] = spans
    return found


def _search(total: np.ndarray, penalty: float, min_days: int) -> list[list[int]]:
    """The best spans of series given as running totals: the best cuts of what is left from each
    day on are found from the last day to the first, for all series at once."""
    size = total.shape[1] - 1
    score, cuts, follow = np.full(total.shape, -np.inf), np.zeros(total.shape, dtype=int), np.full(total.shape, size)
    score[:, size], cuts[:, size] = penalty, -1  # the end is no cut
    length, each = np.log(np.arange(1, size + 1)), np.arange(len(total))
    # looking logarithms up is faster, as long as the table is small
    logs = np.log(np.maximum(np.arange(total.max() + 1), 1)) if total.max() < 1 << 17 else None
    total = total.astype(np.int64)
    for day in [*range(size - min_days, min_days - 1, -1), 0]:
        trips = total[:, day + min_days :] - total[:, day, None]
        value = np.log(np.maximum(trips, 1)) if logs is None else logs[trips]
        value -= length[min_days - 1 : size - day]
        value *= trips
        value += score[:, day + min_days :]
        value -= penalty
        best = value.max(axis=1)
        equal = value >= (best - 1e-9 * np.maximum(1.0, np.abs(best)))[:, None]
        at = equal.argmax(axis=1)
        for i in np.flatnonzero(np.count_nonzero(equal, axis=1) > 1).tolist():
            ends = np.flatnonzero(equal[i])
            at[i] = ends[np.argmin(cuts[i, ends + day + min_days])]
        follow[:, day] = at + day + min_days
        score[:, day], cuts[:, day] = value[each, at], cuts[each, follow[:, day]] + 1
    found = []
    for steps in follow.tolist():
        spans = [0]
        while spans[-1] < size:
            spans.append(steps[spans[-1]])
        found.append(spans)
    return found


def route_demand_breaks(clean: DataFrame, months: dict[str, list[str]], penalty: float = 15.0,
                        min_days: int = 28) -> DataFrame:
    """Each route's demand as spans of steady daily trips: a steady route has one row.

    ``clean`` carries ``source_file``; ``months`` names each fleet's delivered months
    (:func:`delivered_months`), whose days make up the series. Days without trips count 0.
    """
    days = {fleet: _days(known) for fleet, known in months.items()}
    daily = in_file_month(clean).groupBy(*ROUTE, F.to_date("pickup_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    series = daily.groupBy(*ROUTE).agg(F.collect_list(F.unix_date("day")).alias("day"), F.collect_list("n").alias("n"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = {fleet: np.array(known, dtype="datetime64[D]").astype(np.int64) for fleet, known in days.items()}
        for batch in batches:
            rows = []
            for fleet, routes in batch.groupby("taxi_type"):
                counts = np.zeros((len(routes), len(days[fleet])), dtype=np.int64)
                row = np.repeat(np.arange(len(routes)), routes["day"].map(len))
                counts[row, np.searchsorted(numbers[fleet], np.concatenate([*routes["day"]]))] = np.concatenate([*routes["n"]])
                for start, end, own, spans in zip(routes["pickup_loc"], routes["dropoff_loc"], counts,
                                                  all_best_spans(counts, penalty, min_days)):
                    for a, b, trips in zip(spans, spans[1:], np.add.reduceat(own, spans[:-1]).tolist()):
                        rows.append((fleet, start, end, days[fleet][a], days[fleet][b - 1], trips, trips / (b - a)))
            out = pd.DataFrame(rows, columns=[*ROUTE, "first_day", "last_day", "trips", "trips_per_day"])
            yield out.astype({"pickup_loc": "Int32", "dropoff_loc": "Int32"})

    # cutting a series takes far longer than reading it, so small partitions are not merged
    spread = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(spread, *ROUTE).mapInPandas(cut, "taxi_type string, pickup_loc int, dropoff_loc int, first_day date, "
                                                           "last_day date, trips long, trips_per_day double")


def _measures(year: str) -> dict[str, Column]:
    column = lambda name: F.col(f"{name}_{year}")
    return {"trips": column("trips").cast("double"), "revenue": column("revenue"),
            "congestion_revenue": column("congestion_revenue"),
            "distance": F.try_divide(column("miles"), column("n_miles")),
            "duration": F.try_divide(column("minutes"), column("n_minutes"))}


def kpi_change_intervals(clean: DataFrame, compared: DataFrame, before: int = 2024, after: int = 2025,
                         draws: int = 4000) -> DataFrame:
    """Yearly changes of five measures, with the range in which chance from day to day would put them.

    ``clean`` carries ``source_file``; ``compared`` names the files that count. A bootstrap draws
    each month's days anew, with replacement and as many as the month has, ``draws`` times, and
    reads ``low`` and ``high`` off the 2.5% and 97.5% quantiles of the changes. Days are drawn by
    hash, so reruns agree, and only daily sums are drawn, never trips.
    """
    values = {"trips": F.lit(1), "revenue": F.col("total_amount"), "congestion_revenue": F.col("congestion_surcharge"),
              "miles": F.col("trip_distance"), "minutes": X.duration_minutes(X.trip_seconds())}
    sums = [f(value).alias(name) for measure, value in values.items()
            for name, f in ((measure, F.sum), (f"n_{measure}", F.count))]
    month, size = F.date_format("day", "yyyy-MM"), F.dayofmonth(F.last_day("day"))
    files = in_file_month(clean).withColumn("file_month", file_month()).groupBy(
        "taxi_type", "file_month", F.to_date("pickup_time").alias("day")).agg(*sums)
    names = [name for measure in values for name in (measure, f"n_{measure}")]
    days = bounded_broadcast(files.join(compared, ["taxi_type", "file_month"], "left_semi").groupBy("day").agg(
        *[F.sum(name).alias(name) for name in names]))
    months = compared.select(F.to_date(F.concat("file_month", F.lit("-01"))).alias("day")).distinct()
    # draw 0 is what happened: every day once
    drawn = months.select("day", size.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(draws))).alias("draw")).select(
        "draw", "day", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("i"))
    chosen = F.when(F.col("draw") == 0, F.col("i")).otherwise(F.pmod(F.xxhash64("draw", "day", "i"), "size").cast("int"))
    drawn = drawn.select("draw", F.date_add("day", chosen).alias("day"))
    years = {"before": F.year("day") == before, "after": F.year("day") == after}
    totals = drawn.join(days, "day", "left").groupBy("draw").agg(
        *[F.sum(F.when(within, F.col(name))).alias(f"{name}_{year}") for year, within in years.items() for name in names])
    old, new = _measures("before"), _measures("after")
    rows = F.array(*[F.struct(F.lit(name).alias("measure"), old[name].alias("value_before"), new[name].alias("value_after"))
                     for name in old])
    changes = totals.select("draw", F.inline(rows)).withColumn(
        "change_pct", X.percent_change(F.col("value_before"), F.col("value_after")))
    actual, redrawn = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("change_pct"))
    found = changes.groupBy("measure").agg(
        *[F.max(F.when(actual, F.col(c))).alias(c) for c in ("value_before", "value_after", "change_pct")],
        F.percentile(redrawn, F.lit(0.025)).alias("low"), F.percentile(redrawn, F.lit(0.975)).alias("high"))
    every = clean.sparkSession.createDataFrame([(name,) for name in old], "measure string")
    return every.join(found, "measure", "left").withColumns(
        {c: F.when(F.col("measure") == "trips", F.coalesce(c, F.lit(0.0))).otherwise(F.col(c))
         for c in ("value_before", "value_after")})


def priced_set(net: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which locations payments show to be priced, and how many more trips would contradict if one were switched.

    ``net[u, v]`` counts unpaid minus paid trips between two locations in either direction.
    A trip contradicts when it paid though neither end is in the set, or did not though one
    is. From the empty set on, the one change that helps most is made, the smaller place first.
    """
    inside, own = np.zeros(len(net), dtype=bool), np.diag(net).copy()
    between = net - np.diag(own)
    while True:
        # trips that only this location would bring into the set
        alone = between[:, ~inside].sum(axis=1) + own
        change = np.where(inside, -alone, alone)
        if not len(net) or change.min() >= 0:
            return inside, change
        inside[np.argmin(change)] ^= True


def priced_zone_from_payments(clean: DataFrame, lookup: DataFrame, named: DataFrame) -> DataFrame:
    """Per location: whether the surcharges paid show it to be priced, and whether its name does.

    Trips count with both locations and a surcharge of zero or more. They are summed per pair
    of locations first; the search then works on that table, which the locations bound.
    """
    pairs = clean.where("pickup_loc is not null and dropoff_loc is not null and congestion_surcharge >= 0").groupBy(
        F.least("pickup_loc", "dropoff_loc").alias("a"), F.greatest("pickup_loc", "dropoff_loc").alias("b")).agg(
        X.count_if(F.col("congestion_surcharge") > 0).alias("paid"), F.count(F.lit(1)).alias("trips"))
    # one row for every listed location, so that those without trips take part
    listed = lookup.select(F.col("LocationID").cast("int").alias("a")).distinct().select(
        "a", F.col("a").alias("b"), F.lit(0).cast("long").alias("paid"), F.lit(0).cast("long").alias("trips"))

    def search(pairs: pd.DataFrame) -> pd.DataFrame:
        places = np.unique(pairs[["a", "b"]])
        a, b = (np.searchsorted(places, pairs[c]) for c in ("a", "b"))
        net, trips = np.zeros((2, len(places), len(places)), dtype=np.int64)
        for table, value in ((net, pairs["trips"] - 2 * pairs["paid"]), (trips, pairs["trips"])):
            np.add.at(table, (a, b), value)
            np.add.at(table, (b[a != b], a[a != b]), value[a != b])
        priced, margin = priced_set(net)
        return pd.DataFrame({"LocationID": places, "priced": priced, "trips": trips.sum(axis=1), "margin": margin})

    found = pairs.unionByName(listed).groupBy().applyInPandas(
        search, "LocationID int, priced boolean, trips long, margin long")
    names = bounded_broadcast(named.select("LocationID").distinct().withColumn("named", F.lit(True)))
    return found.join(names, "LocationID", "left").select(
        "LocationID", "priced", F.coalesce("named", F.lit(False)).alias("named"), "trips", "margin")
