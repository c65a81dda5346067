"""Streaming jobs over feed files the test writes, compared with the batch operators."""

import datetime as dt
import random

from pyspark.sql import functions as F

from oracle import same_rows
from tripwise.functions import exprs as X
from tripwise.operators import audit, quality, reports, zones
from tripwise.schema import GREEN_SCHEMA, YELLOW_SCHEMA
from tripwise.sources.feeds import unified_trips
from tripwise.streaming import jobs as S


def _rows(fleet: str, n: int, seed: int, month: str):
    rng = random.Random(seed)
    out = []
    for i in range(n):  # made-up trips, with nulls, ghosts and a repeated row
        start = dt.datetime(2024 + rng.randint(0, 1), rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))
        secs = rng.choice([None, -60, 20, 600, 1500])
        end = None if secs is None else start + dt.timedelta(seconds=secs)
        out.append({"pickup": start, "dropoff": end, "PULocationID": rng.choice([None, 1, 2, 3]),
                    "DOLocationID": rng.choice([1, 2, 3]), "trip_distance": rng.choice([None, 0.0, 1.5, 30.0]),
                    "fare_amount": rng.choice([None, -5.0, 8.0, 25.0]), "tip_amount": 1.0, "total_amount": 12.0,
                    "congestion_surcharge": rng.choice([None, 0.0, 2.5]), "cbd_congestion_fee": None,
                    "source_file": f"{fleet}_tripdata_{month}.parquet"})
    return out + out[:1]


def _frame(spark, fleet, rows):
    schema = YELLOW_SCHEMA if fleet == "yellow" else GREEN_SCHEMA
    prefix = "tpep" if fleet == "yellow" else "lpep"
    data = []
    for r in rows:
        rec = {f.name: None for f in schema.fields}
        rec.update({k: v for k, v in r.items() if k not in ("pickup", "dropoff")})
        rec[f"{prefix}_pickup_datetime"], rec[f"{prefix}_dropoff_datetime"] = r["pickup"], r["dropoff"]
        data.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def test_streams_end_with_the_batch_results_after_a_restart(spark, tmp_path):
    paths = {"yellow": str(tmp_path / "in" / "yellow"), "green": str(tmp_path / "in" / "green")}
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    zone = spark.createDataFrame([(1,), (2,)], "LocationID int")
    frames = []
    for step, month in enumerate(["2024-03", "2025-06"]):
        for fleet in ("yellow", "green"):
            df = _frame(spark, fleet, _rows(fleet, 60, 7 * step + len(fleet), month))
            df.repartition(2).write.mode("append").parquet(paths[fleet])
            frames.append((fleet, df))
        clean = S.stream_clean_trips(spark, paths, out, ck, files_per_trigger=1)
        kpis = S.stream_monthly_kpis(spark, paths, out, ck, files_per_trigger=1)
        dedup = S.stream_dedup_trips(spark, paths, out, ck, files_per_trigger=1)
        leakage = S.stream_leakage_counts(spark, paths, zone, out, ck, files_per_trigger=1)
        hourly = S.stream_hourly_zone_entries(spark, paths, zone, out, ck, files_per_trigger=1)

    yellow = frames[0][1].unionByName(frames[2][1])
    green = frames[1][1].unionByName(frames[3][1])
    batch_clean = quality.clean_trips(quality.prepared_trips(unified_trips(yellow, green), 2023))
    assert same_rows([tuple(r) for r in clean.collect()], [tuple(r) for r in batch_clean.collect()])[0]
    ok, msg = same_rows([tuple(r) for r in kpis.collect()],
                        [tuple(r) for r in reports.monthly_kpis(batch_clean).collect()])
    assert ok, msg
    distinct = unified_trips(yellow.distinct(), green.distinct(), keep=("source_file",))
    assert same_rows([tuple(r) for r in dedup.collect()], [tuple(r) for r in distinct.collect()])[0]
    assert dedup.count() < yellow.count() + green.count()
    assert clean.where(F.col("pickup_time") < F.lit("2023-01-01").cast("timestamp_ntz")).count() == 0

    entering = zones.entering_zone(quality.since_year(batch_clean, 2024), zone)
    paid = audit.paid()
    by_month = (entering.groupBy(X.month_start().alias("month"))
                .agg(F.count(F.lit(1)), X.count_if(paid), X.count_if(audit.leaking())))
    assert sorted(tuple(r) for r in leakage.collect()) == sorted(tuple(r) for r in by_month.collect())
    by_hour = (entering.groupBy(F.date_trunc("hour", "pickup_time").cast("timestamp_ntz").alias("h"))
               .agg(F.count(F.lit(1)), X.count_if(paid)))
    assert sorted(tuple(r) for r in hourly.collect()) == sorted(tuple(r) for r in by_hour.collect())
