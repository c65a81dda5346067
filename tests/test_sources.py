"""Reading index pages, weather responses, the landing listing and files."""

import datetime as dt

import pytest
from tripwise.sources import weather
from tripwise.sources.feeds import read_trip_files
from tripwise.sources.lookup import read_zone_lookup_csv

# Made-up index page covering quoting styles, comments, scripts, entities and case.
PAGE = """<html><head><script>var s = '<a href="yellow_tripdata_2025-09.parquet">';</script>
<style>a[href*="x"] { }</style></head><body>
<!-- <a href="yellow_tripdata_2025-08.parquet">old</a> -->
<a href="https://x/trip-data/yellow_tripdata_2025-01.parquet">Jan</a>
<A HREF='https://x/trip-data/green_tripdata_2025-01.parquet'>Jan</A>
<a class=x href=https://x/trip-data/yellow_tripdata_2025-02.parquet>Feb</a>
<a href="https://x/trip-data/Yellow_tripdata_2025-03.parquet">upper</a>
<a href="https://x/get?f=green_tripdata_2025-04.parquet&amp;v=1">entity</a>
<a href="">empty</a><a>none</a><a name="top"></a>
<a href="https://x/trip-data/yellow_tripdata_2025-01.parquet">again</a>
<a title="a > b" href="https://x/trip-data/fhv_tripdata_2025-01.parquet">fhv</a>
<abbr href="yellow_tripdata_2025-05.parquet">no</abbr>
<a data-href="yellow_tripdata_2025-06.parquet" href="https://x/green_2024.parquet">green but 2024</a>
</body></html>"""


def pages_df(spark, pages):
    return spark.createDataFrame(pages, "page_id long, url string, html string")


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp_ntz, payload string")


def test_weather_latest_fetch_wins_and_bad_documents_count_for_nothing(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [  # made-up responses: a revision, a truncated copy, an error object, a duplicate
        (1, t0, '{"daily": {"time": ["2024-12-30", "2024-12-31"], "precipitation_sum": [1.0, 2.0]}}'),
        (2, t1, '{"daily": {"time": ["2024-12-31", "2025-01-01"], "precipitation_sum": [null, 0.5]}}'),
        (3, t1, '{"daily": {"time": ["2025-01-02"], "precipitation_sum": [9.0]}, "x": '),
        (4, t1, '{"error": true, "reason": "bad"}'),
        (5, t0, '{"daily": {"time": ["2024-12-30", "2024-12-31"], "precipitation_sum": [1.0, 2.0]}}'),
    ]
    got = {r.trip_date: r.precipitation for r in weather.flatten_weather(_payloads(spark, rows)).collect()}
    assert got == {dt.date(2024, 12, 30): 1.0, dt.date(2024, 12, 31): None, dt.date(2025, 1, 1): 0.5}
    rev = [tuple(r) for r in weather.weather_revisions(_payloads(spark, rows)).collect()]
    assert rev == [(dt.date(2024, 12, 31), 3, 2, 2.0, None)]


def test_trip_files_with_different_id_widths_read_as_one_table(spark, tmp_path):
    y = spark.createDataFrame([(dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 8, 20), 1, 2, 1.5, 9.0)],
                              "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                              "PULocationID long, DOLocationID long, trip_distance double, fare_amount double")
    g = spark.createDataFrame([(dt.datetime(2025, 1, 2, 8), dt.datetime(2025, 1, 2, 8, 5), 3, 4, 0.5, 5.0)],
                              "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                              "PULocationID int, DOLocationID int, trip_distance double, fare_amount double")
    y.write.parquet(str(tmp_path / "yellow_tripdata_2025-01.parquet"))
    g.write.parquet(str(tmp_path / "green_tripdata_2025-01.parquet"))
    df = read_trip_files(spark, {"yellow": str(tmp_path / "yellow_tripdata_*.parquet"),
                                 "green": str(tmp_path / "green_tripdata_*.parquet")})
    rows = sorted(df.select("fleet", "PULocationID", "tip_amount").collect())
    assert [tuple(r) for r in rows] == [("green", 3, None), ("yellow", 1, None)]
    assert dict(df.dtypes)["PULocationID"] == "bigint"


def test_zone_csv_round_trips_text_exactly(spark, tmp_path):
    rows = [(1, "Manhattan ", "Upper  East, Side", "Yellow Zone"), (2, None, 'Quoted "Name"', None),
            (3, "Queens", "Åstoria", "")]
    df = spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")
    (df.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "zones")))
    back = read_zone_lookup_csv(spark, str(tmp_path / "zones"))
    assert dict(back.dtypes)["LocationID"] == "int"
    got = {r.LocationID: tuple(r) for r in back.collect()}
    assert got[1] == (1, "Manhattan ", "Upper  East, Side", "Yellow Zone")
    assert got[2] == (2, None, 'Quoted "Name"', None)
    assert got[3][2] == "Åstoria"
