"""The hand-checked edge fixture: 21 trips, an 8-zone lookup and four weather days.

All rows are made up for the tests. Each trip is written as pickup time plus a
duration in seconds; an empty field is null.
"""

from __future__ import annotations

import datetime as dt

TRIPS_CSV = """\
1,Yellow,2024-01-07 08:00:00,1800,7,1,5,20,4,26.5,2.5
2,Yellow,2025-01-05 08:00:00,1200,7,1,4,16,2,18,0
3,Green,2025-01-05 09:00:00,900,8,2,3,12,3,15,
4,Green,2025-02-03 10:00:00,600,99,1,2,-10,0,-12.5,-2.5
5,Yellow,2025-02-03 11:00:00,600,,2,1,8,0,8,0
6,Yellow,2025-03-09 01:30:00,7200,1,2,10,40,8,50.5,2.5
7,Yellow,2025-01-06 12:00:00,3600,1,3,65,100,10,112.5,2.5
8,Yellow,2025-01-06 12:00:00,3600,7,1,66,100,0,100,0
9,Green,2025-01-06 13:00:00,30,7,7,0.25,25,0,25,0
10,Green,2025-01-06 14:00:00,600,7,7,0,5,0,5,0
11,Yellow,2025-01-06 15:00:00,-120,1,7,1,10,1,11,0
12,Yellow,2025-01-06 16:00:00,600,7,7,,10,0,10,0
13,Yellow,2022-12-31 23:00:00,600,7,1,2,10,0,10,0
14,Yellow,2024-01-08 12:00:00,1800,1,3,5,20,5,27.5,2.5
15,Green,2024-01-08 13:00:00,1800,7,4,5,20,0,20,0
16,Green,2025-01-06 17:00:00,1800,7,6,5,0,0,0,0
17,Yellow,2023-12-15 10:00:00,1200,7,1,4,10,1,11,0
18,Yellow,2024-12-15 10:00:00,1200,7,7,6,20,2,24.5,2.5
19,Green,2024-12-16 10:00:00,1200,7,7,2,10,0,10,
20,Yellow,2025-02-03 12:00:00,1200,7,2,4,16,0,16,0
21,Yellow,2025-01-06 18:00:00,600,7,7,2,,0,0,0
"""

LOOKUP = [
    (1, "Manhattan", "Midtown", "Yellow Zone"),
    (2, "Manhattan", "SoHo", "Yellow Zone"),
    (3, "Manhattan", "East Harlem North", "Boro Zone"),
    (4, "Manhattan", "Inwood", "Boro Zone"),
    (5, "Manhattan", "Washington Heights South", "Boro Zone"),
    (6, "Manhattan", None, "Boro Zone"),
    (7, "Queens", "Astoria", "Boro Zone"),
    (8, "Brooklyn", "Park Slope", "Boro Zone"),
]

WEATHER_JSON = ('{"daily": {"time": ["2024-01-07", "2025-01-05", "2025-01-06", "2025-02-03"], '
                '"precipitation_sum": [0.1, 3.2, 0.0, null]}}')


def _num(v):
    return None if v == "" else float(v)


def _int(v):
    return None if v == "" else int(v)


def trip_rows():
    rows = []
    for line in TRIPS_CSV.strip().splitlines():
        f = line.split(",")
        pickup = dt.datetime.fromisoformat(f[2])
        rows.append((int(f[0]), f[1], pickup, pickup + dt.timedelta(seconds=int(f[3])), _int(f[4]), _int(f[5]),
                     _num(f[6]), _num(f[7]), _num(f[8]), _num(f[9]), _num(f[10])))
    return rows


TRIP_DDL = ("id int, taxi_type string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_loc int, "
            "dropoff_loc int, trip_distance double, fare double, tip_amount double, total_amount double, "
            "congestion_surcharge double")
