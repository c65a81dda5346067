"""Weather flattening agrees with a plain-Python reading of the same responses.

Responses are made up for the test: valid documents, documents cut off at a
random point, error objects, null readings, arrays of unequal length and
re-fetches that revise earlier values.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwise.sources import weather

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(6)]


@st.composite
def response(draw):
    kind = draw(st.sampled_from(["ok", "ok", "ok", "cut", "error", "no_values", "garbage"]))
    days = draw(st.lists(st.sampled_from(DAYS), min_size=0, max_size=4))
    values = draw(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 0.5, 2.25, 10.0])),
                           min_size=0, max_size=5))
    doc = {"latitude": 40.7, "daily": {"time": [d.isoformat() for d in days], "precipitation_sum": values}}
    if kind == "error":
        doc = {"error": True, "reason": "limit"}
    if kind == "no_values":
        doc = {"daily": {"time": [d.isoformat() for d in days]}}
    text = json.dumps(doc)
    if kind == "cut":
        text = text[: draw(st.integers(1, max(1, len(text) - 2)))]
    if kind == "garbage":
        text = text + " trailing"
    return text


def _no_constants(name):
    raise ValueError(name)


def expected(rows):
    """Latest fetch (then larger id, then later entry) listing a date wins; broken responses count for nothing."""
    best = {}
    for fetch_id, fetched_at, text in rows:
        try:
            doc = json.loads(text, parse_constant=_no_constants)
        except ValueError:
            continue
        daily = doc.get("daily") if isinstance(doc, dict) else None
        if not isinstance(daily, dict):
            continue
        days, vals = daily.get("time"), daily.get("precipitation_sum")
        if not isinstance(days, list) or not isinstance(vals, list):
            continue
        for i, d in enumerate(days):
            if d is None:
                continue
            v = vals[i] if i < len(vals) else None
            key = (fetched_at, fetch_id, i)
            date = dt.date.fromisoformat(d)
            if date not in best or key > best[date][0]:
                best[date] = (key, v)
    return sorted((d, v) for d, (_, v) in best.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(response(), min_size=1, max_size=6), stamps=st.lists(st.integers(0, 3), min_size=6, max_size=6))
def test_flattening_matches_python(spark, texts, stamps):
    rows = [(i + 1, dt.datetime(2025, 2, 1) + dt.timedelta(days=stamps[i]), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp_ntz, payload string")
    got = sorted(tuple(r) for r in weather.flatten_weather(df).collect())
    assert got == expected(rows)
