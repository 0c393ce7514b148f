"""Two-level running aggregates against a direct computation in Python (rows made up for the test)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from chainstat.operators import Running, ordinal, running_aggregates


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"  # one key holds two thirds of the rows
        day = None if i % 53 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randrange(20), hours=rnd.randrange(24))
        value = None if i % 11 == 0 else rnd.randrange(-5, 6)
        rows.append((key, day, f"e{i:04d}", value))
    return rows


def _brute(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[2]))
        total, low, seen_low = None, None, None
        for i, (_, _, entry, value) in enumerate(group, start=1):
            if value is not None:
                total = value if total is None else total + value
            out[entry] = (i, total, seen_low)
            if value is not None:
                low = value if low is None else min(low, value)
            seen_low = low
    return out


def test_running_aggregates_match_direct_computation(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, ts timestamp, entry string, value int").repartition(5)
    order = [F.col("ts").asc_nulls_first(), F.col("entry")]
    got = running_aggregates(df, ["key"], F.to_date("ts"), order, [
        Running("n", "sum", F.lit(1)), Running("total", "sum", F.col("value")),
        Running("low_before", "min", F.col("value"), inclusive=False)])
    result = {r.entry: (r.n, r.total, r.low_before) for r in got.collect()}
    assert result == _brute(rows)


def test_ordinal_numbers_each_key_from_one(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, ts timestamp, entry string, value int")
    got = ordinal(df, ["key"], F.to_date("ts"), [F.col("ts").asc_nulls_first(), F.col("entry")])
    want = _brute(rows)
    assert {r.entry: r._seq for r in got.collect()} == {e: v[0] for e, v in want.items()}

