"""The sliced full-history rank equals a plain per-group window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from folioflow.operators.ranking import rank_with_next
from folioflow.operators import prices as P
from folioflow.sources.tables import Tables


def _plain(df):
    w = Window.partitionBy("symbol").orderBy(*P.recency_order())
    return df.withColumn("rn", F.row_number().over(w)).withColumn("prev_price", F.lead("price").over(w))


def test_hot_symbol_with_many_minutes(spark):
    # Rows made up for the test: one hot symbol with thousands of rows over many
    # minutes (several per minute, some sharing a timestamp) and two quiet ones.
    base = dt.datetime(2025, 12, 30, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        ts = base + dt.timedelta(seconds=(i // 3) * 17)
        rows.append((f"h{i:05d}", "HOT", float(100 + i % 37), ts, base + dt.timedelta(seconds=i % 5)))
    rows += [(f"q{i}", "QA", float(i + 1), base + dt.timedelta(hours=i), base) for i in range(5)]
    rows += [("z0", "QB", 3.0, base, base)]
    df = spark.createDataFrame(rows, "id string, symbol string, price double, timestamp timestamp, created_at timestamp")
    # Symbols that are not known form a group of their own.
    df = df.withColumn("symbol", F.when(F.col("symbol") != "QB", F.col("symbol")))
    got = rank_with_next(df, "symbol", list(P.RECENCY_KEYS), "price", "rn", "prev_price", max_day_rows=100).select("id", "rn", "prev_price")
    want = _plain(df).select("id", "rn", "prev_price")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_matches_plain_window_on_prices(spark, odd_dir):
    rows = Tables(spark, odd_dir).market
    got = rank_with_next(rows, "symbol", list(P.RECENCY_KEYS), "price", "rn", "prev_price").select("id", "rn", "prev_price")
    want = _plain(rows).select("id", "rn", "prev_price")
    assert got.count() == rows.count()
    assert got.exceptAll(want).count() == 0


def test_random_histories_match_plain_window(spark):
    from hypothesis import given, settings as hsettings, strategies as st

    base = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    # Made-up rows: a few symbols, timestamps drawn from a narrow range so that
    # minutes hold many rows and equal timestamps are common.
    row = st.tuples(
        st.sampled_from(["HOT", "HOT", "HOT", "A", "B"]),
        st.integers(min_value=0, max_value=600),
        st.integers(min_value=0, max_value=3),
        st.floats(min_value=1, max_value=100, allow_nan=False),
    )

    @hsettings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=300))
    def check(rows):
        data = [
            (f"id{i:04d}", s, p, base + dt.timedelta(seconds=sec), base + dt.timedelta(seconds=c))
            for i, (s, sec, c, p) in enumerate(rows)
        ]
        df = spark.createDataFrame(data, "id string, symbol string, price double, timestamp timestamp, created_at timestamp")
        got = sorted(rank_with_next(df, "symbol", list(P.RECENCY_KEYS), "price", "rn", "prev_price", max_day_rows=50).select("id", "rn", "prev_price").collect())
        want = sorted(_plain(df).select("id", "rn", "prev_price").collect())
        assert got == want

    check()


def test_newest_per_key_matches_python(spark, odd_dir):
    rows = Tables(spark, odd_dir).market.select("symbol", "timestamp", "created_at", "id", "price").collect()
    best = {}
    for r in rows:
        k = (r.timestamp, r.created_at, r.id)
        if r.symbol not in best or k > best[r.symbol][0]:
            best[r.symbol] = (k, r.price)
    got = {r.symbol: r.price for r in P.newest_per_key(Tables(spark, odd_dir).market, ["symbol"], ["price"]).collect()}
    assert got == {s: v[1] for s, v in best.items()}
