"""Landed-response parsers against a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from folioflow.sources import landed as L
from folioflow.sources.tables import Tables

UTC = dt.timezone.utc


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool) and not (isinstance(x, float) and math.isnan(x))


def _p4(x):
    return Decimal(repr(x) if isinstance(x, float) else str(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _rows(spark, folder, endpoint):
    df = Tables(spark, folder).landed.where(f"endpoint = '{endpoint}'")
    return df.collect()


def _body(text):
    try:
        b = json.loads(text)
    except ValueError:
        return None
    if not isinstance(b, dict) or b.get("status") == "ERROR":
        return None
    return b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_trades(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for r in _rows(spark, path, "last_trade"):
        b = _body(r.body)
        res = b.get("results") if b else None
        if not isinstance(res, dict):
            continue
        if not (isinstance(res.get("T"), str) and all(_num(res.get(k)) for k in ("p", "s", "t"))):
            continue
        micros = int(res["t"]) // 1000
        expected[r.response_id] = (res["T"], _p4(res["p"]), int(res["s"]), dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros))
    got = {
        r.response_id: (r.symbol, r.price, r.volume, r.timestamp.astimezone(UTC) if r.timestamp.tzinfo else r.timestamp.replace(tzinfo=UTC))
        for r in L.parse_last_trades(Tables(spark, path).landed).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == v, k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_bars(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = set()
    for r in _rows(spark, path, "daily_bars"):
        b = _body(r.body)
        bars = b.get("results") if b else None
        if not isinstance(bars, list) or not bars:
            continue
        if not all(isinstance(x, dict) and all(_num(x.get(k)) for k in "tohlcv") for x in bars):
            continue
        for x in bars:
            expected.add((r.response_id, r.request_symbol, int(x["t"]), _p4(x["c"]), _p4(x["o"]), int(x["v"])))
    got = {
        (r.response_id, r.symbol, int(r.timestamp.replace(tzinfo=UTC).timestamp() * 1000) if r.timestamp.tzinfo is None else int(r.timestamp.timestamp() * 1000), r.close_price, r.open_price, r.volume)
        for r in L.parse_daily_bars(Tables(spark, path).landed).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_info_and_open_close(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = set()
    for r in _rows(spark, path, "company_info"):
        b = _body(r.body)
        res = b.get("results") if b else None
        if isinstance(res, dict) and isinstance(res.get("ticker"), str):
            expected.add((r.response_id, res["ticker"], res.get("name"), res.get("homepage_url")))
    got = {(r.response_id, r.symbol, r.name, r.homepage_url) for r in L.parse_company_info(Tables(spark, path).landed).collect()}
    assert got == expected

    expected = set()
    for r in _rows(spark, path, "open_close"):
        b = _body(r.body)
        if b and isinstance(b.get("symbol"), str) and all(_num(b.get(k)) for k in ("open", "high", "low", "close", "volume")):
            expected.add((r.response_id, b["symbol"], _p4(b["close"]), int(b["volume"]), r.request_date))
    got = {
        (r.response_id, r.symbol, r.close_price, r.volume, (r.timestamp if r.timestamp.tzinfo is None else r.timestamp.astimezone(UTC)).date())
        for r in L.parse_open_close(Tables(spark, path).landed).collect()
    }
    assert got == expected


def test_case_sensitive_keys_and_bad_bodies(spark):
    # Bodies made up for the test: a valid trade, an error body, truncated JSON,
    # a missing size, a size in exponent form and a ticker given as a number.
    rows = [
        (1, '{"status":"OK","results":{"T":"AAA","t":1735689600123456789,"p":10.12345,"s":100}}'),
        (2, '{"status":"ERROR","error":"Ticker not found"}'),
        (3, '{"status":"OK","results":{"T":"BBB","t":1735689600000000000,"p":1'),
        (4, '{"status":"OK","results":{"T":"CCC","t":1735689600000000000,"p":1.5}}'),
        (5, '{"status":"OK","results":{"T":"DDD","t":1735689600000000000,"p":2.5,"s":1.5e3}}'),
        (6, '{"status":"OK","results":{"T":7,"t":1735689600000000000,"p":2.5,"s":1}}'),
    ]
    df = spark.createDataFrame(
        [(i, "last_trade", "X", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, tzinfo=UTC), b) for i, b in rows],
        "response_id bigint, endpoint string, request_symbol string, request_date date, received_at timestamp, body string",
    )
    got = {r.response_id: r for r in L.parse_last_trades(df).collect()}
    assert sorted(got) == [1, 5]
    assert got[1].symbol == "AAA" and got[1].price == Decimal("10.1235") and got[1].volume == 100
    assert got[5].volume == 1500
