"""Statement import against pairing the rows one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from folioflow.config import UTC
from folioflow.plans import statements as ST
from folioflow.session import work_dir
from folioflow.sources.tables import Tables


def one_by_one(lines, ledger):
    """All possible pairs sorted once, then taken in order while both sides are free."""
    pairs = sorted(
        (abs((line[5] - row[6]).days), row[6], line[5], row[5] is not None, row[5] or "", i, j)
        for i, line in enumerate(lines) for j, row in enumerate(ledger) if line[:5] == row[:5] and abs((line[5] - row[6]).days) <= ST.MAX_DAYS
    )
    taken, used = {}, set()
    for *_, i, j in pairs:
        if i not in taken and j not in used:
            taken[i] = j
            used.add(j)
    return Counter((*line, "known", *ledger[taken[i]][5:]) if i in taken else (*line, "new", None, None) for i, line in enumerate(lines))


def test_crowded_days_pair_as_one_by_one(spark):
    """Many made-up rows of equal content on neighbouring days, with and without ids."""
    import random

    draw, day = random.Random(5), dt.date(2025, 11, 1)
    content = [("A", "X", "BUY"), ("A", None, "SELL"), ("B", "X", None)]
    lines = [(*draw.choice(content), 1, 2, day + dt.timedelta(days=draw.randrange(30))) for _ in range(60)]
    ledger = [(*draw.choice(content), 1, 2, draw.choice([None, f"{i:03d}"]), day + dt.timedelta(days=draw.randrange(30))) for i in range(60)]
    frames = spark.createDataFrame(lines, "account_id string, symbol string, action string, shares long, price long, booked_on date"), spark.createDataFrame(
        ledger, "account_id string, symbol string, action string, shares long, price long, transaction_id string, transaction_date date")
    assert Counter(tuple(r) for r in ST.match_statement(*frames).collect()) == one_by_one(lines, ledger)


def test_second_import_finds_nothing_new(spark, odd_dir):
    root = work_dir(spark, "statement")
    first = ST.import_statement_job(spark, odd_dir, root=root)
    rows = Tables(spark, odd_dir).transactions.distinct()
    lines = rows.where("transaction_date >= date'2025-10-01'").select(*ST.CONTENT, F.coalesce("settlement_date", "transaction_date"))
    ledger = rows.where(F.col("created_at") < F.lit(dt.datetime(2025, 12, 1, tzinfo=UTC))).select(*ST.LEDGER)
    assert Counter(tuple(r) for r in first.collect()) == one_by_one([tuple(r) for r in lines.collect()], [tuple(r) for r in ledger.collect()])
    assert first.where("status = 'new'").count() > 0
    second = ST.import_statement_job(spark, odd_dir, root=root)
    assert second.count() == first.count() and second.where("status = 'new'").isEmpty()
