"""Properties that hold on any data: allocations add up, results ignore
partitioning and row order, accepted plus rejected rows make the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from folioflow.operators import constraints as C
from folioflow.plans import models, reports
from folioflow.sources.tables import Tables


def test_account_allocations_sum_to_100(spark, data_dir):
    mart = models.account_portfolio_performance_job(spark, data_dir)
    sums = mart.groupBy("account_id").agg(F.sum("allocation_percentage").alias("s"), F.max("total_portfolio_value").alias("v"))
    bad = sums.where((F.col("v") > 0) & (F.abs(F.col("s") - 100) > 1e-6)).count()
    assert bad == 0


def test_book_allocations_sum_to_100(spark, odd_dir):
    mart = models.portfolio_performance_view(spark, odd_dir)
    assert abs(mart.agg(F.sum("allocation_percentage")).first()[0] - 100) < 1e-6


def test_results_ignore_partitioning(spark, odd_dir):
    def run():
        rows = []
        for job in (models.stg_market_data_job, reports.daily_closes_job, reports.portfolio_daily_returns_job):
            rows.append(sorted(map(repr, job(spark, odd_dir).collect())))
        return rows

    before = run()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_results_ignore_row_order(spark, odd_dir):
    market = Tables(spark, odd_dir).market
    shuffled = market.orderBy(F.rand(7)).repartition(5)
    from folioflow.operators import prices as P

    a = sorted(map(repr, P.latest_fresh_prices(market).collect()))
    b = sorted(map(repr, P.latest_fresh_prices(shuffled).collect()))
    assert a == b


def test_accepted_plus_rejected_is_the_input(spark, odd_dir):
    t = Tables(spark, odd_dir)
    for table, rules in (("raw_transactions", C.transaction_rules()), ("raw_market_data", C.price_rules())):
        df = getattr(t, table)
        checked = C.check_rows(df, rules)
        assert C.accepted(checked).count() + C.rejected(checked).count() == df.count()
