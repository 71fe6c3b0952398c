"""Results do not depend on the session time zone: instants are literals, and
calendar dates, months and text forms of timestamps are taken in UTC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from folioflow.plans import ingest, quality, reports

JOBS = [
    reports.daily_closes_job,
    reports.quality_history_job,
    reports.latest_fresh_prices_job,
    reports.transaction_summary_job,
    quality.check_freshness_job,
    quality.check_completeness_job,
    quality.store_failures_job,
    ingest.record_run_audit_job,
    ingest.parse_open_close_job,
    ingest.write_time_partitioned_job,
]


def _rows(df):
    cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, TimestampType) else F.col(c.name) for c in df.schema.fields]
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_zone(spark, odd_dir, job):
    utc = _rows(job(spark, odd_dir))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = _rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
