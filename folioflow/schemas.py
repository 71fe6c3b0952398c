"""Declared schemas of the raw tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file with a drifted type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column names and Spark types of each raw table, in stored order.
TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "raw_market_data": (
        ("id", "string"),
        ("symbol", "string"),
        ("price", "decimal(19,4)"),
        ("volume", "bigint"),
        ("open_price", "decimal(19,4)"),
        ("high_price", "decimal(19,4)"),
        ("low_price", "decimal(19,4)"),
        ("close_price", "decimal(19,4)"),
        ("adjusted_close", "decimal(19,4)"),
        ("timestamp", "timestamp"),
        ("source", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ),
    "raw_portfolio_holdings": (
        ("id", "string"),
        ("account_id", "string"),
        ("symbol", "string"),
        ("shares", "decimal(18,8)"),
        ("avg_cost", "decimal(19,4)"),
        ("sector", "string"),
        ("industry", "string"),
        ("asset_class", "string"),
        ("currency", "string"),
        ("updated_at", "timestamp"),
        ("created_at", "timestamp"),
    ),
    "raw_transactions": (
        ("transaction_id", "string"),
        ("account_id", "string"),
        ("transaction_date", "date"),
        ("symbol", "string"),
        ("action", "string"),
        ("shares", "decimal(18,8)"),
        ("price", "decimal(19,4)"),
        ("fees", "decimal(10,2)"),
        ("currency", "string"),
        ("exchange", "string"),
        ("settlement_date", "date"),
        ("notes", "string"),
        ("source", "string"),
        ("created_at", "timestamp"),
    ),
    "landed_responses": (
        ("response_id", "bigint"),
        ("endpoint", "string"),
        ("request_symbol", "string"),
        ("request_date", "date"),
        ("received_at", "timestamp"),
        ("body", "string"),
    ),
    "raw_benchmark_data": (
        ("id", "string"),
        ("symbol", "string"),
        ("price", "decimal(19,4)"),
        ("timestamp", "timestamp"),
        ("source", "string"),
        ("created_at", "timestamp"),
    ),
    "raw_economic_indicators": (
        ("id", "string"),
        ("indicator_name", "string"),
        ("indicator_value", "decimal(15,6)"),
        ("indicator_date", "date"),
        ("frequency", "string"),
        ("units", "string"),
        ("source", "string"),
        ("created_at", "timestamp"),
    ),
    "data_quality_checks": (
        ("id", "string"),
        ("check_name", "string"),
        ("table_name", "string"),
        ("check_result", "boolean"),
        ("accuracy_percentage", "decimal(5,2)"),
        ("total_records", "int"),
        ("error_details", "string"),
        ("check_timestamp", "timestamp_ntz"),
        ("dag_run_id", "string"),
        ("task_id", "string"),
    ),
    "job_runs": (
        ("id", "bigint"),
        ("dag_id", "string"),
        ("run_id", "string"),
        ("task_id", "string"),
        ("start_time", "timestamp_ntz"),
        ("end_time", "timestamp_ntz"),
        ("status", "string"),
        ("records_processed", "int"),
        ("error_message", "string"),
    ),
}

PRICE_COLUMNS = tuple(name for name, _ in TABLE_COLUMNS["raw_market_data"])
# Layout of a price row as loaded by the ingest jobs (no id or audit columns).
PRICE_LAYOUT = (
    "symbol",
    "price",
    "volume",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjusted_close",
    "timestamp",
    "source",
)


def ddl(table: str) -> str:
    return ", ".join(f"`{name}` {type_}" for name, type_ in TABLE_COLUMNS[table])


def schema(table: str) -> StructType:
    return StructType.fromDDL(ddl(table))
