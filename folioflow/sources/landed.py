"""Parsers of landed market-data API responses.

Each response body is JSON text. It is parsed once per row into a VARIANT
(``try_parse_json``: invalid text gives NULL instead of failing the job), and
fields are read by case-sensitive path, so the ticker ``T`` and the time
``t`` stay distinct. A required field must exist and have the right kind of
value (text or number); otherwise the response yields no row. Everything is
a built-in expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import round_half_up

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def body_variant(col: str = "body") -> Column:
    return F.try_parse_json(F.col(col))


def _at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (NULL when the path is absent)."""
    return F.schema_of_variant(_at(v, path))


def is_number(v: Column, path: str) -> Column:
    k = kind(v, path)
    return F.coalesce(k.isin(*NUMERIC_TYPES) | k.startswith("DECIMAL"), F.lit(False))


def is_text(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == "STRING", F.lit(False))


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).startswith("ARRAY"), F.lit(False))


def text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def price4(v: Column, path: str) -> Column:
    """A number rounded half up to 4 places as decimal(19,4)."""
    return round_half_up(F.try_variant_get(v, path, "decimal(38,18)"), 4)


def whole(v: Column, path: str) -> Column:
    """A number truncated toward zero as bigint (1.5e3 gives 1500)."""
    return F.try_variant_get(v, path, "decimal(38,18)").try_cast("bigint")


def ok_response(df: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint with valid JSON whose status is not ERROR."""
    v = body_variant()
    return (
        df.where(F.col("endpoint") == F.lit(endpoint))
        .withColumn("_v", v)
        .where(F.col("_v").isNotNull() & F.coalesce(text(F.col("_v"), "$.status") != "ERROR", F.lit(True)))
    )


def date_midnight_utc(col: Column) -> Column:
    """00:00:00 UTC of a DATE, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col).cast("bigint") * 86400)


def parse_last_trades(landed: DataFrame) -> DataFrame:
    """One quote per valid last-trade response: symbol, price, size and trade time."""
    rows = ok_response(landed, "last_trade")
    v = F.col("_v")
    required = (
        is_object(v, "$.results")
        & is_text(v, "$.results.T")
        & is_number(v, "$.results.p")
        & is_number(v, "$.results.s")
        & is_number(v, "$.results.t")
    )
    nanos = F.try_variant_get(v, "$.results.t", "decimal(38,0)")
    return rows.where(required).select(
        "response_id",
        "received_at",
        text(v, "$.results.T").alias("symbol"),
        price4(v, "$.results.p").alias("price"),
        whole(v, "$.results.s").alias("volume"),
        F.timestamp_micros(F.floor(nanos / 1000).try_cast("bigint")).alias("timestamp"),
    )


def parse_open_close(landed: DataFrame) -> DataFrame:
    """One bar per valid daily open-close response, dated at the requested day."""
    rows = ok_response(landed, "open_close")
    v = F.col("_v")
    required = is_text(v, "$.symbol")
    for field in ("open", "high", "low", "close", "volume"):
        required = required & is_number(v, f"$.{field}")
    close = price4(v, "$.close")
    return rows.where(required).select(
        "response_id",
        text(v, "$.symbol").alias("symbol"),
        date_midnight_utc(F.col("request_date")).alias("timestamp"),
        close.alias("price"),
        price4(v, "$.open").alias("open_price"),
        price4(v, "$.high").alias("high_price"),
        price4(v, "$.low").alias("low_price"),
        close.alias("close_price"),
        whole(v, "$.volume").alias("volume"),
    )


BAR_FIELDS = ("t", "o", "h", "l", "c", "v")


def parse_daily_bars(landed: DataFrame) -> DataFrame:
    """One row per bar of each valid daily-bars response; one bad bar drops the response."""
    rows = ok_response(landed, "daily_bars")
    v = F.col("_v")
    bars = F.try_variant_get(v, "$.results", "array<variant>")

    def complete(bar: Column) -> Column:
        ok = F.lit(True)
        for f in BAR_FIELDS:
            ok = ok & is_number(bar, f"$.{f}")
        return ok

    kept = rows.where(is_array(v, "$.results") & F.forall(bars, complete)).select(
        "response_id", "received_at", F.col("request_symbol").alias("symbol"), F.explode(bars).alias("_bar")
    )
    b = F.col("_bar")
    close = price4(b, "$.c")
    return kept.select(
        "response_id",
        "received_at",
        "symbol",
        F.timestamp_millis(F.try_variant_get(b, "$.t", "decimal(38,0)").try_cast("bigint")).alias("timestamp"),
        close.alias("price"),
        price4(b, "$.o").alias("open_price"),
        price4(b, "$.h").alias("high_price"),
        price4(b, "$.l").alias("low_price"),
        close.alias("close_price"),
        whole(b, "$.v").alias("volume"),
    )


PROFILE_TEXT = ("name", "market", "locale", "primary_exchange", "type", "currency_name", "description", "homepage_url")
PROFILE_NUMBERS = ("market_cap", "share_class_shares_outstanding", "weighted_shares_outstanding")


def parse_company_info(landed: DataFrame) -> DataFrame:
    """One profile per valid company-information response."""
    rows = ok_response(landed, "company_info")
    v = F.col("_v")
    kept = rows.where(is_object(v, "$.results") & is_text(v, "$.results.ticker"))
    return kept.select(
        "response_id",
        "received_at",
        text(v, "$.results.ticker").alias("symbol"),
        *[text(v, f"$.results.{f}").alias(f) for f in PROFILE_TEXT],
        whole(v, "$.results.total_employees").alias("total_employees"),
        *[F.try_variant_get(v, f"$.results.{f}", "double").alias(f) for f in PROFILE_NUMBERS],
    )


# Expected-result SQL (DuckDB) stating what each parser returns.
_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def _ok_sql(endpoint: str) -> str:
    return (
        f"SELECT * FROM landed_responses WHERE endpoint = '{endpoint}' AND json_valid(body) "
        "AND json_type(body) = 'OBJECT' AND COALESCE(json_extract_string(body, '$.status'), '') <> 'ERROR'"
    )


def _p4_sql(path: str, doc: str = "body") -> str:
    return f"CAST(ROUND(CAST(json_extract({doc}, '{path}') AS DECIMAL(38,10)), 4) AS DECIMAL(19,4))"


def _whole_sql(path: str, doc: str = "body") -> str:
    return f"CAST(trunc(CAST(json_extract({doc}, '{path}') AS DOUBLE)) AS BIGINT)"


PARSE_LAST_TRADES_SQL = f"""
WITH ok AS ({_ok_sql('last_trade')})
SELECT response_id, received_at, json_extract_string(body, '$.results.T') AS symbol,
       {_p4_sql('$.results.p')} AS price, {_whole_sql('$.results.s')} AS volume,
       make_timestamp(CAST(CAST(json_extract(body, '$.results.t') AS HUGEINT) // 1000 AS BIGINT)) AS "timestamp"
FROM ok
WHERE json_type(body, '$.results') = 'OBJECT' AND json_type(body, '$.results.T') = 'VARCHAR'
  AND json_type(body, '$.results.p') IN {_NUMERIC} AND json_type(body, '$.results.s') IN {_NUMERIC}
  AND json_type(body, '$.results.t') IN {_NUMERIC}
"""

PARSE_OPEN_CLOSE_SQL = f"""
WITH ok AS ({_ok_sql('open_close')})
SELECT response_id, json_extract_string(body, '$.symbol') AS symbol, CAST(request_date AS TIMESTAMP) AS "timestamp",
       {_p4_sql('$.close')} AS price, {_p4_sql('$.open')} AS open_price, {_p4_sql('$.high')} AS high_price,
       {_p4_sql('$.low')} AS low_price, {_p4_sql('$.close')} AS close_price, {_whole_sql('$.volume')} AS volume
FROM ok
WHERE json_type(body, '$.symbol') = 'VARCHAR'
  AND json_type(body, '$.open') IN {_NUMERIC} AND json_type(body, '$.high') IN {_NUMERIC}
  AND json_type(body, '$.low') IN {_NUMERIC} AND json_type(body, '$.close') IN {_NUMERIC}
  AND json_type(body, '$.volume') IN {_NUMERIC}
"""

PARSE_DAILY_BARS_SQL = f"""
WITH ok AS ({_ok_sql('daily_bars')}),
arr AS (SELECT response_id, received_at, request_symbol, CAST(json_extract(body, '$.results') AS JSON[]) AS bars
        FROM ok WHERE json_type(body, '$.results') = 'ARRAY'),
good AS (SELECT * FROM arr WHERE len(bars) > 0 AND list_bool_and(list_transform(bars, lambda b: COALESCE(
           json_type(b, '$.t') IN {_NUMERIC} AND json_type(b, '$.o') IN {_NUMERIC} AND json_type(b, '$.h') IN {_NUMERIC}
           AND json_type(b, '$.l') IN {_NUMERIC} AND json_type(b, '$.c') IN {_NUMERIC} AND json_type(b, '$.v') IN {_NUMERIC}, false)))),
bar AS (SELECT response_id, received_at, request_symbol, unnest(bars) AS b FROM good)
SELECT response_id, received_at, request_symbol AS symbol,
       make_timestamp(CAST(CAST(json_extract(b, '$.t') AS HUGEINT) * 1000 AS BIGINT)) AS "timestamp",
       {_p4_sql('$.c', 'b')} AS price, {_p4_sql('$.o', 'b')} AS open_price, {_p4_sql('$.h', 'b')} AS high_price,
       {_p4_sql('$.l', 'b')} AS low_price, {_p4_sql('$.c', 'b')} AS close_price, {_whole_sql('$.v', 'b')} AS volume
FROM bar
"""

PARSE_COMPANY_INFO_SQL = f"""
WITH ok AS ({_ok_sql('company_info')})
SELECT response_id, received_at, json_extract_string(body, '$.results.ticker') AS symbol,
       {", ".join(f"json_extract_string(body, '$.results.{f}') AS {f}" for f in PROFILE_TEXT)},
       CAST(trunc(TRY_CAST(json_extract_string(body, '$.results.total_employees') AS DOUBLE)) AS BIGINT) AS total_employees,
       {", ".join(f"TRY_CAST(json_extract_string(body, '$.results.{f}') AS DOUBLE) AS {f}" for f in PROFILE_NUMBERS)}
FROM ok
WHERE json_type(body, '$.results') = 'OBJECT' AND json_type(body, '$.results.ticker') = 'VARCHAR'
"""
