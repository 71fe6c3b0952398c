"""Price operators: validity, flags, newest price per symbol, daily closes.

Newest-row-per-key lookups are written as aggregates of ``max(struct(...))``
or as a row-number filter that Spark turns into a ``WindowGroupLimit``. Both
reduce rows inside each map task before the shuffle, so a symbol holding a
large share of the table never sends all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.exprs import dec, false_if_null, ts_lit, utc_date

# Order of observations of one symbol: later timestamp, then later landing, then larger id.
RECENCY_KEYS = ("timestamp", "created_at", "id")
MICROS_PER_HOUR = 3_600_000_000


def recency_order() -> list[Column]:
    return [F.col(k).desc() for k in RECENCY_KEYS]


def observable(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows already observed at ``as_of`` (future-dated rows are not)."""
    return market.where(F.col("timestamp") <= ts_lit(settings.as_of))


def valid_prices(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows priced strictly inside (price_min, price_max) and inside the lookback."""
    return market.where(
        (F.col("price") > dec(settings.price_min))
        & (F.col("price") < dec(settings.price_max))
        & (F.col("timestamp") >= ts_lit(settings.lookback_start))
    )


def is_fresh(settings: Settings = DEFAULT) -> Column:
    return false_if_null(F.col("timestamp") >= ts_lit(settings.fresh_since))


def has_volume() -> Column:
    return false_if_null(F.col("volume") > 0)


def price_flags(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return market.select("id", is_fresh(settings).alias("is_fresh"), has_volume().alias("has_volume"))


def newest_per_key(df: DataFrame, keys: list[str], payload: list[str], order: tuple[str, ...] = RECENCY_KEYS) -> DataFrame:
    """One row per key: the row that is largest by ``order``.

    An aggregate of ``max(struct(order..., payload...))``: partial aggregation
    keeps one row per key and map task, so hot keys cost no extra shuffle.
    ``order`` must end in a unique column so payload never decides the max.
    """
    fields = list(order) + [p for p in payload if p not in order]
    best = F.max(F.struct(*[F.col(f) for f in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def latest_market_prices(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Newest observable raw row per symbol, any age or price."""
    return newest_per_key(observable(market, settings), ["symbol"], ["price", "volume", "timestamp", "source"])


def top_two(valid: DataFrame) -> DataFrame:
    """The newest and next-newest rows of each symbol, with ``rn`` 1 or 2.

    Filtering on ``rn <= 2`` right after ``row_number`` lets Spark plan a
    partial ``WindowGroupLimit`` before the exchange.
    """
    w = Window.partitionBy("symbol").orderBy(*recency_order())
    return valid.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)


def latest_fresh_prices(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Newest valid observable price per symbol, kept only when fresh.

    daily_change_pct is the fraction changed since the symbol's next-newest
    valid row (any age), 0 when there is none.
    """
    rows = valid_prices(observable(market, settings), settings).select(
        "symbol", "price", "volume", "timestamp", "created_at", "id"
    )
    ranked = top_two(rows)
    w = Window.partitionBy("symbol").orderBy("rn")
    prev = F.lead("price").over(w)
    with_prev = ranked.withColumn("_prev", prev).where(F.col("rn") == 1)
    change = F.when(
        F.col("_prev").isNotNull(),
        (F.col("price") - F.col("_prev")).cast("double") / F.col("_prev").cast("double"),
    ).otherwise(F.lit(0.0))
    return with_prev.where(is_fresh(settings)).select(
        "symbol",
        F.col("price").alias("current_price"),
        change.alias("daily_change_pct"),
        "volume",
        F.col("timestamp").alias("price_timestamp"),
    )


def daily_closes(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Close (last valid price of each UTC day) and return per symbol and day.

    The first aggregate reduces the history to one row per symbol and day;
    the window then sees at most one row per calendar day of each symbol.
    """
    rows = valid_prices(observable(market, settings), settings).withColumn("trade_date", utc_date("timestamp"))
    closes = newest_per_key(rows, ["symbol", "trade_date"], ["price"]).withColumnRenamed("price", "close")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close").over(w)
    return closes.select(
        "symbol",
        "trade_date",
        "close",
        (F.col("close").cast("double") / prev.cast("double") - 1).alias("daily_return"),
        prev.alias("prev_close"),
        F.lag("trade_date").over(w).alias("prev_date"),
    )


def hourly_bars(market: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open, high, low and close price of each symbol and UTC clock hour with valid observable prices.

    Of rows with the same symbol and time only the one that landed last counts.
    """
    rows = valid_prices(observable(market, settings), settings)
    last = newest_per_key(rows, ["symbol", "timestamp"], ["price"], order=("created_at", "id"))
    micros = F.unix_micros("timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
    return last.groupBy("symbol", hour.alias("bar_start")).agg(
        F.min_by("price", "timestamp").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "timestamp").alias("close_price"),
        F.count(F.lit(1)).alias("prices"),
    )


def benchmark_returns(benchmark: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily returns of one benchmark index from its newest price of each UTC day; none after a price of 0."""
    rows = (
        benchmark.where(F.col("symbol") == F.lit(settings.benchmark_symbol))
        .where(F.col("timestamp") <= ts_lit(settings.as_of))
        .withColumn("trade_date", utc_date("timestamp"))
    )
    closes = newest_per_key(rows, ["symbol", "trade_date"], ["price"])
    # After the aggregate there is one row per calendar day of one index.
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("price").over(w)
    return closes.select("trade_date", (F.try_divide(F.col("price").cast("double"), prev.cast("double")) - 1).alias("benchmark_return")).where(
        F.col("benchmark_return").isNotNull()
    )


# Expected-result SQL (DuckDB, default settings) stating what each price query returns.
VALID_PRICES_SQL = """
SELECT * FROM raw_market_data
WHERE price > 0.01 AND price < 50000
  AND "timestamp" >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
"""

PRICE_FLAGS_SQL = """
SELECT id,
       COALESCE("timestamp" >= TIMESTAMPTZ '2025-12-30 23:00:00+00', false) AS is_fresh,
       COALESCE(volume > 0, false) AS has_volume
FROM raw_market_data
"""

LATEST_MARKET_PRICES_SQL = """
SELECT symbol, price, volume, "timestamp", source FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, created_at DESC, id DESC) AS rn
  FROM raw_market_data WHERE "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
) WHERE rn = 1
"""

LATEST_FRESH_PRICES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, created_at DESC, id DESC) AS rn
  FROM raw_market_data
  WHERE price > 0.01 AND price < 50000
    AND "timestamp" >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
    AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
)
SELECT a.symbol, a.price AS current_price,
       CASE WHEN b.price IS NULL THEN 0.0 ELSE CAST((a.price - b.price) AS DOUBLE) / CAST(b.price AS DOUBLE) END AS daily_change_pct,
       a.volume, a."timestamp" AS price_timestamp
FROM ranked a LEFT JOIN ranked b ON a.symbol = b.symbol AND b.rn = 2
WHERE a.rn = 1 AND a."timestamp" >= TIMESTAMPTZ '2025-12-30 23:00:00+00'
"""

DAILY_CLOSES_SQL = """
WITH v AS (
  SELECT symbol, price, CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date,
         row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', "timestamp") AS DATE)
                            ORDER BY "timestamp" DESC, created_at DESC, id DESC) AS rn
  FROM raw_market_data
  WHERE price > 0.01 AND price < 50000
    AND "timestamp" >= TIMESTAMPTZ '2023-12-31 00:00:00+00'
    AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:00:00+00'
)
SELECT symbol, trade_date, price AS close,
       CAST(price AS DOUBLE) / CAST(lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS DOUBLE) - 1 AS daily_return
FROM v WHERE rn = 1
"""

HOURLY_BARS_SQL = """
SELECT symbol, date_trunc('hour', "timestamp") AS bar_start, arg_min(price, "timestamp") AS open_price, MAX(price) AS high_price,
       MIN(price) AS low_price, arg_max(price, "timestamp") AS close_price, COUNT(*) AS prices
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY created_at DESC, id DESC) AS rn FROM raw_market_data
      WHERE price > 0.01 AND price < 50000 AND "timestamp" BETWEEN TIMESTAMPTZ '2023-12-31 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 23:00:00+00')
WHERE rn = 1 GROUP BY ALL
"""
