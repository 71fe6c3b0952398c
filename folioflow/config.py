"""Run parameters shared by every job.

Operators never read the clock: the valuation instant ``as_of`` and every
threshold come from one frozen :class:`Settings` object, so a rerun with the
same settings gives the same rows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

UTC = dt.timezone.utc

# Actions a staged transaction may carry, and the wider set the stored table allows.
CORE_ACTIONS = ("BUY", "SELL", "DIVIDEND", "SPLIT")
STORED_ACTIONS = ("BUY", "SELL", "DIVIDEND", "SPLIT", "TRANSFER_IN", "TRANSFER_OUT")
# Run statuses the run log allows.
RUN_STATUSES = ("RUNNING", "SUCCESS", "FAILED", "SKIPPED")


def _utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclasses.dataclass(frozen=True)
class Settings:
    """Parameters of one refresh.

    ``as_of`` replaces "now"; ``today`` is its UTC calendar date.
    """

    as_of: dt.datetime = dt.datetime(2025, 12, 31, 23, 0, 0, tzinfo=UTC)
    freshness_hours: int = 24
    # Valuation accepts prices strictly inside (price_min, price_max).
    price_min: str = "0.01"
    price_max: str = "50000"
    # The stored table's CHECK range for prices (inclusive).
    stored_price_max: str = "100000"
    lookback_years: int = 2
    min_transaction_date: dt.date = dt.date(2020, 1, 1)
    risk_free_rate: float = 0.05
    benchmark_symbol: str = "SPY"
    trading_days: int = 252
    # Pass marks of the five scored checks and of the refresh gate.
    freshness_pass: float = 95.0
    price_validity_pass: float = 99.0
    consistency_pass: float = 99.0
    integrity_pass: float = 98.0
    completeness_pass: float = 66.0
    gate_score: float = 60.0
    large_position: int = 1_000_000
    recent_days: int = 30
    history_days: int = 7
    # Symbols priced when nobody holds anything yet: broad funds.
    fallback_symbols: tuple[str, ...] = ("SPY", "VTI", "EFA", "AGG")
    source_label: str = "polygon"

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", _utc(self.as_of))

    def replace(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    def midnight(self, days_back: int = 0) -> dt.datetime:
        """Midnight UTC of ``today - days_back``."""
        day = self.today - dt.timedelta(days=days_back)
        return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)

    @property
    def fresh_since(self) -> dt.datetime:
        return self.as_of - dt.timedelta(hours=self.freshness_hours)

    @property
    def lookback_start(self) -> dt.datetime:
        """Midnight UTC of the same calendar day ``lookback_years`` before today."""
        t = self.today
        try:
            day = t.replace(year=t.year - self.lookback_years)
        except ValueError:  # 29 February
            day = t.replace(year=t.year - self.lookback_years, day=28)
        return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)

    @property
    def one_year_back(self) -> dt.date:
        t = self.today
        try:
            return t.replace(year=t.year - 1)
        except ValueError:
            return t.replace(year=t.year - 1, day=28)


DEFAULT = Settings()
