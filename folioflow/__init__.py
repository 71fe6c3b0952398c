"""folioflow: portfolio analytics as Spark DataFrame jobs.

Market-data payloads, holdings and transactions become typed tables; every
position is valued at its latest price; profit and loss, allocation,
concentration, sector and trading summaries, time-weighted return, Sharpe
ratio and alpha are reported; data quality is scored by checks and declarative
expectations that gate each refresh.
"""

from .config import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
