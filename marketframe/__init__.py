"""Daily market data and momentum backtests on Apache Spark."""

__version__ = "0.3.0"
