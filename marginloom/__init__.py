"""Retail profitability on Spark: from messy shop exports to tested contribution margins."""

__version__ = "0.1.0"
