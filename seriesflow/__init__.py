"""Seriesflow turns landed public-health feeds into chart-ready time-series tables on Spark."""

__version__ = "0.3.0"
