"""Cross-exchange market analytics on Spark: land, load, flatten, detect spreads and report."""

__version__ = "0.1.0"
