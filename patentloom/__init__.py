"""Patent analytics on Spark: load bulk dumps, clean them into a warehouse and report on it."""

__version__ = "0.1.0"
