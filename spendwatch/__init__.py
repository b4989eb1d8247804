"""Card-transaction cleaning, star-schema loading and fraud analytics on Spark."""

__version__ = "0.1.0"
