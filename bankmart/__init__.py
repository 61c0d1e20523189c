"""A marketing data warehouse for a retail bank, built from raw source feeds with PySpark."""

from bankmart.settings import Settings

__all__ = ["Settings"]
