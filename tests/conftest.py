"""The Spark session that all tests share."""

from table_checks import spark  # the fixture

__all__ = ["spark"]
