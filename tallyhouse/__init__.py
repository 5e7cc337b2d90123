"""Tallyhouse: sales analytics for a wholesale distributor's orders, on Apache Spark."""

from tallyhouse.session import build_session
from tallyhouse.sources.star import Star
from tallyhouse.sources.tables import StoredTable

__all__ = ["Star", "StoredTable", "build_session"]
