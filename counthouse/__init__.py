"""Counthouse: a banking data platform on Spark, from CDC ingestion to risk and profitability reporting."""

from counthouse.session import build_session
from counthouse.sources.catalog import Sources
from counthouse.sources.stored_table import StoredTable

__all__ = ["Sources", "StoredTable", "build_session"]
