"""Batch and streaming Spark analytics for e-commerce event logs."""

from eventlens.session import build_session
from eventlens.storage.tables import read_table

__all__ = ["build_session", "read_table"]
