"""Sync keyed data lake tables with change data capture (CDC) feeds on Spark."""

from lakeward.session import build_session
from lakeward.spec import TableSpec

__all__ = ["TableSpec", "build_session"]
