"""Carrel: circulation, catalogue and patron analytics for library consortia, on Spark."""

from carrel import models, reports
from carrel.adhoc import run_query
from carrel.periods import Period
from carrel.registry import REPORTS, run_report
from carrel.sources.folders import scratch_space
from carrel.sources.tables import Tables

__all__ = [
    "REPORTS",
    "Period",
    "Tables",
    "models",
    "reports",
    "run_query",
    "run_report",
    "scratch_space",
]
