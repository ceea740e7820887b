"""Event studies of index additions and deletions, on Spark.

The top-level API measures a stock's market-adjusted return between the announcement and the
effective date of its addition to or deletion from an index. The subpackages provide related
analyses, data quality checks, models, updates and streaming, and ``indexwake.plans`` has a
ready-made job for each.
"""

import sys

from pyspark import cloudpickle

from indexwake.errors import DataQualityError
from indexwake.session import build_session
from indexwake.sources.bar_store import CleanBarStore
from indexwake.sources.bars import clean_bars, first_bars, mark_clean
from indexwake.sources.events import clean_events, to_actions
from indexwake.sources.loader import EventLoader, load_bars
from indexwake.study.classification import classify
from indexwake.study.enrichment import enrich
from indexwake.study.hedges import (
    BenchmarkHedge,
    CustomHedge,
    Hedge,
    NoHedge,
    PerActionHedge,
    basket_hedge,
    hedge_by_name,
)
from indexwake.study.outliers import flag_outliers, score_outliers
from indexwake.study.runner import EventStudy, StudyConfig, StudyResult, summarize
from indexwake.study.summary import group_summary, read_summary

__all__ = [
    "BenchmarkHedge",
    "CleanBarStore",
    "CustomHedge",
    "DataQualityError",
    "EventLoader",
    "EventStudy",
    "Hedge",
    "NoHedge",
    "PerActionHedge",
    "StudyConfig",
    "StudyResult",
    "basket_hedge",
    "build_session",
    "classify",
    "clean_bars",
    "clean_events",
    "enrich",
    "first_bars",
    "flag_outliers",
    "group_summary",
    "hedge_by_name",
    "load_bars",
    "mark_clean",
    "read_summary",
    "score_outliers",
    "summarize",
    "to_actions",
]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need only NumPy, pandas and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
