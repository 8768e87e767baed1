"""Entity resolution and master data management for merchant records, built on PySpark."""

from onefold.operators.normalize import CleaningRules
from onefold.plans.data_tests import run_data_tests
from onefold.plans.refresh import resolve
from onefold.plans.resolution import Resolution
from onefold.rules import MatchRules, RuleError, Thresholds, Weights
from onefold.session import build_session
from onefold.sources.inputs import Inputs
from onefold.sources.schemas import SchemaError
from onefold.sources.store import TableStore

__all__ = [
    "CleaningRules",
    "Inputs",
    "MatchRules",
    "Resolution",
    "RuleError",
    "SchemaError",
    "TableStore",
    "Thresholds",
    "Weights",
    "build_session",
    "resolve",
    "run_data_tests",
]
