"""Sync warehouse tables with a changing relational source using Spark."""

from keepstep.functions.rules import Rule
from keepstep.plans import modes
from keepstep.plans.load import Load, LoadResult
from keepstep.plans.settings import LoadSettings, Mode, SettingsError
from keepstep.sinks.change import Change
from keepstep.sinks.journal import Step
from keepstep.sinks.table import Table
from keepstep.sources.extract import FrameSource
from keepstep.sources.jdbc import Database, JdbcSource
from keepstep.streaming.arrivals import apply_arrivals

__all__ = [
    "Change",
    "Database",
    "FrameSource",
    "JdbcSource",
    "Load",
    "LoadResult",
    "LoadSettings",
    "Mode",
    "Rule",
    "SettingsError",
    "Step",
    "Table",
    "apply_arrivals",
    "modes",
]
