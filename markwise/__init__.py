"""Exam analytics on Spark: from teachers' mark sheets to study plans, forecasts and report feeds."""

from markwise.plans.analysis import Analysis
from markwise.settings import Settings
from markwise.sources.inputs import Inputs

__all__ = ["Analysis", "Inputs", "Settings"]
