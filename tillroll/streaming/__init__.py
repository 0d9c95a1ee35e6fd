"""Structured Streaming jobs: continuous bronze ingestion, an always-current
store KPI mart and a type 2 customer history maintained from the change feed.

Every stream keeps its progress in a checkpoint below the shared folder, so
a stopped job restarts where it left off and no input row lands twice.
"""
