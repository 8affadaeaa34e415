"""Migrate debts from a legacy collection system to a normalised data model using Spark."""

__version__ = "0.1.0"
