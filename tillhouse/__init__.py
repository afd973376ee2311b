"""Tillhouse: a retail sales data warehouse on Spark, from CSV ingestion to dashboard metrics."""

__version__ = "0.1.0"
