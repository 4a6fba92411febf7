"""Spark pipeline for taxi trips: Bronze, Silver and Gold layers, with data quality checks, reports and models."""

__version__ = "0.2.0"
