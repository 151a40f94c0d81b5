"""Relational data modelling on Spark: load, audit, normalize, summarize and lay out tables."""

__version__ = "0.1.0"
