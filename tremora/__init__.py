"""Tremora: cleaning, analysis and magnitude models for earthquake catalogs on Apache Spark."""

__version__ = "0.1.0"
