"""Data quality validation for change data capture (CDC) feeds and batch tables on Apache Spark."""

__version__ = "0.1.0"
