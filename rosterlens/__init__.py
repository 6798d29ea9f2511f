"""Workforce analytics on Apache Spark: data preparation, attrition risk and pay equity."""

__version__ = "0.1.0"
