"""Marketplace order warehouse on Apache Spark: staging, star schema, marts, checks, KPIs."""

__version__ = "0.1.0"
