"""Clickstream analytics on Apache Spark: sessions, funnels, journeys and purchase models."""

__version__ = "0.1.0"
