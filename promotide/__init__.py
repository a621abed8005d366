"""Promotion demand features, forecasts and forecast monitoring on Apache Spark."""
