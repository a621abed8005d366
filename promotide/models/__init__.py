"""Fitting, validating, explaining and storing sales models with Spark ML."""
