"""Fitting, tuning, validating and applying the two tree models with Spark ML."""
