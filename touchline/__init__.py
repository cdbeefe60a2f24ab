"""Touchline: Spark jobs for football match feature engineering, outcome models and evaluation."""

__version__ = "0.1.0"
