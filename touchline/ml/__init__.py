"""Fitted preprocessing, the five model families and their hyperparameter search."""
