"""Baseline predictors and their evaluation metrics."""
