"""Incremental updates of letters, features and predictions from new arrivals."""
