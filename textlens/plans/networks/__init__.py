"""Neural classifiers and the stacked ensemble."""
