"""Learners and their fitted models.

A learner is a frozen dataclass of hyperparameters with `fit(TrainingSet)`. A fitted model has `save(path)` and
`transform(df)`, which adds one score per class in `scores` and the index of the top-scoring class in `prediction`.
"""
