"""Naive Bayes, tree and support-vector classifiers, and their diagnostics."""
