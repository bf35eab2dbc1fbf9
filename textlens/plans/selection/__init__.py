"""Feature, vectorizer and model selection."""
