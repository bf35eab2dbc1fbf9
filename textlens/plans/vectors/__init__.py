"""Term vectors, topics and their projections."""
