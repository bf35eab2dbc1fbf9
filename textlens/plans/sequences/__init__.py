"""Word ids, id sequences and word embeddings."""
