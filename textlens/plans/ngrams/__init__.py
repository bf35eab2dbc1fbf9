"""Word and bigram analysis."""
