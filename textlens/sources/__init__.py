"""Input sources for letters and storage for results."""
