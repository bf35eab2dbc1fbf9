"""Multi-stage workflow jobs."""
