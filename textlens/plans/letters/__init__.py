"""Loading, validating and cleaning the letters."""
