"""Tables for exploratory data analysis."""
