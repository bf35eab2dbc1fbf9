"""Extraction and storage of scalar features and normalized text."""
