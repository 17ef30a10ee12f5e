"""Readers for delivered CSV text, CSV files and the document collection."""
