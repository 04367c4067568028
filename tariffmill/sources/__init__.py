"""Readers for raw pages, responses, manually maintained lookups and tables."""
