"""Readers for stored tables and for raw text, CSV and tab-separated files."""
