"""Readers for the input tables and CSV exports."""
