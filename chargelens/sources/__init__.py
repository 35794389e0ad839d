"""Readers for input tables and parsers for landed JSON and CSV files."""
