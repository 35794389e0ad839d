"""Declarative data quality checks on the models, and audits for diagnosing failures."""
