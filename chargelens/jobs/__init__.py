"""Idempotent batch jobs that load the sources and build the warehouse."""
