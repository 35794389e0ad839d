"""Estimates with quantified error: sketches, forecasts and machine learning models."""
