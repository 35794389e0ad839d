"""Analytical reports built on the models: leaderboards, trends, coverage gaps and prices."""
