"""Trends, cohorts, distributions and correlations."""
