"""Whole jobs: each reads the tables under a data folder and returns a DataFrame."""
