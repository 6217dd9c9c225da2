"""Whole jobs: each reads a data set folder and returns the job's result as a DataFrame."""
