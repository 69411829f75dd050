"""Batch jobs on DataFrames and tables. Inputs and thresholds are passed as arguments."""
