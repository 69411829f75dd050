"""Naive reference implementations and test tables for comparing them with the library."""
