"""Whole jobs: each reads the source tables from a folder and returns a DataFrame.

Every job function takes ``(spark, source_dir)`` plus keyword parameters
with the production defaults, so a scheduler or a notebook can call it
directly.
"""
