"""Batch jobs that take DataFrames and paths and write tables and models."""
