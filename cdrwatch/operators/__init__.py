"""Transforms from DataFrames to DataFrames or fitted models. Extra input columns pass through."""
