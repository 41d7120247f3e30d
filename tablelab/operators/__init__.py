"""Operators over DataFrames: cleaning, profiling, charts, features, models,
metrics, neighbours, clustering and record analytics."""
