"""Catalog jobs and analyses. Each takes DataFrames, plus an output location if it writes data."""
