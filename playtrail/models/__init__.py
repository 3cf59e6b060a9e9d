"""Models trained on listening history.

Data that scales with the number of users or the catalog size stays in DataFrames; only fixed-size
coefficients and aggregates are collected to the driver. Models with a ``cutoff`` train only on
listens before it.
"""
