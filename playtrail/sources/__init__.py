"""Locate the raw inputs and parse them into DataFrames."""
