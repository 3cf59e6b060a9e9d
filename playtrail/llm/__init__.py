"""Text preprocessing for language model training.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and null text
is always treated as empty. Extra columns are allowed: an operator that passes its input through
overwrites those that share a name with its output columns and preserves the rest.

Nothing else in the library depends on this package.
"""
