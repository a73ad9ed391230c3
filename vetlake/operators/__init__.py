"""Transformations from DataFrames to DataFrames.

None of them writes to the warehouse. Most are lazy; those that size their work first, or use a result several times,
run jobs when called and keep intermediate rows in the shared checkpoint folder.
"""
