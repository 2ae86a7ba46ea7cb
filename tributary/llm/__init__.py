"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator: a function from DataFrames to DataFrames that
works on whole tables and whole texts. ``queries`` applies them to the tables
of a folder.
"""
