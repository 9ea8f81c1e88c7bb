"""Operators that turn raw text into training data for language models.

Each module holds one operator that takes and returns DataFrames;
``jobs`` applies them to a folder of source tables.
"""
