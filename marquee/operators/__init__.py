"""Relational operators over DataFrames; none of them collects table data."""
