"""Relational operators over DataFrames: filters, joins, aggregates, windows,
ordering, set operations, nested values, change sets and stable keys."""
