"""Column expressions: text cleaning and keys, amounts, dates and nested values.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""
