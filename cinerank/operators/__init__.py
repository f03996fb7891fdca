"""Reusable ``DataFrame -> DataFrame`` operators that take column names.

They work on any rated, tagged catalogue, compose with ``DataFrame.transform``,
and use only built-in Spark expressions.
"""
