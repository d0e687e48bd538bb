"""Operators that prepare text for language-model training.

Every operator takes and returns Spark DataFrames.  Nothing else in the
library imports this package.
"""
