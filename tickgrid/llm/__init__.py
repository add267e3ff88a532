"""Operators that prepare text collections as training data for language models.

Each module holds one operator taking DataFrames and parameters.  ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
