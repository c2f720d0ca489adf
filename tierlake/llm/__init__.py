"""Operators that turn a document corpus into training data.

Each module holds one operator; ``jobs`` applies them to the stored tables.
"""
