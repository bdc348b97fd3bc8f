"""Operators that turn a raw text corpus into training data for a language model.

Unless documented otherwise, each operator reads ``doc_id`` and ``text``, ignores other columns regardless of name,
treats null text as empty, processes full texts of any length, and returns no rows for empty input.
"""
