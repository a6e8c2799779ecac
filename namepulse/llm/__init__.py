"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to the
stored tables, and ``corpus_pipeline.py`` chains five of them.
"""
