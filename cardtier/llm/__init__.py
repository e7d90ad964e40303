"""Operators that prepare documents for language-model training.

Each module holds one operator over a table of documents: quality and toxicity
scores, language, repetition, duplicates, benchmark leaks, token counts, packed
token files and source mixing.  Nothing outside this package imports it.
"""
