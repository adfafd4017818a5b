"""Preparing web text for language-model training: cleaning, deduplication, tokens.

Each module holds one operator with its Spark jobs; nothing else in the
library depends on this package.  All operators read whole texts, keep every
row and treat rows that repeat a document id and its text as one document.
"""
