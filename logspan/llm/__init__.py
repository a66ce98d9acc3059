"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents, web pages or
archive records; ``queries`` applies the operators to whole tables.  Nothing else
in the library depends on this subpackage.
"""
