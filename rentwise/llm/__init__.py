"""Operators for preparing language-model training corpora on Spark.

Each module holds one operator over a frame of documents (an id and a text,
any further columns allowed); ``jobs`` runs the operators over whole source
tables.  Nothing outside this subpackage imports it.
"""
