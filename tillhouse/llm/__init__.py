"""LLM training data preparation: filtering, deduplication, tokenization, packing and archiving.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Operators that add columns preserve the input
columns, overwriting any whose name matches an output column. Nothing else in the library depends
on this package.
"""
