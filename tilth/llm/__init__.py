"""Training corpus preparation: extraction, deduplication, filtering, packing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` is a valid id, but sorts last when breaking ties.
- Rows with the same id and text are duplicates of one document and get the same result.
- Other columns are ignored regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
