"""Corpus preparation for language model training: filter, deduplicate, mix and pack.

Documents are rows with an integer ``doc_id`` and a ``text`` column. For every operator:

- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Ties are broken by ids or by seeded hashes, never by row order or partitioning.
- Extra columns may have any name. They are ignored, or passed through if the operator returns whole
  documents, and are overwritten only if their names collide with its output columns.
"""
