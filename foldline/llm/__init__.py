"""Prepare text corpora for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text``, and share these conventions:

- Text is never truncated. Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- ``doc_id`` may be null or duplicated. Rows are identified by the combination of id and text.
- Other columns may have any name. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
