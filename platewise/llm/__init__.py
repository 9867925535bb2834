"""Prepare a text corpus for training language models: extract, filter, deduplicate, tokenize and pack it.

Nothing else in the library depends on this package. A *documents* table has `doc_id` and `text` columns, and a
*pages* table has `page_id`, `url` and `html`. All operators follow these rules:

- Text is never truncated, regardless of length.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Reports select only the columns they need, so extra input columns cannot cause name collisions.
- The `drop_...` filters return the retained rows with all input columns, regardless of column names.
"""
