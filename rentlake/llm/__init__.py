"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, tokenize and shard it.

Every operator takes documents as a DataFrame with an integer `doc_id` and a `text`, and handles edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null `doc_id` cannot be identified in the output and are ignored.
- Rows are deduplicated by `doc_id`. If duplicates differ, the row with the lexicographically greatest text is kept.
- Columns that an operator does not need are never read, so their names cannot collide with its internal columns.
- Empty input produces an empty result with the usual schema.
"""
