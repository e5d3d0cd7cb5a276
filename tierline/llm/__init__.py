"""Operators that turn a table of documents into training data for a language model.

Every operator reads ``doc_id`` and ``text``, and handles edge cases the same way:

- Null text is treated as an empty string.
- Rows without a ``doc_id`` cannot be identified in the output and are dropped.
- Rows with a duplicate ``doc_id`` are separate documents, each with its own output row.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Text is always processed in full, regardless of length.
"""
