"""Operators that turn a table of documents into training data for language models.

Every operator reads the columns ``doc_id`` and ``text``. Unless its docstring says otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is processed in full, without truncation.
- Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
"""
