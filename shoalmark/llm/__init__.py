"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns. Unless documented otherwise, all operators follow these rules:

- Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and text is never truncated.
- Rows with a null id are dropped because they cannot be identified in the output.
- Each id identifies a single text. Each operator documents how it handles duplicate rows.
- Additional columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""
