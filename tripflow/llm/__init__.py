"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as an empty string. Empty input yields an empty result with the usual schema.
- Each input row produces one output row, so duplicate rows are preserved.
- Other columns pass through, unless overwritten by an output column of the same name.
- When documents are compared, rows with the same id and text count as one document. Rows with
  the same id but different text are distinct documents, ordered by text hash. Null ids
  sort last.
"""
