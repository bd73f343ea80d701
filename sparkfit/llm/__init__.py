"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- An id identifies exactly one text. Duplicate rows get identical results.
- Where document order matters, smaller ids come first, which breaks all ties.
- Rows with a null id are scored like any other, but never compared with other rows.
- Other columns are ignored regardless of their names, and empty input gives empty output.

The rest of the library does not depend on this package.
"""
