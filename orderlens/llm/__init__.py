"""Operators that prepare a text corpus for language-model training.

Each takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, operators handle edge cases as follows:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- A null ``doc_id`` is preserved, and sorts last wherever ids are compared.
- Ids need not be unique. Every input row, including duplicates, produces its own result.
- An empty DataFrame produces an empty result with the usual schema.
- Other columns never affect the result. Where they pass through, output columns overwrite those of the same name.
"""
