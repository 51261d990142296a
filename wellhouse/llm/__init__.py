"""Turn a corpus of documents into training data for language models: filter, deduplicate, score, tokenize, pack.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty. Input text is never truncated, and an empty input produces an empty result.
- A null ``doc_id`` is a valid ID and sorts last.
- Rows with the same ID are distinguished by their text. Duplicate input rows produce duplicate output rows.
- Other columns are ignored, regardless of name. If an operator accepts ``carry``, those columns are
  passed through to the output, and result columns take precedence on a name collision.
"""
