"""Operators that turn a corpus of documents into training data for language models.

All operators follow these conventions:

* A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty.
* A word is a maximal run of characters other than ASCII whitespace.
* Row-wise operators preserve all input rows and columns. An output column overwrites an input column of the same name.
* Cross-document operators first apply :func:`stockpot.llm.corpus.deduplicate_by_id`.
* Empty input produces empty output.
* Intermediate tables are written to ``spark.checkpoint.dir``. Randomness is hash-based, so task retries are deterministic.
"""
