"""Operators that prepare text for training language models: extract, score, deduplicate, mix and pack.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Null text is treated as empty, long texts are never truncated, and empty input produces empty output.
- Null and duplicate ``doc_id`` values are allowed. Rows with the same ID and text get the same results.
- Other columns are passed through or ignored. An output column overwrites any input column with the same name.
- Words are delimited by ASCII whitespace.

Intermediate results are written to the shared directory, so losing an executor only loses its in-progress work.
"""
