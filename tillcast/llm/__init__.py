"""Prepare text corpora for language-model training: filtering, deduplication, redaction, encoding and packing.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`, and follows these rules:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- `doc_id` is a pass-through column. It may be null or duplicated; every input row gets its own result.
- Other columns are never read, so their names can't collide with an operator's. Filters return them unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its in-flight tasks.
"""
