"""Text corpus preparation for LLM training: filtering, deduplication, tokenization, archiving and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD;
- each input row produces one output row, including duplicates and null ids, and empty input produces empty output;
- other columns pass through, including nulls, but an output column overwrites an input column of the same name;
- documents are processed whole, so each one must fit in a task's memory.

Nothing else in the library depends on this subpackage.
"""
