"""Prepare text corpora for training language models: filter, deduplicate, tokenize, pack and shard.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each row is a separate document, even if its ``doc_id`` is null or duplicated;
- other columns are ignored regardless of their names, and the ``drop_*`` filters pass them through unchanged;
- empty input produces empty output.
"""
