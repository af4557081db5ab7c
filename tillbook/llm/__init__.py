"""Operators that turn a text corpus into training data: filter, deduplicate, redact, mix, pack and shard.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All columns are nullable and duplicate
rows are allowed. Texts are never truncated, and an empty corpus produces an empty result with the usual schema. An
operator that adds a column overwrites any existing column of that name and leaves all other columns unchanged.
"""

from tillbook.runtime import register_pickle_by_value

register_pickle_by_value("tillbook")
