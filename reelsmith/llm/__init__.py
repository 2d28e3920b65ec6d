"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` (or ``page_id``, ``url`` and ``html``) and return its
rows with result columns added. A result column replaces an input column of the same name (case-insensitive);
all other columns pass through unchanged. Null text is treated as an empty string, texts are never
truncated, and empty input produces an empty result.
"""
