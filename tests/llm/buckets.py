"""Size of what the search for repeated text holds in memory at once."""

from __future__ import annotations

from collections import Counter

import zstandard

from tablefit.llm import segments


def largest_bucket(docs, search, growth):
    """Unpacked bytes of the fullest bucket."""
    texts = docs.selectExpr("doc_id as id", "hash(text) as version", "text")
    plan = segments.bucket_plan(texts, search, segments.bucket_count(texts, "text", growth))
    sizes = Counter()
    for row in segments.packed_texts(texts, search, plan).where("payload is not null").collect():
        sizes[row.bucket] += len(zstandard.decompress(row.payload))
    return max(sizes.values())
