"""Fingerprints against the paragraphs that two texts really do not share."""

from __future__ import annotations

import random
import re

from tessera.llm import fingerprints


def paragraphs(text):
    return {p for p in re.split(r"\n+|(?<=[.!?]) ", text or "") if p}


def test_differences_equal_brute_force(spark):
    # Made-up texts; the longest differ in thousands of paragraphs.
    random.seed(5)
    made_up = lambda n: "\n".join(f"line {random.randrange(10**6)}" for _ in range(n))
    rows = [(None, None), ("", "a"), ("a\na\nb", "b\na"), ("One. Two! Three? Four", "Two!\nOne. Five.")]
    for n in (3, 30, 300, 5000):
        text = made_up(n)
        rows += [(text, text), (text, made_up(n)), (text, text[:len(text) // 2] + made_up(n // 2)), (text, made_up(1) + "\n" + text)]
    docs = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(rows)], "id int, text string, other string, removed string")
    found = fingerprints.compare_versions(docs, "text", {"edit": "other", "same": "text"}, ["id", "removed"]).collect()
    assert len(found) == len(rows)
    for r in found:
        a, b = map(paragraphs, rows[r.id])
        assert (len(set(r.edit.removed)), len(set(r.edit.added))) == (len(a - b), len(b - a))
        assert len(r.edit.removed) == len(a - b) and len(r.edit.added) == len(b - a)
        share = 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0
        assert abs(r.edit.likeness - share) < 1e-9 and r.same.likeness == 1.0 and r.same.fingerprint == r.fingerprint
    assert fingerprints.compare_versions(docs.limit(0), "text", {"edit": "other"}, ["id"]).count() == 0
