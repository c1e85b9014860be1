"""Large groups of near copies are not paired with each other throughout."""

from __future__ import annotations

import random

from tessera.llm import ngram_join


def changed(words, places):
    return [f"new{random.randrange(10**9)}" if i in places else w for i, w in enumerate(words)]


def test_copies_of_one_text_are_paired_only_where_they_can_link(spark, monkeypatch):
    """Made-up texts: 60 near copies of one; 20 copies of ten of them, too far from
    the first; and 20 pairs that resemble each other and the first, but not enough."""
    random.seed(5)
    base = [f"word{i}" for i in range(150)]
    near = [changed(base, random.sample(range(2, 148, 5), 2)) for _ in range(60)]
    bridges = [changed(base, range(2, 27, 5)) for _ in range(10)]
    behind = [changed(b, range(72 + 5 * k, 97 + 5 * k, 5)) for b in bridges for k in range(2)]
    apart = [changed(base, random.sample(range(2, 148, 5), 9)) for _ in range(20)]
    twins = [changed(a, [149]) for a in apart]
    texts = [" ".join(words) for words in [base, *near, *bridges, *behind, *apart, *twins]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    stored, stage = [], ngram_join.stage
    monkeypatch.setattr(ngram_join, "stage", lambda df, name: stored.append(stage(df, name)) or stored[-1])
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(docs, words=3, percent=80).collect()}
    first = len(texts) - 40
    assert got == {i: 0 if i < first else first + (i - first) % 20 for i in range(len(texts))}
    compared = [df.count() for df in stored if {"src", "dst", "sizes"} <= set(df.columns)]
    assert max(compared) < 3 * len(texts)
