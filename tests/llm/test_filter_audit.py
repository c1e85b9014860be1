"""The filter audit against applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tessera.llm import filter_audit


def measured(text):
    words = re.findall("[^ \t-\r]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def test_measures_equal_brute_force():
    random.seed(1)
    texts = ["".join(random.choices("aabB #\n\té你\U0001F600x|", k=random.randrange(60))) for _ in range(2000)]
    # Long words that differ only in their middle share a place in the table.
    texts += [" ".join("q" * random.randrange(1, 40) + random.choice("ab") + "z" * 30 for _ in range(300)), "", " ", "w" * 100_000]
    assert filter_audit.measure_texts([t.encode() for t in texts]).tolist() == [measured(t) for t in texts]


def test_every_order_equals_filtering_step_by_step(spark):
    random.seed(2)
    words = lambda n: " ".join(random.choice(["a", "b", "CD", "ef", "g|", "h", "ij", "k"]) + str(random.randrange(400)) for _ in range(n))
    texts = [None, "", "same " * 300, *["copy"] * 30, *(words(random.choice([50, 250])) for _ in range(60))]
    rows = [(None if i == 5 else i, t, random.choice(["x", "y", None]), "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string")
    judged = [(i, random.randrange(2), random.choice([0, 1, None])) for i in range(0, 80, 2)]
    labels = spark.createDataFrame(judged + judged[:3], "doc_id long, quality int, toxic int")
    label = {i: (q == 1, t == 1) for i, q, t in judged}
    seen, marked = set(), []
    for i, text, part, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        text = text or ""
        n, distinct, capitals, chars, symbols = measured(text)
        tests = n < 200, 100 * distinct < 50 * n, 100 * capitals > 3 * chars, symbols > 0, text in seen
        marked.append((part or "", "".join(c for c, t in zip("ABCDE", tests, strict=True) if t), *label.get(i, (False, False))))
        seen.add(text)
    want, removed = {}, {}
    for part in ("", "x", "y"):
        own = [m for m in marked if m[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, c in enumerate(order, 1):
                gone, left = [m for m in left if c in m[1]], [m for m in left if c not in m[1]]
                removed[part, c] = removed.get((part, c), 0) + len(gone)
                want[part, order, step] = (len(left), len(gone), sum(c in m[1] for m in own) - len(gone), sum(m[1] == c for m in own),
                                           sum(m[2] for m in gone), sum(m[3] for m in gone))
    got = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels.limit(0)), "ABCDE").count() == 0
