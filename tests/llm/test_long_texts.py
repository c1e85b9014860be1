"""Long, repetitive and span-rich texts. All texts and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.llm import pii, sharding, warc


def log_text(lines: int) -> str:
    random.seed(lines)
    number = lambda n: "".join(random.choices("0123456789", k=n))
    return "\n".join(f"{i} é 10.0.{i % 300}.7 user{i}@mail.example id {number(9)} +1 555 {number(7)} {number(4)}-{number(6)}"
                     for i in range(lines))


def brute_force(text: str) -> list[tuple]:
    """Base spans by Python's own matching."""
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(kind, m.start(), m.end()) for kind, p in kinds.items() for m in re.finditer(p, text) if valid(kind, m[0])]


def test_spans_of_a_long_log(spark):
    texts = [log_text(n) for n in (3, 127, 128, 129, 9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.personal_spans(docs).withColumn("masked", pii.redact(F.col("text"), F.col("spans"))).collect()
    for row in found:
        spans = [tuple(s) for s in row.spans]
        base = [s for s in spans if s[0] in pii.PATTERNS]
        assert base == brute_force(row.text)
        # Added spans touch no base span.
        taken = {i for _, a, b in base for i in range(a, b)}
        assert not any(taken & set(range(a, b)) for kind, a, b in spans if kind not in pii.PATTERNS)
        at, masked = 0, []
        for a, b, kind in sorted((a, b, kind) for kind, a, b in spans):
            masked += [row.text[at:a], f"<{kind.upper()}>"] if a >= at else []
            at = max(at, b)
        assert row.masked == "".join(masked) + row.text[at:]


def test_spans_apart_from_others(spark):
    random.seed(8)
    rows = []
    for _ in range(60):
        ends = sorted(random.sample(range(1000), 2 * random.randrange(0, 200)))
        spans = [(a, b, "v", "") for a, b in zip(ends[::2], ends[1::2], strict=True)]
        base = [(a, a + random.randrange(1, 9)) for a in random.sample(range(1000), random.randrange(0, 150))]
        rows.append((spans, base))
    data = spark.createDataFrame(rows, f"spans {pii._SPANS}, base array<struct<start:int,end:int>>")
    for row in data.withColumn("free", pii._apart(F.col("spans"), F.col("base"))).collect():
        assert row.free == [s for s in row.spans if not any(a < s.end and s.start < b for a, b in row.base)]


def test_pages_are_read_back_by_bytes(spark, tmp_path, monkeypatch):
    pages = spark.range(40).selectExpr("id page_id", "'http://a' url", "repeat(char(65 + id % 26), 3000 + int(id)) html")
    index = warc.write_bundles(pages, str(tmp_path))
    monkeypatch.setattr(warc, "READ_BYTES", 10_000)
    got = {r.page_id: r.html for r in warc.read_bundles(index, str(tmp_path)).collect()}
    assert got == {r.page_id: r.html for r in pages.collect()}
    assert warc.read_bundles(warc.write_bundles(pages.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_small_groups_of_equal_texts_share_a_shard(spark):
    random.seed(9)
    texts = [f"text {i} " + "w" * random.randrange(400) for i in range(3000)]
    texts += [t for t in texts[:200] for _ in range(random.randrange(1, 3))] + ["hot copy " * 20] * 900
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.byte_shards(docs, shards=8).collect()
    shards, sizes = {}, [0] * 8
    for r in rows:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r.size
    assert {t[:8] for t, s in shards.items() if len(s) > 1} <= {"hot copy"}
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
