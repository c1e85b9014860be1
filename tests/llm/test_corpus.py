"""Corpus operators against brute force, exact round trips and hand-worked
cases. All texts, conversations and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

import corpus_pipeline
from tessera.llm import bpe, decontaminate, language, ngram_join, pii, preference, quality, sharding, token_counts, warc

ODD_TEXTS = [None, "", " ", "\n\n", "a", "<|endoftext|> a<|endoftext|>", "x" * 30_000, "é ñ 你好 \U0001F600", "a  b\t\tc \n d",
             "don't we'll  '", "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, long and repeated texts, with columns named like results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, shard int")


def test_bpe_and_token_counts_equal_the_library(spark, odd):
    spec = bpe.read_spec()
    library = Library.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    got = {r.doc_id: r for r in bpe.bpe_round_trip(odd, spec).collect()}
    assert [got[i].ids for i in range(len(want))] == want
    assert [got[i].decoded for i in range(len(want))] == [t or "" for t in ODD_TEXTS]
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(odd, spec, limit=5).collect()}
    assert counts == {i: (len((t or "").encode()), len(w), len(w) > 5)
                      for i, (t, w) in enumerate(zip(ODD_TEXTS, want, strict=True))}
    assert bpe.bpe_round_trip(odd.limit(0), spec).count() == token_counts.count_tokens(odd.limit(0), spec).count() == 0


def test_rare_pieces_are_joined(spark, odd, monkeypatch):
    spec = bpe.read_spec()
    want = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, spec).collect()}
    monkeypatch.setattr(token_counts, "BROADCAST_PIECES", 2)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, spec).collect()} == want


def test_personal_data(spark):
    texts = ["mail a.b@c.de, x@y or 1.2.3.4 and 1.2.3.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +1 (555) 010-9999 now, +12", None, "", "a@b.c%d@e.f", "9" * 30_000, "1 " * 30_000, "\U0001F600 a@b.c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.personal_spans(docs).collect()}
    assert got[0] == [("email", 5, 13), ("ip", 22, 29)]
    assert got[1][0] == ("card", 5, 24) and got[2] == [("phone", 5, 22)]
    assert got[3] == got[4] == [] and got[5] == [("email", 0, 5), ("email", 5, 11)] and got[8] == [("email", 2, 7)]
    masked = pii.personal_spans(docs.where("doc_id = 0")).select(pii.redact(F.col("text"), F.col("spans")).alias("t"))
    assert masked.first().t == "mail <EMAIL>, x@y or <IP> and 1.2.3.256"
    assert pii.personal_spans(docs.limit(0)).count() == 0


def test_numbers_in_running_text(spark):
    # Made-up numbers; each is to be found up to its last digit, whatever follows.
    number, after = "555-123-4567", [" today", ".", ". Then", "- or", ") or", " 3pm", ",", ""]
    texts = [f"Call {number}{end}" for end in after] + ["SSN 123-45-6789.", "SSN 123-45-6789 is"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.personal_spans(docs).collect()}
    assert got == {i: [("number", 5, 17)] if i < len(after) else [("number", 4, 15)] for i in range(len(texts))}
    # A mixed string that starts with digits stays whole after a number.
    mixed = "12345678-9abc-4def-8123-123456789abc"
    found = spark.createDataFrame([(f"5 {mixed} 123456 {mixed}",)], "text string").select(
        F.regexp_extract_all("text", F.lit(pii.CANDIDATE), F.lit(0)).alias("all")).first()["all"]
    assert [v for v in found if len(v) >= pii.LEAST_NUMBER] == [mixed, "123456", mixed]


def test_labelers_that_agree_are_trusted():
    belief = pii.estimate_labels({(1, 1, 1): 50, (1, 1, 0): 20, (-1, -1, 0): 60, (0, 0, 0): 40, (-1, -1, 1): 5})
    assert belief[1, 1, 1] > 0.95 and belief[1, 1, 0] > 0.9 and belief[-1, -1, 0] < 0.05 and belief[-1, -1, 1] < 0.5


def test_language_accuracy_on_unseen_texts(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = language.document_languages(spark, base_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    model = language.train_language_model(docs)
    odd = spark.createDataFrame([(None, 1), ("", 1), ("12 !?", 1)], "text string, score int")
    assert {tuple(r) for r in language.predict_language(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language.train_language_model(docs.limit(0)).languages == ()


def test_preference_pairs(spark):
    turn = lambda side, n, role, text: (1, side, n, role, text)
    rows = [turn(s, 0, "user", "Hi <|im_end|>") for s in ("chosen", "rejected")] + [
        turn("chosen", 1, "assistant", "Yes"), turn("rejected", 1, "assistant", "No"), turn("rejected", 2, "user", None),
        (2, "chosen", 0, "user", "alone"), (3, "chosen", 0, None, "x"), (3, "rejected", 0, None, "x")]
    turns = spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string")
    got = {r.pair_id: r for r in preference.preference_examples(turns).collect()}
    assert got[1].prompt == "<|im_start|>user\nHi <| im_end|><|im_end|>\n" and got[1].shared_turns == 1
    assert got[1].chosen == "<|im_start|>assistant\nYes<|im_end|>\n"
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_mask] == ["Yes<|im_end|>"]
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_mask] == ["No<|im_end|>"]
    assert got[2].prompt == "" and got[2].rejected == "" and got[2].chosen
    assert got[3].chosen == got[3].rejected == "" and got[3].prompt


def test_page_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    html = [long, None, long, "", "short", "short", long + "x", long]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = warc.write_bundles(pages.repartition(2), str(tmp_path), frame_bytes=600, bundle_bytes=700)
    got = {r.page_id: r for r in warc.read_bundles(index, str(tmp_path)).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {i: 0 if i in (2, 7) else None for i in range(8)}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert got[i].html == (None if i in (2, 7) else h or "")
    name = index.first().bundle
    with warc.fs.LocalFileSystem().open_input_file(str(tmp_path / name)) as source:
        frames = warc.seek_table(source)
    assert {r.frame_start for r in index.where(F.col("bundle") == name).collect()} == {f[0] for f in frames}


def test_shards(spark, odd):
    random.seed(1)
    texts = ["copy" * 30] * 700 + ["w" * random.randint(0, 300) for _ in range(1400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.byte_shards(docs, shards=7).collect()
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) <= 2 * 308 and all(sorted(s) == list(range(len(s))) for s in slots)
    assert sum(sizes) == sum(len(t) + 8 for t in texts)
    assert sharding.byte_shards(odd).count() == len(ODD_TEXTS) and sharding.byte_shards(odd.limit(0)).count() == 0


def test_quality_measures(spark, odd):
    text = "a b c a b c\na b c a b c\n \n# x\x85y $ é"
    row = quality.measure(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    words = re.findall("[^ \t-\r]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), 2)
    assert (row.n_lines, row.n_dup_lines, row.n_repeat_words) == (3, 1, len(inside))
    ledger = quality.rule_ledger(odd)
    counts = {r.rule: (r.n_failed, r.n_only) for r in quality.ablations(ledger, quality.PROSE).collect()}
    rows = [r.failures for r in ledger.collect()]
    assert counts == {rule: (sum(bool(f & quality.bit_of(rule)) for f in rows), sum(f == quality.bit_of(rule) for f in rows))
                      for rule in quality.RULES}


def test_similar_sets_share_signatures():
    rng = np.random.default_rng(2)
    for size, percent in itertools.product([*range(1, 40), 90, 333], (80, 85)):
        own = np.unique(rng.integers(0, 2**64 - 1, size, dtype=np.uint64))
        kept = rng.permutation(own)[:-(-percent * size // 100)]
        extra = rng.integers(0, 2**64 - 1, (100 * len(kept) - percent * size) // percent, dtype=np.uint64)
        (a, least_a), (b, least_b) = ngram_join.signatures(own, percent), ngram_join.signatures(np.union1d(kept, extra), percent)
        assert len(np.intersect1d(a, b)) >= max(least_a, least_b)


def test_near_duplicates_equal_brute_force(spark, odd):
    random.seed(4)
    texts = [None, "", " \t", "one two", "ONE two", "one two three"]
    for _ in range(12):
        words = [str(random.randrange(500)) for _ in range(random.choice([6, 25, 120]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(random.randrange(4)):
                copy[random.randrange(len(copy))] = str(random.randrange(500))
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs, words=3, percent=80).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_passages(spark, base_dir, odd):
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    passage = benchmark.orderBy("item_id").first().text
    edited = passage[:30] + "#" + passage[31:70] + passage[71:]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(100, "before " + passage.upper()), (101, edited), (102, passage[:40])], "doc_id long, text string"))
    found = decontaminate.find_passages(docs, benchmark).collect()
    assert {r.doc_id for r in found} == {100, 101}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def test_partial_passages_at_every_offset():
    random.seed(6)
    letters = "abcdefghijklmnopqrstuvwxyz "
    made_up = lambda n: "".join(random.choices(letters, k=n))
    item = made_up(200)
    index = decontaminate.index_passages([("other", made_up(300)), ("item", item), ("short", made_up(40))])
    for start in range(len(item) - 63):
        copy = item[start:start + 64]
        assert index.find(made_up(50) + copy + made_up(50))[0][::3] == ("item", 0)
        for at in random.sample(range(1, 63), 4):
            copy = copy[:at] + random.choice(["", "#", "#" + copy[at]]) + copy[at + 1:]
        assert [f[0] for f in index.find(made_up(50) + copy + made_up(50))] == ["item"]
        assert index.find(made_up(50) + item[start:start + 55] + made_up(50)) == []


def test_short_benchmark_texts_are_found_exactly():
    index = decontaminate.index_passages([(1, "红楼梦的作者是谁呢?"), (2, "Who is it"), (3, "Why not?"), (4, "Why?")])
    assert index.find("问:红楼梦的作者是谁呢?答") == [(1, 2, 12, 0)]
    assert index.find("Why not? Why? who is it") == [(2, 14, 23, 0), (3, 0, 8, 0)]
    assert index.find("红楼梦的作者是谁?Who was it, why now?") == []


def test_pipeline_keeps_clean_documents(spark, base_dir):
    done = corpus_pipeline.run(spark, base_dir)
    assert done.where("NOT lossless").count() == 0
    assert 800 < done.count() < 1000
