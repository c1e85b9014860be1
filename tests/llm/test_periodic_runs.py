"""Runs of repeated words against trying every period."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm import periodic_runs


def brute_force(words, periods):
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(6, periods * q):
                found.setdefault((start, i), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_words(kinds, n):
    words = []
    while len(words) < n:
        phrase = [random.randrange(kinds) for _ in range(random.randrange(1, 12))]
        words += (phrase * random.randrange(1, 9))[:random.randrange(1, 60)]
    return np.array(words, dtype=np.int64)


def test_runs_equal_brute_force_however_words_arrive():
    random.seed(3)
    for _ in range(600):
        words = made_up_words(random.choice([1, 2, 3, 5]), random.randrange(130))
        for periods in (3, 4):
            assert periodic_runs.periodic_runs(words, periods) == brute_force(words, periods)
        catcher, at = periodic_runs.SquareCatcher(), 0
        while at < len(words):
            step = random.randrange(1, 9)
            catcher.append(words[at:at + step])
            at += step
        got = [(a, b - a, q) for (a, q), b in sorted(catcher.runs.items()) if b - a >= max(6, 4 * q)]
        assert got == brute_force(words, 4)


def test_collapsed_texts(spark):
    long = "x " * 200_000
    texts = [None, "", " \n", "no run here", "so a b a b\ta b a b\x85 c", "ha ha ha ha ha ha ha!", long, long]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert got[0] == got[1] == got[2] == ([], "") and got[3] == ([], "no run here")
    assert got[4] == ([], "so a b a b a b a b\x85 c") and got[5] == ([(0, 6, 1)], "ha ha!")
    assert got[6] == got[7] == ([(0, 200_000, 1)], "x")
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
