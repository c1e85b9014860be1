"""Benchmark passages in indented code, rules and long texts, which share the same
few q-grams everywhere. All texts are made up for the tests."""

from __future__ import annotations

import random
import resource

from tessera.llm import decontaminate

WORDS = "return value index range while result append count total else None self data".split()


def code(lines: int, depth: int) -> str:
    return "\n".join(" " * 4 * random.randrange(depth) + " ".join(random.choices(WORDS, k=random.randrange(1, 5)))
                     for _ in range(lines))


def edited(text: str, times: int) -> str:
    for _ in range(times):
        at = random.randrange(len(text))
        text = text[:at] + random.choice(["", "#", "#" + text[at]]) + text[at + 1:]
    return text


def fewest_edits(passage: str, text: str) -> int:
    """Edits from the passage to its nearest stretch of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[-1] + 1))
    return min(row)


def test_passages_equal_brute_force():
    random.seed(12)
    items = [code(3, 9)[:80].ljust(66, "-") for _ in range(6)] + ["-" * 70, "- " * 34]
    index = decontaminate.index_passages(list(enumerate(items)))
    flat = lambda t: t.replace("\n", " ").lower()
    n_found = 0
    for _ in range(14):
        item = random.choice(items)
        start = random.randrange(len(item) - 63)
        text = code(1, 9) + edited(item[start:start + 64], random.randrange(3, 7)) + code(1, 9)
        want = {}
        for i, other in enumerate(items):
            least = min(fewest_edits(flat(other[a:a + 64]), flat(text)) for a in range(0, len(other) - 63))
            if least <= 4:
                want[i] = least
        assert {f[0]: f[3] for f in index.find(text)} == want
        n_found += len(want)
    assert n_found


def test_long_benchmark_texts_are_searched_whole():
    random.seed(13)
    long = "".join(random.choices("abcdefghijklmnopqrstuvwxyz ", k=3000))
    index = decontaminate.index_passages([("long", long), ("same", long)])
    for start in [0, 2936, *range(880, 1100, 11)]:
        copy = long[start:start + 64]
        found = index.find("123 " + copy + " 456")
        assert [(f[0], f[3]) for f in found] == [("long", 0), ("same", 0)]
        # The stretch is right to within the four edits that a passage may have.
        assert all(abs(f[1] - 4) <= 4 and abs(f[2] - 68) <= 4 for f in found)
    assert index.find(long) == [(i, 0, 3000, 0) for i in ("long", "same")]


def test_repetitive_texts_need_little_memory():
    random.seed(14)
    index = decontaminate.index_passages([("rule", "-" * 300), *((i, code(12, 6)) for i in range(164))])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert [f[0] for f in index.find("a" + "-" * 5000 + "b")] == ["rule"]
    index.find(code(60, 6))
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000
