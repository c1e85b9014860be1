"""Byte-level BPE: whole texts to token ids and back.

A text is cut into special strings and pre-tokens, and each pre-token's bytes
are merged by rank. The merge order comes from a segment tree over the
adjacent pairs: each leaf holds (rank, position) of one pair, the root holds
the smallest, which is the leftmost pair of the lowest rank, and a merge
changes three leaves at logarithmic cost each. Very long pre-tokens therefore
stay fast.

A tokenizer file is read by the driver and sent to the tasks, so the
executors need no copy of it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = 1 << 62
#: Words whose ids a task remembers, besides as many that it used before them.
REMEMBERED = 150_000
_PAIR_BITS = 24


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte:
    the character itself where it is printable Latin-1, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Tokenizer:
    """Encodes and decodes with the vocabulary, merges and special strings of
    a tokenizer file's JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizer files are supported")
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = [vocab[c] for c in letters]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocab[left] << _PAIR_BITS | vocab[right], rank)
            self.merged.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(letters)}
        by_id = {i: t for t, i in (vocab | self.special).items()}
        self.pieces = [bytes(byte_of[c] for c in t) if set(t := by_id.get(i, "")) <= byte_of.keys() else t.encode()
                       for i in range(max(by_id) + 1)]
        self._split = regex.compile(PRE_TOKEN).findall
        names = sorted(self.special, key=len, reverse=True)
        self._parts = regex.compile(f"({'|'.join(map(regex.escape, names))})").split if names else None
        self._odd_space = regex.compile(r"\s ").search
        self._spaced = regex.compile(r"(?<!\s) ").split
        #: Ids of words that follow a space: those used lately, and older ones.
        self._known: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}
        #: Ids of the other pieces, such as punctuation after a word.
        self._piece_ids = lru_cache(REMEMBERED)(self.encode_piece)

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of ``text`` that are encoded on their own, in order; a
        special string is one piece."""
        if not self._parts or not any(s in text for s in self.special):
            return self._split(text)
        return list(chain.from_iterable([part] if part in self.special else self._split(part)
                                        for part in self._parts(text)))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one element of :meth:`pre_tokens`."""
        if piece in self.special:
            return (self.special[piece],)
        return tuple(merge_pairs([self.byte_ids[b] for b in piece.encode()], self.ranks, self.merged))

    def words(self, text: str) -> list[str]:
        """``text`` cut before every space that follows no other white space, the
        space left out. Pre-tokens never cross such a cut."""
        return self._spaced(text) if self._odd_space(text) else text.split(" ")

    def cut(self, text: str) -> tuple[list[str], list[str]]:
        """The pre-tokens of a text as two lists: single ones, and words that hold
        the others (see :meth:`words`)."""
        if self._parts and any(s in text for s in self.special):
            return self.pre_tokens(text), []
        first, *words = self.words(text)
        return self._split(first), words

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if self._parts and any(s in text for s in self.special):
            return list(chain.from_iterable((self.special[part],) if part in self.special else self._encode_plain(part)
                                            for part in self._parts(text)))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> list[int]:
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        known, older, (first, *words) = self._known, self._older, self.words(text)
        for word in set(words).difference(known):
            if word in older:
                known[word] = older[word]
                continue
            # Most words are a frequent one and punctuation.
            stem, *rest = self._split(" " + word)
            if (ids := known.get(stem[1:], older.get(stem[1:])) if rest else None) is None:
                ids = self.encode_piece(stem)
                if rest and len(stem) > 1 and not stem[1].isspace():
                    known[stem[1:]] = ids
            known[word] = ids + tuple(chain.from_iterable(map(self._piece_ids, rest))) if rest else ids
        start = chain.from_iterable(map(self.encode_piece, self._split(first)))
        return [*start, *chain.from_iterable(map(known.__getitem__, words))]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the leftmost adjacent pair of the lowest rank until no pair has one."""
    n = len(symbols)
    if n < 2:
        return symbols
    shift = (n - 2).bit_length()
    leaves = 1 << shift
    rank_of = ranks.get
    tree = [NO_PAIR] * (2 * leaves)
    node, left = leaves, symbols[0]
    for right in symbols[1:]:
        rank = rank_of(left << _PAIR_BITS | right)
        if rank is not None:
            tree[node] = rank << shift | node - leaves
        node, left = node + 1, right
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    after, before = list(range(1, n + 1)), list(range(-1, n))
    while (best := tree[1]) < NO_PAIR:
        left = best & (leaves - 1)
        right = after[left]
        symbols[left] = new = merged[best >> shift]
        symbols[right] = -1
        end = after[left] = after[right]
        before[end] = left
        rank = rank_of(new << _PAIR_BITS | symbols[end]) if end < n else None
        tree[leaves + left] = NO_PAIR if rank is None else rank << shift | left
        changed = [leaves + left]
        if end < n:
            tree[leaves + right] = NO_PAIR
            changed.append(leaves + right)
        if (start := before[left]) >= 0:
            rank = rank_of(symbols[start] << _PAIR_BITS | new)
            tree[leaves + start] = NO_PAIR if rank is None else rank << shift | start
            changed.append(leaves + start)
        for node in changed:
            while node > 1:
                a, b = tree[node], tree[node ^ 1]
                node >>= 1
                if b < a:
                    a = b
                if tree[node] == a:
                    break
                tree[node] = a
    return [s for s in symbols if s >= 0]


@cache
def tokenizer(spec: str) -> Tokenizer:
    """One :class:`Tokenizer` per process and file content."""
    return Tokenizer(spec)


def read_spec(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def encode(text: Column, spec: str) -> Column:
    """Token ids (array<int>) of a text column; NULL counts as empty text."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(spec)
        for texts in batches:
            # Each row's ids become a compact array at once: a batch may hold very long texts.
            rows = [np.array(own.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
            offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *rows])))

    return ids_of(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of a column of token ids; NULL gives empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(spec)
        for rows in batches:
            flat, ends = rows.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
            yield pa.array([own.decode(part.tolist()) for part in np.split(flat, ends[:-1])][:len(rows)], pa.string())

    return text_of(ids)


def round_trip(text: Column, spec: str) -> Column:
    """The token ids of a text column and the text decoded from them, as a
    struct of ids and decoded. One Python worker does both."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(spec)
        for texts in batches:
            rows, decoded = [np.empty(0, np.int32)], []
            for text in texts:
                ids = own.encode(text.as_py() or "")
                decoded.append(own.decode(ids))
                rows.append(np.array(ids, dtype=np.int32))
            offsets = np.cumsum([len(r) for r in rows]).astype(np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows))),
                                              pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both(text)


def bpe_round_trip(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids, decoded) of every row: its text's token ids and their text.

    NULL and empty texts give no ids and empty text; rows with equal ids stay
    separate; other columns are left out, so their names cannot clash.
    """
    return docs.select(F.col(id_col), round_trip(F.col(text_col), spec).alias("_done")).select(id_col, "_done.*")


def bpe_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its token count and digests of its token ids and of the
    text decoded from them, to compare tokenizations without storing them."""
    done = bpe_round_trip(read_table(spark, base_dir, "documents"), read_spec())
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
