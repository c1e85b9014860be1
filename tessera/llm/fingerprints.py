"""Fingerprints of texts that tell which paragraphs two versions do not share.

A text is cut at line ends, and long lines after each sentence. Every distinct
paragraph becomes a 64-bit digest, 16 bits of which check the others, and a
fingerprint is an invertible Bloom lookup sketch of the digests: each goes to
three of 24 cells, and a cell keeps their exclusive or. Two fingerprints are
subtracted cell by cell, so what the texts share cancels out. A cell left with
one digest gives it away; taking it out of its other cells frees more, until
all cells are empty and every differing digest is known.

Where that fails, too much differs for the sketch. It is tried again with one
eight times as large: the digests are dealt by three of their bits to eight
sketches, and only those that fail again grow further.

Everything is done by Spark's own functions, within the row of the texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH_ENDS = r"\n+|(?<=[.!?]) "
#: Sketches of eight times the size each that are tried. What still does not come
#: apart, in texts of very many paragraphs, is compared directly in its small parts.
SIZES = 6
CELLS = 24
ROUNDS = 12
#: By cell: three bits of a digest, and the value of them that chooses it.
_PLACES = f"array({', '.join(f'struct({7 << (54 + 3 * (i // 8))}L AS bits, {i % 8 << (54 + 3 * (i // 8))}L AS value)' for i in range(CELLS))})"
_NONE = "CAST(array() AS array<bigint>)"


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; NULL has none."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_ENDS), lambda p: p != "")
    high = F.transform(paragraphs, lambda p: F.xxhash64(p).bitwiseAND(F.lit(-65536)))
    return F.array_distinct(F.transform(high, lambda d: d.bitwiseOR(F.xxhash64(d).bitwiseAND(F.lit(65535)))))


def _take(digests: str, cell: str) -> str:
    """``cell`` without, or with, those digests that belong in ``place``."""
    return f"aggregate(filter({digests}, d -> d & place.bits = place.value), {cell}, (x, d) -> x ^ d)"


def _sketch(digests: str) -> str:
    return f"transform({_PLACES}, place -> {_take(digests, '0L')})"


def _peel(cells: str) -> str:
    """The digests that a difference of two sketches holds; NULL where it does not come apart."""
    single = "c <> 0 AND c & 65535 = xxhash64(c & -65536) & 65535"
    state = "named_struct('cells', {0}, 'single', {1}, 'found', {2}, 'done', {3})"
    # A digest that only seemed alone in its cell is found again when it is taken back.
    whole = "NOT exists(s.cells, c -> c <> 0) AND size(array_distinct(s.found)) = size(s.found)"
    return (f"aggregate(sequence(1, {2 * ROUNDS}), {state.format(cells, _NONE, _NONE, 'false')}, (s, round) -> CASE WHEN s.done THEN s "
            f"WHEN round % 2 = 1 THEN {state.format('s.cells', f'array_distinct(filter(s.cells, c -> {single}))', 's.found', 'false')} "
            f"WHEN size(s.single) = 0 THEN {state.format('s.cells', 's.single', 's.found', 'true')} "
            f"ELSE {state.format(f'zip_with(s.cells, {_PLACES}, (c, place) -> {_take("s.single", "c")})', _NONE, 'concat(s.found, s.single)', 'false')} "
            f"END, s -> IF({whole}, s.found, NULL))")


def _written(sketch: str) -> str:
    return f"array_join(transform({sketch}, c -> hex(c)), ' ')"


def _once(df: DataFrame, keep: list[str], **columns: str) -> DataFrame:
    """``keep`` and new columns, which later expressions read and do not repeat."""
    return df.select(*keep, F.inline(F.array(F.struct(*[F.expr(e).alias(name) for name, e in columns.items()]))))


def compare_versions(rows: DataFrame, text_col: str, others: Mapping[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``fingerprint`` of the text, and for each name and
    column of ``others`` a struct of that name: the ``fingerprint`` of the other
    text, the digests of paragraphs ``removed`` from and ``added`` to the first
    one, and ``likeness``, the share of both texts' paragraphs that is common.

    NULL counts as empty text. Texts without paragraphs are alike (1.0), and
    equal texts have equal fingerprints. Repeated rows are compared each, and
    the names in ``keep`` may not start with ``_version``.
    """
    texts = [F.col(text_col), *[F.col(c) for c in others.values()]]
    df = rows.select(*keep, *[t.alias(f"_version_{i}") for i, t in enumerate(texts)])
    df = df.select(*keep, F.inline(F.array(F.struct(*[paragraph_digests(F.col(f"_version_{i}")).alias(f"_version_d{i}") for i in range(len(texts))]))))
    digests = [f"_version_d{i}" for i in range(len(texts))]
    sketches = {f"_version_s{i}": _sketch(d) for i, d in enumerate(digests)}
    given = [*keep, *digests]
    df = _once(df, given, **sketches)
    given += sketches
    # The digests of both texts of a pair, and those in which they differ once these are known.
    pair = "named_struct('which', {0}, 'both', {1}, 'found', {2})"
    pairs = [pair.format(i, f"concat(_version_d0, _version_d{i})", _peel(f"zip_with(_version_s0, _version_s{i}, (x, y) -> x ^ y)"))
             for i in range(1, len(texts))]
    df = _once(df, given, _version_tried=f"array({', '.join(pairs)})", _version_found="CAST(array() AS array<struct<which:int,digest:bigint>>)")
    solved = ("concat(_version_found, flatten(transform(filter(_version_tried, p -> p.found IS NOT NULL), "
              "p -> transform(p.found, d -> named_struct('which', p.which, 'digest', d)))))")
    for size in range(1, SIZES):
        low, high = 1 << 13 + 3 * size, 7 << 13 + 3 * size
        parts = (f"flatten(transform(filter(_version_tried, p -> p.found IS NULL), p -> transform(sequence(0L, {high}L, {low}L), "
                 f"part -> named_struct('which', p.which, 'both', filter(p.both, d -> d & {high}L = part)))))")
        df = _once(df, given, _version_found=solved, _version_open=parts)
        # The difference of two sketches is the sketch of both texts' digests together.
        df = _once(df, [*given, "_version_found"],
                   _version_tried=f"transform(_version_open, p -> {pair.format('p.which', 'p.both', _peel(_sketch('p.both')))})")
    rest = pair.format("p.which", "p.both", "filter(p.both, d -> size(filter(p.both, e -> e = d)) = 1)")
    df = _once(df, given, _version_found=solved, _version_tried=f"transform(filter(_version_tried, p -> p.found IS NULL), p -> {rest})")
    df = _once(df, given, _version_found=solved)
    df = _once(df, given, **{f"_version_f{i}": f"transform(filter(_version_found, d -> d.which = {i}), d -> d.digest)" for i in range(1, len(texts))})
    compared = []
    for i, name in enumerate(others, 1):
        both = f"(size(_version_d0) + size(_version_d{i}))"
        compared.append(F.expr(
            f"named_struct('fingerprint', {_written(f'_version_s{i}')}, 'removed', array_intersect(_version_f{i}, _version_d0), "
            f"'added', array_except(_version_f{i}, _version_d0), 'likeness', IF({both} = 0, 1.0D, 1 - size(_version_f{i}) / {both}))").alias(name))
    return df.select(*keep, F.expr(_written("_version_s0")).alias("fingerprint"), *compared)
