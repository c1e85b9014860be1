"""Personal data in texts, found by patterns and a weakly supervised classifier.

Email addresses, IP addresses, payment cards and international phone numbers
have exact rules; matches that keep them are always reported. Other numbers
and mixed strings are candidates: labelers (their shape, a gazetteer of key
prefixes, the words before them) each vote for, against or abstain. From how
the votes agree over the whole corpus, expectation-maximisation estimates how
far each labeler can be trusted, and the resulting soft labels train a naive
Bayes classifier on features of the span itself, which decides.

Texts are handled by Spark's own functions only. Candidates reach the driver
as counts of vote and feature combinations, of which there are a few thousand
at most, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stage
from tessera.sources.tables import read_table

# The lookbehinds start a match only where its first run of characters starts,
# and possessive quantifiers never step back: long runs take linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A string of 16 or more that starts as a number does and goes on with a letter.
_MIXED = "(?=[A-Za-z0-9_+/-]{16})[0-9-]++(?:[A-Za-z]|(?<=-)[_+/])"
_DIGITS = "[0-9]++(?![A-Za-z])"
LEAST_NUMBER = 6
#: Numbers of six characters or more, which end on a digit whatever follows, and strings of 16 or more with a digit.
CANDIDATE = (rf"(?<![A-Za-z0-9_+/.-])(?:\(?(?!{_MIXED})(?=[0-9][0-9() .-]{{{LEAST_NUMBER - 1},}}(?<=[0-9])(?![A-Za-z0-9]))"
             rf"{_DIGITS}(?:(?:-|[() .](?!{_MIXED}))++{_DIGITS})*+"
             r"|(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+)")
CONTEXT_CHARS = 24
EM_ROUNDS = 30

#: Labelers in SQL over a span s with its value and what stands before: 1 votes for personal data, -1 against, 0 abstains.
LABELERS = {
    "shape": r"""CASE WHEN s.value RLIKE '^([0-9a-f]{32,}|[A-Z]{4}[0-9A-Z]{16}|[(]?[0-9]{3}[)]?[ .-][0-9]{3}[ .-][0-9]{4})$' THEN 1
                      WHEN s.value RLIKE '^[0-9]{1,3}([.][0-9]+)*$' OR s.value RLIKE '^[A-Z]?[a-z]+[0-9]$' THEN -1 ELSE 0 END""",
    "gazetteer": r"""CASE WHEN s.value RLIKE '^(AKIA|ASIA|AIza|ghp_|gho_|glpat-|xox[bp]-|sk_live_|eyJ)' THEN 1
                          WHEN s.value RLIKE '^(19|20)[0-9]{2}[ .-][0-9]{1,2}[ .-][0-9]{1,2}$' THEN -1 ELSE 0 END""",
    "context": r"""CASE WHEN s.before RLIKE '(?i)(passw(or)?d|token|secret|key|phone|tel|mobile|call|ssn|account)[^A-Za-z0-9]*$' THEN 1
                        WHEN s.before RLIKE '(?i)(version|licen[cs]e|page|chapter|figure|isbn|order)[^A-Za-z0-9]*$' THEN -1 ELSE 0 END""",
    "mixture": r"""CASE WHEN s.value RLIKE '([0-9]+[A-Za-z]+){3}' THEN 1 WHEN s.value RLIKE '^[A-Za-z]+[0-9]{1,2}$' THEN -1 ELSE 0 END""",
}
#: Features of a span for the classifier, each with a few values.
FEATURES = {
    "length": "least(length(s.value) div 8, 6)",
    "digits": "(10 * length(regexp_replace(s.value, '[^0-9]', ''))) div (3 * length(s.value))",
    "separators": "least(length(regexp_replace(s.value, '[A-Za-z0-9]', '')), 4)",
    "assigned": "CAST(s.before RLIKE '[=:] *[\"'']?$' AS INT)",
}
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
#: Items of a text that fill one array; long texts take many.
BLOCK = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _pass(items: Column, zero: Column, kind: str, block: Callable[[Column, Column], Column]) -> Column:
    """What one pass over ``items`` puts out, as an array of type ``kind``.

    Appending to one array copies it each time, which is quadratic in a text's
    length. So ``block(state, items)`` handles a few items from the state that
    those before left, and returns the new state with their output in ``out``.
    """
    empty = F.array().cast(kind)
    blocks = _let(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(every) / BLOCK).cast("int") - 1, F.lit(0))),
        lambda i: F.slice(every, i * BLOCK + 1, BLOCK)))
    return F.aggregate(
        blocks, F.struct(zero.withField("out", empty).alias("last"), F.array().cast(f"array<{kind}>").alias("done")),
        lambda d, own: F.struct(block(d["last"].withField("out", empty), own).alias("last"),
                                F.array_append(d["done"], d["last"]["out"]).alias("done")),
        lambda d: F.flatten(F.array_append(d["done"], d["last"]["out"])))


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their place in code points (end
    exclusive) and the characters before them."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        return F.when(x["value"].isNull(), done).otherwise(F.struct(
            (start + F.length(x["value"])).alias("at"),
            F.array_append(done["out"], F.struct(
                start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"),
                F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))).alias("out")))

    found = _pass(pieces, F.struct(F.lit(0).alias("at")), _SPANS, lambda state, own: F.aggregate(own, state, place))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _apart(spans: Column, base: Column) -> Column:
    """Those of ``spans``, which don't overlap each other, that overlap none of ``base``."""
    item = lambda s, own: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(own, s["value"]).alias("value"),
                                   F.when(own, s["before"]).alias("before"), own.alias("own"))
    marked = F.array_sort(F.concat(
        F.transform(spans, lambda s: item(s, F.lit(True))),
        F.transform(base, lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), F.lit(None).cast("string").alias("value"),
                                             F.lit(None).cast("string").alias("before"), F.lit(False).alias("own")))))
    span = lambda s: F.struct(*[s[n].alias(n) for n in ("start", "end", "value", "before")])

    # A span waits until the next one starts: only then has no base span begun inside it.
    def step(d: Column, s: Column) -> Column:
        free = F.when(s["own"] & (s["start"] >= d["reach"]), F.array(span(s)))
        waits = F.when(s["own"], F.coalesce(free, F.array().cast(_SPANS))).otherwise(
            F.filter(d["waits"], lambda w: w["end"] <= s["start"]))
        return F.struct(F.when(s["own"], d["reach"]).otherwise(F.greatest(d["reach"], s["end"])).alias("reach"),
                        waits.alias("waits"),
                        F.when(s["own"], F.concat(d["out"], d["waits"])).otherwise(d["out"]).alias("out"))

    end = F.array(F.struct(F.lit(2**31 - 1).alias("start"), F.lit(2**31 - 1).alias("end"), F.lit(None).cast("string").alias("value"),
                           F.lit(None).cast("string").alias("before"), F.lit(True).alias("own")))
    free = _pass(F.concat(marked, end), F.struct(F.lit(0).alias("reach"), F.array().cast(_SPANS).alias("waits")), _SPANS,
                 lambda state, own: F.aggregate(own, state, step))
    return F.when((F.size(spans) == 0) | (F.size(base) == 0), spans).otherwise(free)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    n = F.length(digits)

    def weighed(i: Column) -> Column:
        digit = digits.substr(n - i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z"),
    "card": lambda value: F.length(_digits(value)).between(13, 19) & luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _valid_spans(kind: str) -> Column:
    return F.transform(F.filter(f"_{kind}", lambda s: VALID[kind](s["value"])),
                       lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _with_candidates(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with _base, the valid spans by kind and start, and _more, the
    candidates that touch none of them with their votes and features."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(*keep, *[located(text, p).alias(f"_{kind}") for kind, p in PATTERNS.items()],
                        located(text, CANDIDATE).alias("_loose"))
    found = found.select(*keep, F.concat(*map(_valid_spans, PATTERNS)).alias("_base"), "_loose")
    free = _apart(F.filter("_loose", lambda s: F.length(s["value"]) >= LEAST_NUMBER), F.col("_base"))
    judged = ", ".join(f"'{name}', {test}" for name, test in (LABELERS | FEATURES).items())
    return found.withColumn("_free", free).select(
        *keep, "_base",
        F.expr(f"transform(_free, s -> named_struct('start', s.start, 'end', s.end, "
               f"'kind', IF(s.value RLIKE '[A-Za-z]', 'secret', 'number'), {judged}))").alias("_more"))


def estimate_labels(votes: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability that a span with given votes is personal data, by
    expectation-maximisation over how often each combination of votes occurs.

    Each labeler has, for either truth, a probability of each vote. They start
    as mostly right, and labelers count as independent given the truth.
    """
    if not votes:
        return {}
    n = len(next(iter(votes)))
    chance = {truth: [{truth: 0.5, 0: 0.4, -truth: 0.1} for _ in range(n)] for truth in (1, -1)}
    prior, belief = 0.5, {}
    for _ in range(EM_ROUNDS):
        for v in votes:
            yes = prior * math.prod(chance[1][i][x] for i, x in enumerate(v))
            no = (1 - prior) * math.prod(chance[-1][i][x] for i, x in enumerate(v))
            belief[v] = yes / (yes + no)
        total = {1: sum(c * belief[v] for v, c in votes.items()), -1: sum(c * (1 - belief[v]) for v, c in votes.items())}
        prior = (total[1] + 1) / (total[1] + total[-1] + 2)
        for truth in (1, -1):
            for i in range(n):
                # One virtual span per likely outcome keeps a labeler's votes from turning round.
                seen = {truth: 1.0, 0: 0.8, -truth: 0.2}
                for v, c in votes.items():
                    seen[v[i]] += c * (belief[v] if truth == 1 else 1 - belief[v])
                chance[truth][i] = {x: w / (total[truth] + 2) for x, w in seen.items()}
    return belief


def train_classifier(counts: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Naive Bayes log odds from (votes, features, count) rows: a bias, and the
    weight of each value of each feature."""
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for v, _, c in counts:
        votes[v] += c
    belief = estimate_labels(votes)
    yes, no = [defaultdict(float) for _ in FEATURES], [defaultdict(float) for _ in FEATURES]
    for v, features, c in counts:
        for i, value in enumerate(features):
            yes[i][value] += c * belief[v]
            no[i][value] += c * (1 - belief[v])
    all_yes, all_no = (sum(c * b for c, b in ((c, belief[v]) for v, c in votes.items())),
                       sum(c * (1 - belief[v]) for v, c in votes.items()))
    weights = [{value: math.log((y[value] + 1) / (all_yes + len(y))) - math.log((n[value] + 1) / (all_no + len(y)))
                for value in y} for y, n in zip(yes, no, strict=True)]
    return math.log((all_yes + 1) / (all_no + 1)), weights


def personal_spans(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) with spans: an array of (kind, start, end) in code points, end
    exclusive, ordered by kind (email, ip, card, phone, then number and secret,
    which the classifier adds) and start. A column of that name is replaced.

    NULL and empty texts have no spans. The classifier learns from the given
    rows, so a corpus is best handled in one call.
    """
    given = [c for c in keep or docs.columns if c != "spans"]
    found = stage(_with_candidates(docs, text_col, given), "personal_spans")
    names = [*LABELERS, *FEATURES]
    rows = found.select(F.explode("_more").alias("_m")).groupBy(*[F.col(f"_m.{n}").alias(n) for n in names]).count().collect()
    bias, weights = train_classifier([(tuple(r[n] for n in LABELERS), tuple(r[n] for n in FEATURES), r["count"]) for r in rows])

    def odds(span: Column) -> Column:
        total = F.lit(bias)
        for name, by_value in zip(FEATURES, weights, strict=True):
            if by_value:
                table = F.create_map(*[F.lit(x) for pair in by_value.items() for x in pair])
                total = total + F.coalesce(table[span[name].cast("int")], F.lit(0.0))
        return total

    chosen = F.transform(F.filter("_more", lambda s: odds(s) > 0),
                         lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(*given, F.concat("_base", F.array_sort(chosen)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; spans that
    overlap an earlier one are covered by one mask."""
    place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def mask(state: Column, own: Column) -> Column:
        # Cutting a long text counts its characters from the start, so each block of spans cuts its own part out first.
        first = state["at"]
        part = text.substr(first + 1, F.greatest(F.array_max(F.transform(own, lambda s: s["end"])) - first, F.lit(0)))
        return _let(part, lambda part: F.aggregate(own, state, lambda d, s: F.struct(
            F.greatest(d["at"], s["end"]).alias("at"),
            F.when(s["start"] < d["at"], d["out"]).otherwise(F.array_append(d["out"], F.concat(
                part.substr(d["at"] - first + 1, s["start"] - d["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))).alias("out"))))

    masked = F.array_join(_pass(place, F.struct(F.lit(0).alias("at")), "array<string>", mask), "")
    rest = text.substr(F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(masked, rest)).otherwise(text)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many personal data of each kind every document holds, and where."""
    found = personal_spans(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
