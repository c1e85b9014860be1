"""Computing expensive parsed columns exactly once per row.

Catalyst inlines column aliases into later filters and joins, so a filter on a
parsed field (for example the ``IS NOT NULL`` it infers for a join key) would
re-run the whole split-and-parse expression for every use. Emitting the
parsed fields through ``inline(array(struct(...)))`` puts a Generate node in
the plan; expressions are not inlined across it, so the parse runs once and
later filters read the generated columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, keep: Sequence[str], parsed: Mapping[str, Column],
                shared: Mapping[str, Column] | None = None) -> DataFrame:
    """``keep`` columns plus the ``parsed`` columns, each computed once per row.

    ``shared`` columns (for example a split field array) are computed first in
    a projection, where Spark evaluates common subexpressions once; the
    ``parsed`` expressions may refer to them by name. A generator does not
    share subexpressions between its fields, so each ``parsed`` expression
    should itself be cheap given the shared columns.
    """
    if shared:
        df = df.select(*keep, *[c.alias(name) for name, c in shared.items()])
    packed = F.struct(*[c.alias(name) for name, c in parsed.items()])
    return df.select(*keep, F.inline(F.array(packed)))
