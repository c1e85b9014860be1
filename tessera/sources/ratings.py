"""Tab-separated rating lines to typed (user_id, item_id, rating) rows.

A line is valid when, after splitting on every tab and dropping trailing empty
fields, it has at least three fields, the first two are signed 32-bit integers
written as an optional sign and ASCII digits, and the third is a plain decimal
number (no spaces, no exponent). Extra fields are ignored. Repeated lines and
repeated (user, item) pairs stay separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.barrier import with_parsed
from tessera.functions.fields import field, split_fields
from tessera.functions.numbers import int32_or_null, is_decimal_text
from tessera.sources.tables import spread


def parsed_ratings(lines: DataFrame) -> DataFrame:
    """Every line with its fields and whether it is valid. The functions below take
    this table, stored, in place of the lines, so that several share one parse."""
    if "_valid" in lines.columns:
        return lines
    f = F.col("_f")
    user_id = int32_or_null(field(f, 0))
    item_id = int32_or_null(field(f, 1))
    rating = F.when(is_decimal_text(field(f, 2)), field(f, 2).try_cast("double"))
    valid = (F.size(f) >= 3) & user_id.isNotNull() & item_id.isNotNull() & rating.isNotNull()
    return with_parsed(spread(lines), ["value"], {"user_id": user_id, "item_id": item_id, "rating": rating,
                                                  "_valid": F.coalesce(valid, F.lit(False))},
                       shared={"_f": split_fields(F.col("value"), "\t")})


def ratings_scan(lines: DataFrame) -> DataFrame:
    """Valid rating rows: user_id INT, item_id INT, rating DOUBLE."""
    return parsed_ratings(lines).where("_valid").select("user_id", "item_id", "rating")


def ratings_rejected(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with the raw text."""
    return parsed_ratings(lines).where(~F.col("_valid")).select("value")


def ratings_line_counts(lines: DataFrame) -> DataFrame:
    """One row: numbers of valid and invalid lines, counted in one pass."""
    return parsed_ratings(lines).agg(F.count_if("_valid").alias("valid_lines"),
                              F.count_if(~F.col("_valid")).alias("invalid_lines"))
