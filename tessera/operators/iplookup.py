"""Attaching range attributes to events by IP address.

IPv4 lookup is an equi-join on the /16 block of the address plus a BETWEEN on
the range bounds. Each range is listed once per /16 block it touches, so the
equi-join key makes the join a hash or sort-merge join instead of a nested
loop; with disjoint ranges each address matches at most once, so a left join
keeps exactly one row per event.

IPv6 lookup is an as-of merge: the distinct addresses and the range starts are put
in one order, and every address takes the last range that starts at or before it,
if that range reaches so far. One pass serves ranges of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import carry_last
from tessera.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from tessera.session import stage
from tessera.sources.ranges import IPV4_BLOCK_BITS

NULL_KEY_SPREAD = 4096
IPV4_PAYLOAD = ("prefix_len", "country_code", "country_name", "region", "city", "postal_code",
                "latitude", "longitude", "metro_code", "area_code", "org", "class_id")


def ipv4_lookup_table(ranges: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Validated ranges listed once per /16 block, with the chosen columns."""
    return (ranges.select("start_ip", "end_ip", *payload)
            .withColumn("_block", F.explode(F.sequence(F.shiftright("start_ip", IPV4_BLOCK_BITS),
                                                       F.shiftright("end_ip", IPV4_BLOCK_BITS)))))


def locate_ipv4(events: DataFrame, ranges: DataFrame, payload: Sequence[str] = IPV4_PAYLOAD,
                ip_num: str = "ip_num", matched: str | None = "_matched",
                broadcast_limit_rows: int = DEFAULT_BROADCAST_ROWS, range_rows: int | None = None) -> DataFrame:
    """Left-join each event to the validated range holding ``ip_num``.

    ``ranges`` must be disjoint (the output of ``ip_ranges_scan``). Adds the
    ``payload`` columns (NULL on a miss) and, when ``matched`` is given, a
    boolean column telling whether a range matched. ``range_rows``, an upper
    bound on the rows of ``ranges`` when the caller knows one, saves counting.
    """
    table = ipv4_lookup_table(ranges, payload)
    if matched:
        table = table.withColumn(matched, F.lit(True))
    # Disjoint ranges listed per /16 block add at most 65,536 rows.
    bound = (range_rows if range_rows is not None else ranges.count()) + 65_536
    broadcast = bound <= broadcast_limit_rows
    table = broadcast_if_small(table, bound, broadcast_limit_rows)
    block = F.shiftright(F.col(ip_num), IPV4_BLOCK_BITS)
    if not broadcast:
        # Rows without an address would all share the NULL key and meet in one
        # task of the shuffle; give them spread-out negative keys instead,
        # which match no block.
        block = F.coalesce(block, -1 - F.floor(F.rand(17) * NULL_KEY_SPREAD).cast("bigint"))
    probe = events.withColumn("_probe_block", block)
    cond = ((probe["_probe_block"] == table["_block"])
            & probe[ip_num].between(table["start_ip"], table["end_ip"]))
    out = probe.join(table, cond, "left").drop("_probe_block", "_block", "start_ip", "end_ip")
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col(matched), F.lit(False)))
    return out


def locate_ipv6(events: DataFrame, ranges: DataFrame, payload: Sequence[str] = ("country_code", "country_name"),
                ip_hex: str = "ip_hex", broadcast_limit_rows: int = DEFAULT_BROADCAST_ROWS,
                stretches: int | None = None) -> DataFrame:
    """Left-join each event to the validated IPv6 range holding ``ip_hex``.

    Events without an address keep their row, with a NULL payload. An address
    is looked up once, however many events have it.
    """
    starts = ranges.select(F.col("start_hex").alias("_at"), F.struct(F.col("end_hex").alias("_end"), *payload).alias("_range"))
    asked = events.where(F.col(ip_hex).isNotNull()).select(F.col(ip_hex).alias("_at")).distinct()
    marks = (starts.withColumn("_asked", F.lit(False))
             .unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True))
    found = (carry_last(marks, ["_at", "_asked"], "_range", "_found", stretches)
             .where(F.col("_asked") & (F.col("_found._end") >= F.col("_at")))
             .select("_at", *[F.col(f"_found.{p}").alias(p) for p in payload]))
    found = stage(found, "located_addresses")
    bound = found.count()
    key = F.col(ip_hex)
    if bound > broadcast_limit_rows:
        # Rows without an address must not meet in one task; these keys match no address.
        key = F.coalesce(key, F.concat(F.lit("-"), F.floor(F.rand(17) * NULL_KEY_SPREAD)))
    return (events.withColumn("_key", key).join(broadcast_if_small(found, bound, broadcast_limit_rows), F.col("_key") == F.col("_at"), "left")
            .drop("_key", "_at"))
