"""IP address text to numbers.

IPv4: exactly four dot-separated decimal numbers of 1-3 ASCII digits, each
0-255, optionally preceded by the IPv4-mapped IPv6 prefix ``::ffff:`` in any
case. The address becomes an unsigned 32-bit BIGINT.

IPv6: eight colon-separated groups of 1-4 hex digits, or fewer groups with one
``::`` standing for one or more zero groups. The address becomes 32 lower-case
hex digits, whose string order is address order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_TEXT = r"^(?:(?i:::ffff:))?[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
MAPPED_PREFIX = r"^(?i:::ffff:)"
IPV6_FULL = r"^(?i:[0-9a-f]{1,4}:){7}(?i:[0-9a-f]{1,4})\z"
IPV6_COMPRESSED = (r"^(?i:(?:[0-9a-f]{1,4}:)*[0-9a-f]{1,4})?::"
                   r"(?i:(?:[0-9a-f]{1,4}:)*[0-9a-f]{1,4})?\z")
MAX_IPV4 = 4294967295


def is_ipv4_text(ip: Column) -> Column:
    """True for dotted-quad text (optionally IPv4-mapped); octet ranges are checked separately."""
    return F.coalesce(ip.rlike(IPV4_TEXT), F.lit(False))


def is_mapped_ipv4(ip: Column) -> Column:
    """True when the text starts with '::ffff:' in any case."""
    return F.coalesce(ip.rlike(MAPPED_PREFIX), F.lit(False))


def is_ipv6_candidate(ip: Column) -> Column:
    """Text that claims to be IPv6: has a colon and is not a mapped IPv4 address."""
    return F.coalesce(F.contains(ip, F.lit(":")) & ~is_mapped_ipv4(ip), F.lit(False))


def ipv4_octets(ip: Column) -> Column:
    """The four octets of valid-looking IPv4 text as BIGINTs; NULL otherwise."""
    octets = F.split(F.regexp_replace(ip, MAPPED_PREFIX, ""), r"\.", -1)
    return F.when(is_ipv4_text(ip), F.transform(octets, lambda o: o.try_cast("bigint")))


def octets_to_number(octets: Column) -> Column:
    """Unsigned 32-bit value from four octets; NULL when any exceeds 255."""
    parts = [F.get(octets, F.lit(i)) for i in range(4)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(in_range, number)


def ipv4_to_number(ip: Column) -> Column:
    """Unsigned 32-bit value of an IPv4 address; NULL when not valid IPv4 text."""
    return octets_to_number(ipv4_octets(ip))


def _hex_groups(text: Column) -> Column:
    return F.transform(F.split(text, ":", -1), lambda g: F.lpad(F.lower(g), 4, "0"))


def ipv6_to_hex(ip: Column) -> Column:
    """32 lower-case hex digits of an IPv6 address; NULL when not valid IPv6 text."""
    halves = F.split(ip, "::", -1)
    left = F.get(halves, F.lit(0))
    right = F.get(halves, F.lit(1))
    left_groups = F.when(left == "", F.array().cast("array<string>")).otherwise(_hex_groups(left))
    right_groups = F.when(right == "", F.array().cast("array<string>")).otherwise(_hex_groups(right))
    n_groups = F.size(left_groups) + F.size(right_groups)
    expanded = F.concat(left_groups,
                        F.array_repeat(F.lit("0000"), F.greatest(8 - n_groups, F.lit(0))),
                        right_groups)
    full = F.array_join(_hex_groups(ip), "")
    compressed = F.when(n_groups <= 7, F.array_join(expanded, ""))
    return (F.when(ip.rlike(IPV6_FULL), full)
            .when(ip.rlike(IPV6_COMPRESSED), compressed))
