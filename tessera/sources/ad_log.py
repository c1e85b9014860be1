"""Raw ad-server log lines to typed columns by field position.

A log line is comma-separated with no quoting. Positions (0-based): 0 event
time, 1 request id, 3 log type, 4 ad id, 13 client IP address, 15 device id.
Short lines give NULL for the missing fields; a comma inside a user agent
shifts the later fields and the shifted values are what is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.barrier import with_parsed
from tessera.functions.fields import field, split_fields
from tessera.functions.ip import ipv4_octets, octets_to_number

EVENT_TIME = 0
REQUEST_ID = 1
LOG_TYPE = 3
AD_ID = 4
IP = 13
DEVICE_ID = 15


def with_fields(log: DataFrame, line: str = "line", name: str = "_f") -> DataFrame:
    """Add the split field array of ``line`` as column ``name``."""
    return log.withColumn(name, split_fields(F.col(line)))


def _fields(f) -> dict:
    return {
        "n_fields": F.size(f),
        "event_time": field(f, EVENT_TIME),
        "log_type": field(f, LOG_TYPE),
        "ad_id": field(f, AD_ID),
        "ip": field(f, IP),
        "device_id": field(f, DEVICE_ID),
    }


def delimited_scan(log: DataFrame) -> DataFrame:
    """One typed row per log row: seq, received_at, n_fields and six fields."""
    f = F.col("_f")
    parsed = _fields(f)
    parsed["request_id"] = field(f, REQUEST_ID)
    cols = ["n_fields", "event_time", "request_id", "log_type", "ad_id", "ip", "device_id"]
    return (with_parsed(log, ["seq", "received_at"], parsed, shared={"_f": split_fields(F.col("line"))})
            .select("seq", "received_at", *cols))


def events(log: DataFrame, keep: tuple[str, ...] = ("seq",), ip_number: bool = False) -> DataFrame:
    """The fields the reports use, next to the columns named in ``keep``;
    with ``ip_number`` also the IPv4 address as a number (``ip_num``)."""
    f = F.col("_f")
    parsed = _fields(f)
    if ip_number:
        parsed["_octets"] = ipv4_octets(field(f, IP))
    out = with_parsed(log, list(keep), parsed, shared={"_f": split_fields(F.col("line"))})
    if ip_number:
        out = out.withColumn("ip_num", octets_to_number(F.col("_octets"))).drop("_octets")
    return out


def project_enriched_events(lines: DataFrame, value: str = "value") -> DataFrame:
    """Report fields from enriched text lines (a log line followed by country
    name, city, latitude, longitude and quadkey): log_type (field 3), ad_id
    (field 4), device_id (field 15) and the quadkey read from the last field,
    which stays correct when a country name contains a comma. A log line of
    only 14 or 15 fields would expose an appended field as its device id;
    the Parquet hand-off (``enriched_log_table_write``) has no such limit."""
    f = F.col("_f")
    return with_parsed(lines, [], {
        "log_type": field(f, LOG_TYPE),
        "ad_id": field(f, AD_ID),
        "device_id": field(f, DEVICE_ID),
        "quadkey": F.try_element_at(f, F.lit(-1)),
    }, shared={"_f": split_fields(F.col(value))})
