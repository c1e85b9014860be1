"""Jobs that start from delimited text files as they are delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.barrier import with_parsed
from tessera.functions.fields import field, split_fields
from tessera.functions.ip import ipv4_to_number
from tessera.functions.numbers import int32_or_null
from tessera.sources.ranges import ip_ranges_rejected, ip_ranges_scan
from tessera.sources.tables import MissingInputError, read_parquet
from tessera.sources.text import read_lines
from tessera.sources.tiles import region_tiles_from_lines, region_tiles_rejected, region_tiles_scan

#: Quotes inside a quoted value are doubled, and spaces belong to the values.
CSV = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
NETWORK_COLUMNS = ("network string, country_code string, region string, city string, postal_code string, latitude float, "
                   "longitude float, metro_code int, area_code int, org string, class_id int")
NETWORK_TEXT = r"^[0-9.]+/[0-9]{1,2}\z"


def import_ip_database(spark: SparkSession, networks_path: str, names_path: str, out_path: str,
                       rejected_path: str) -> DataFrame:
    """Turn CIDR networks with country codes, and a file of country names, into
    a range table at ``out_path``, and return it as stored.

    Both inputs are CSV without a header: the networks with NETWORK_COLUMNS, the
    names as (country_code, country_name). A network that is malformed, does not
    start at its block's first address, or shares addresses with another goes to
    ``rejected_path`` with the reason. Of several names the smallest counts.
    """
    raw = spark.read.options(**CSV).schema(NETWORK_COLUMNS).csv(networks_path)
    address, prefix = F.substring_index("network", "/", 1), int32_or_null(F.substring_index("network", "/", -1))
    parsed = with_parsed(raw, raw.columns, {"start_ip": F.when(F.col("network").rlike(NETWORK_TEXT), ipv4_to_number(address)),
                                            "prefix_len": prefix})
    size = F.expr("shiftleft(1L, 32 - prefix_len)")
    reason = (F.when(F.col("start_ip").isNull() | F.col("prefix_len").isNull() | (F.col("prefix_len") > 32), "malformed")
              .when(F.col("start_ip") % size != 0, "not_first_address"))
    checked = parsed.withColumn("reason", reason).withColumn("end_ip", F.col("start_ip") + size - 1)
    blocks = checked.where("reason IS NULL").drop("reason")
    (checked.where("reason IS NOT NULL").unionByName(ip_ranges_rejected(blocks).withColumn("reason", F.lit("overlap")))
     .select(*raw.columns, "reason").write.mode("errorifexists").parquet(rejected_path))

    names = (spark.read.options(**CSV).schema("country_code string, country_name string").csv(names_path)
             .groupBy("country_code").agg(F.min("country_name").alias("country_name")))
    text = {c: F.nullif(c, F.lit("")) for c in ("region", "city", "postal_code", "org")}
    (ip_ranges_scan(blocks).join(names, "country_code", "left").withColumns(text)
     .select("start_ip", "end_ip", "prefix_len", "country_code", "country_name", "region", "city", "postal_code",
             "latitude", "longitude", "metro_code", "area_code", "org", "class_id")
     .write.mode("errorifexists").parquet(out_path))
    return read_parquet(spark, out_path)


def import_region_templates(spark: SparkSession, paths: Sequence[str], rejected_path: str, region_pos: int = 0,
                            quadkey_pos: int = 2, sep: str = ",") -> DataFrame:
    """(region, quadkey) of every valid line of several template files or folders.

    Lines without a well-formed tile go to ``rejected_path`` with their text. A
    path that does not exist raises MissingInputError before anything is read.
    """
    context = spark.sparkContext
    for path in paths:
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        if not place.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(place):
            raise MissingInputError(f"input not found: {path}")
    tiles = region_tiles_from_lines(read_lines(spark, list(paths)), region_pos, quadkey_pos, sep)
    region_tiles_rejected(tiles).select("value", "reason").write.mode("errorifexists").parquet(rejected_path)
    return region_tiles_scan(tiles).select("region", "quadkey")


def mean_by_field(spark: SparkSession, path: str, key_pos: int, value_pos: int, sep: str = ",") -> DataFrame:
    """(key, n, mean_value): the mean of one field per value of another, over
    the lines of text files, truncated toward zero.

    Positions count from 0. Lines without both fields, or whose value is no
    signed 32-bit integer, are left out.
    """
    f = F.col("_f")
    parsed = with_parsed(read_lines(spark, path), [], {"key": field(f, key_pos), "value": int32_or_null(field(f, value_pos))},
                         shared={"_f": split_fields(F.col("value"), sep)})
    return (parsed.where("key IS NOT NULL AND value IS NOT NULL").groupBy("key")
            .agg(F.count("*").alias("n"), F.sum(F.col("value").cast("bigint")).alias("_sum"))
            .select("key", "n", F.expr("CAST(_sum div n AS INT)").alias("mean_value")))
