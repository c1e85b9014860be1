"""Tiles belong to address ranges: no tile arithmetic above the join with the log."""

from __future__ import annotations

from tessera.plans import regional
from tessera.plans.locate import enriched
from tessera.sources.ranges import ip_ranges_scan


def test_tiles_are_computed_below_the_log_join(spark, base_dir):
    log, ranges, tiles = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("ad_log", "ip_ranges", "region_tiles"))
    for df in (regional.region_report(log, ip_ranges_scan(ranges), tiles), enriched(log, ip_ranges_scan(ranges))):
        # Tiles come from the sine of the latitude.
        lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
        join = next(i for i, line in enumerate(lines) if "Join" in line and "_probe_block" in line)
        tiled = [i for i, line in enumerate(lines) if "SIN(" in line.upper()]
        assert tiled and min(tiled) > join
