"""Physical plan shape: no nested loops or cartesian products, pruned scans."""

from __future__ import annotations

from tessera.plans import adlog, regional, similar


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_an_equi_join(spark, base_dir):
    plan = _plan(adlog.ip_city(spark, base_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_report_has_no_python_or_nested_loop(spark, base_dir):
    plan = _plan(regional.ad_region_report_job(spark, base_dir))
    for bad in ("NestedLoop", "Cartesian", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_similarity_plan(spark, base_dir):
    plan = _plan(similar.item_similarity(similar._ratings(spark, base_dir)))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "partial_sum" in plan


def test_scan_prunes_columns(spark, base_dir):
    plan = _plan(adlog.ip_org(spark, base_dir))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "ad_log" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<seq:bigint,line:string>" in line


def test_tile_filter_pushed_to_scan(spark, base_dir):
    plan = _plan(regional.filter_regions_query(spark, base_dir))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "region_tiles" in line]
    assert scans and all("PushedFilters" in line and "region" in line for line in scans)
