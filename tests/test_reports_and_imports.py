"""Attribution, reach, recommendations, keywords and imports from delivered text."""

from __future__ import annotations

import pytest

from tessera.plans import adlog, attribution, dual_stack, imports, keywords, recommend, regional
from tessera.sources.tables import MissingInputError
from tests.compare import assert_same


@pytest.mark.parametrize("query, sql", [
    (adlog.ip6_city, adlog.IP6_CITY_SQL),
    (attribution.ad_reach_curve, attribution.AD_REACH_CURVE_SQL),
    (attribution.click_attribution_job, attribution.CLICK_ATTRIBUTION_SQL),
    (dual_stack.dual_stack_region_report_job, dual_stack.DUAL_STACK_REGION_REPORT_SQL),
    (keywords.document_keywords_job, keywords.DOCUMENT_KEYWORDS_SQL),
    (recommend.recommend_items_job, recommend.RECOMMEND_ITEMS_SQL),
    (regional.region_report_by_tier, regional.REGION_REPORT_BY_TIER_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, duck, base_dir, query, sql):
    assert_same(query(spark, base_dir), duck, sql)


def test_click_takes_latest_impression_not_after_it(spark):
    rows = [(1, "a", "d", "2026-06-01 10:00:00", "1"), (2, "a", "d", "2026-06-01 12:00:00", "1"),
            (9, "a", "d", "2026-06-01 12:00:00", "1"), (4, "a", "d", "2026-06-01 12:00:00", "2"),
            (5, "a", "d", "2026-06-01 11:59:59", None), (6, "a", "d", "2026-06-01 09:00:00", "2"),
            (7, "b", "d", "2026-06-02 00:00:00", "2"), (8, "a", "d", "2026-06-03 00:00:00", "3")]
    events = spark.createDataFrame(rows, "seq long, ad_id string, device_id string, event_time string, log_type string")
    got = {r.seq: r.impression_seq for r in attribution.attribute_clicks(events).collect()}
    assert got == {4: 9, 5: 1, 6: None, 7: None, 8: 9}


def test_recommends_only_unrated_items(spark):
    ratings = spark.createDataFrame([(1, 10, 4.0), (1, 10, 2.0), (1, 11, 5.0), (2, 99, 1.0)],
                                    "user_id int, item_id int, rating double")
    near = spark.createDataFrame([(10, 11, 0.9), (10, 12, 0.5), (11, 12, 0.1), (11, 13, 0.4)],
                                 "item_id int, partner int, similarity double")
    got = [(r.user_id, r.rank, r.item_id, round(r.score, 6)) for r in recommend.recommendations(ratings, near).collect()]
    assert sorted(got) == [(1, 1, 12, 2.0), (1, 2, 13, 2.0)]


def test_keywords_of_any_script(spark):
    docs = spark.createDataFrame([(1, "Übung ÜBUNG, the слово"), (2, "the the"), (3, None), (4, "...")], "doc_id long, text string")
    got = [(r.doc_id, r.rank, r.word, r.tf, r.df) for r in keywords.document_keywords(docs, 2).collect()]
    assert sorted(got) == [(1, 1, "übung", 2, 1), (1, 2, "слово", 1, 1), (2, 1, "the", 2, 2)]


def test_ip_database_sets_bad_networks_aside(spark, tmp_path):
    (tmp_path / "networks.csv").write_text(
        '1.0.0.0/24,XA," North, ""Old"" ",,007,1.5,2.5,0,0,,1\n1.0.1.1/24,XA,,,,1,1,0,0,,1\n1.0.2.0/33,XA,,,,1,1,0,0,,1\n'
        "1.0.4.0/22,XB,,,,1,1,0,0,,1\n1.0.5.0/24,XB,,,,1,1,0,0,,1\n255.0.0.0/8,XC,,,,1,1,0,0,Net,1\nhost,XA,,,,1,1,0,0,,1\n")
    (tmp_path / "names.csv").write_text('XA,"Alba, Isle of"\nXB,B\nXC,Zeta\nXC,Ceta\n')
    got = imports.import_ip_database(spark, *[str(tmp_path / n) for n in ("networks.csv", "names.csv", "out", "bad")])
    assert sorted((r.start_ip, r.end_ip, r.country_name, r.region, r.city, r.postal_code, r.org) for r in got.collect()) == [
        (16777216, 16777471, "Alba, Isle of", ' North, "Old" ', None, "007", None),
        (4278190080, 4294967295, "Ceta", None, None, None, "Net")]
    assert sorted((r.network, r.reason) for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [
        ("1.0.1.1/24", "not_first_address"), ("1.0.2.0/33", "malformed"), ("1.0.4.0/22", "overlap"),
        ("1.0.5.0/24", "overlap"), ("host", "malformed")]


def test_region_templates_from_several_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("North,city,012\nNorth,city,012\nshort,1\n")
    (tmp_path / "b.csv").write_text("East,,3\nBad,city,0 1\n")
    paths = [str(tmp_path / n) for n in ("a.csv", "b.csv")]
    got = imports.import_region_templates(spark, paths, str(tmp_path / "bad"))
    assert sorted(map(tuple, got.collect())) == [("East", "3"), ("North", "012"), ("North", "012")]
    assert {r.value for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {"short,1", "Bad,city,0 1"}
    with pytest.raises(MissingInputError, match="c.csv"):
        imports.import_region_templates(spark, [*paths, str(tmp_path / "c.csv")], str(tmp_path / "bad2"))


def test_mean_by_field(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a;-3\na;-4\nb;x\n;5\nb\nb;2147483648\nc;+7\n")
    got = imports.mean_by_field(spark, str(tmp_path / "lines.txt"), key_pos=0, value_pos=1, sep=";")
    assert sorted(map(tuple, got.collect())) == [("", 1, 5), ("a", 2, -3), ("c", 1, 7)]


def test_words_are_looked_up_without_moving_the_counts(spark):
    docs = spark.createDataFrame([(1, "a b b"), (2, "b c"), (3, None)], "doc_id long, text string")
    plan = keywords.document_keywords(docs)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(word" not in plan and "BroadcastHashJoin" in plan
