"""Laws that must hold on the odd copy of the tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import adlog, regional, similar, text, weather


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_lookups_keep_every_row(spark, odd_dir):
    n = spark.read.parquet(os.path.join(odd_dir, "ad_log.parquet")).count()
    for q in (adlog.ip_city, adlog.ip_country, adlog.ip_region, adlog.ip_org, adlog.ip_class,
              adlog.ip_prefix_len, adlog.ip_quadkey):
        assert q(spark, odd_dir).count() == n
    c = adlog.enrichment_counters(spark, odd_dir).first()
    assert c.located + c.unlocated == n
    assert adlog.ad_log_quarantine(spark, odd_dir).count() == c.unlocated
    assert adlog.ip_country(spark, odd_dir).where(F.col("country_code").isNull()).count() == 0


def test_report_laws(spark, odd_dir):
    rep = regional.ad_region_report_job(spark, odd_dir)
    assert rep.where((F.col("viewers") > F.col("impressions")) | (F.col("clickers") > F.col("clicks"))).count() == 0
    once = {(r.ad_id, r.region): r for r in regional.ad_region_report_once(spark, odd_dir).collect()}
    for r in rep.collect():
        o = once[(r.ad_id, r.region)]
        assert (o.viewers, o.clickers) == (r.viewers, r.clickers)
        assert o.impressions <= r.impressions and o.clicks <= r.clicks


def test_word_and_weather_laws(spark, odd_dir):
    a = {tuple(r) for r in text.word_count_job(spark, odd_dir).collect()}
    b = {tuple(r) for r in text.word_count_by_value_job(spark, odd_dir).collect()}
    assert a == b
    q = {r.outcome: r.lines for r in weather.weather_quality_report(spark, odd_dir).collect()}
    assert sum(q.values()) == spark.read.parquet(os.path.join(odd_dir, "weather_lines.parquet")).count()
    assert q.get("valid", 0) == weather.filter_valid_int_query(spark, odd_dir).count()
    m = {tuple(r) for r in weather.daily_mean_temperature_job(spark, odd_dir).collect()}
    p = {(r.day, r.mean_temp) for r in weather.avg_temperature_partials(spark, odd_dir).collect()}
    assert m == p


def test_similarity_laws(spark, odd_dir):
    sim = similar.item_similarity_query(spark, odd_dir)
    assert sim.where((F.col("similarity") < -1e-12) | (F.col("similarity") > 1 + 1e-9)).count() == 0
    summary = similar.item_rating_summary_query(spark, odd_dir)
    assert summary.where(F.col("n_users") > F.col("n_ratings")).count() == 0
