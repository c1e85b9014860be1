"""Jobs give the same results from plain text files as from stored tables."""

from __future__ import annotations

from tessera import cli
from tessera.plans import imports, similar, text, weather
from tests.compare import normalised, spark_rows


def test_text_equals_parquet(spark, base_dir, tmp_path):
    def both(table, job):
        stored, plain = f"{base_dir}/{table}.parquet", str(tmp_path / table)
        # A line break inside a value would start a new line.
        spark.read.parquet(stored).select("value").where(r"NOT value RLIKE '[\r\n]'").write.parquet(plain + "_kept")
        spark.read.parquet(plain + "_kept").write.text(plain)
        results = [normalised(spark_rows(job(path, str(tmp_path / f"{table}_{fmt}_out"), fmt)))
                   for path, fmt in ((plain + "_kept", "parquet"), (plain, "text"))]
        assert results[0] == results[1] and results[0]

    both("book_lines", lambda path, out, fmt: text.run_word_count(spark, path, out, fmt))
    both("weather_lines", lambda path, out, fmt: weather.daily_mean_temperature(spark, path, fmt))
    both("rating_lines", lambda path, out, fmt: similar.run_similar_items(
        spark, path, f"{base_dir}/similarity_requests.parquet", out, lines_format=fmt).answers)


def test_imports_from_the_command_line(spark, tmp_path, capsys):
    # Made-up networks and tiles, one of each malformed.
    fields = [f.split()[0] for f in imports.NETWORK_COLUMNS.replace(", ", ",").split(",")]
    network = lambda block, code: ",".join({"network": block, "country_code": code}.get(f, "") for f in fields)
    files = {"networks": [network("1.2.0.0/16", "XA"), network("1.2.3/40", "XA")], "names": ["XA,Exampleland"],
             "tiles": ["North,city,0123", "North,city,9"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    at = lambda name: str(tmp_path / name)
    assert cli.main(["import-ranges", at("networks"), at("names"), at("ranges"), at("bad_ranges")]) == 0
    assert cli.main(["import-templates", at("template"), at("bad_tiles"), at("tiles")]) == 0
    assert '"ranges": 1' in capsys.readouterr().out
    assert spark.read.parquet(at("ranges")).first().country_name == "Exampleland"
    assert [tuple(r) for r in spark.read.parquet(at("template")).collect()] == [("North", "0123")]
