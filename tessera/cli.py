"""Command-line entry points for the whole jobs, for ``spark-submit``.

    python -m tessera.cli enrich LOG RANGES TEXT_OUT [--table TABLE_OUT] [--log-format text]
    python -m tessera.cli region-report LOG RANGES TILES OUT [--regions A,B] [--rejected-tiles P] [--enriched P]
    python -m tessera.cli word-count LINES OUT
    python -m tessera.cli word-count-sorted LINES OUT
    python -m tessera.cli daily-means LINES OUT
    python -m tessera.cli daily-means-saved LINES TEXT_OUT
    python -m tessera.cli similar-items RATINGS REQUESTS PAIRS_OUT ANSWERS_OUT [--rejected P]
    python -m tessera.cli enrich-new-files LANDING_GLOB RANGES OUT

Inputs are Parquet tables (the log with ``seq, received_at, source_file,
line``; text inputs with ``value``); outputs are new folders. Counts are
printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from tessera.plans import enrichment, imports, regional, similar, text, weather
from tessera.plans.incremental import enrich_new_files, run_counts
from tessera.session import build_session
from tessera.sources.tiles import ALL_REGIONS


def _regions(value: str) -> list[str] | str:
    return ALL_REGIONS if value == ALL_REGIONS else value.split(",")


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and print its counts as JSON."""
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("enrich")
    for a in ("log", "ranges", "text_out"):
        p.add_argument(a)
    p.add_argument("--table")
    p.add_argument("--log-format", default="parquet", choices=("parquet", "text"))

    p = sub.add_parser("region-report")
    for a in ("log", "ranges", "tiles", "out"):
        p.add_argument(a)
    p.add_argument("--regions", default=ALL_REGIONS)
    p.add_argument("--rejected-tiles")
    p.add_argument("--enriched")
    p.add_argument("--log-format", default="parquet", choices=("parquet", "text"))

    for name in ("word-count", "word-count-sorted", "daily-means", "daily-means-saved"):
        p = sub.add_parser(name)
        p.add_argument("lines")
        p.add_argument("out")
        p.add_argument("--lines-format", default="parquet", choices=("parquet", "text"))

    p = sub.add_parser("similar-items")
    for a in ("ratings", "requests", "pairs_out", "answers_out"):
        p.add_argument(a)
    p.add_argument("--rejected")
    p.add_argument("--lines-format", default="parquet", choices=("parquet", "text"))

    p = sub.add_parser("import-ranges")
    for a in ("networks", "names", "out", "rejected"):
        p.add_argument(a)

    p = sub.add_parser("import-templates")
    p.add_argument("out")
    p.add_argument("rejected")
    p.add_argument("files", nargs="+")

    p = sub.add_parser("enrich-new-files")
    for a in ("landing", "ranges", "out"):
        p.add_argument(a)

    args = parser.parse_args(argv)
    spark = build_session(f"tessera-{args.job}")
    report: dict = {"job": args.job}
    if args.job == "enrich":
        run = enrichment.run_enrichment(spark, args.log, args.ranges, args.text_out, args.table,
                                        log_format=args.log_format)
        report.update(located=run.located, unlocated=run.unlocated)
    elif args.job == "region-report":
        df, counts = regional.run_region_report(spark, args.log, args.ranges, args.tiles, _regions(args.regions),
                                                args.rejected_tiles, args.enriched, args.log_format)
        df.write.mode("errorifexists").parquet(args.out)
        report.update(counts.get)
    elif args.job == "word-count":
        text.run_word_count(spark, args.lines, args.out, args.lines_format)
    elif args.job == "word-count-sorted":
        text.word_count_sorted(spark, args.lines, args.lines_format).write.mode("errorifexists").parquet(args.out)
    elif args.job == "daily-means":
        weather.daily_mean_temperature(spark, args.lines, args.lines_format).write.mode("errorifexists").parquet(args.out)
    elif args.job == "daily-means-saved":
        run = weather.run_daily_means_saved(spark, args.lines, args.out, args.lines_format)
        report.update(days=run.days)
        run.means.unpersist()
    elif args.job == "similar-items":
        run = similar.run_similar_items(spark, args.ratings, args.requests, args.pairs_out, args.rejected,
                                        args.lines_format)
        run.answers.write.mode("errorifexists").parquet(args.answers_out)
        report.update(valid_lines=run.valid_lines, invalid_lines=run.invalid_lines)
    elif args.job == "import-ranges":
        report.update(ranges=imports.import_ip_database(spark, args.networks, args.names, args.out, args.rejected).count())
    elif args.job == "import-templates":
        imports.import_region_templates(spark, args.files, args.rejected).write.mode("errorifexists").parquet(args.out)
    elif args.job == "enrich-new-files":
        run_id = enrich_new_files(spark, args.landing, args.ranges, args.out)
        row = run_counts(spark, args.out).where(f"run_id = '{run_id}'").first()
        report.update(run_id=run_id, located=row["located"] if row else 0, unlocated=row["unlocated"] if row else 0)
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())
