"""Command-line entry for the zone refreshes.

    python -m paddock curate   <landing_dir> <curated_dir>
    python -m paddock present  <curated_dir> <presentation_dir>
    python -m paddock publish  <curated_dir> <presentation_dir> <dataset>
    python -m paddock refresh  <archives_glob> <lake_root> <dataset>

or the same arguments after ``spark-submit --py-files paddock.zip paddock/__main__.py``.

The session comes from the submitter's configuration (master, memory, checkpoint folder);
nothing here sets a master.  Each command prints one line per written table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from paddock.plans import curation, marts, refresh


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, args, text in (
            ("curate", ("landing_dir", "curated_dir"), "rebuild the eight curated tables"),
            ("present", ("curated_dir", "presentation_dir"), "rebuild race_results and both standings"),
            ("publish", ("curated_dir", "presentation_dir", "dataset"), "publish standings, refresh catalog"),
            ("refresh", ("archives", "lake_root", "dataset"), "archive to published standings")):
        cmd = sub.add_parser(name, help=text)
        for arg in args:
            cmd.add_argument(arg)
    return parser


def run(argv: list[str], spark: SparkSession) -> list[tuple]:
    """Run one command with an existing session; returns the rows it reports."""
    a = build_parser().parse_args(argv)
    if a.command == "curate":
        out = curation.refresh_curated(spark, a.landing_dir, a.curated_dir)
    elif a.command == "present":
        out = marts.refresh_presentation(spark, a.curated_dir, a.presentation_dir)
    elif a.command == "publish":
        out = refresh.refresh_warehouse(spark, a.curated_dir, a.presentation_dir, a.dataset)
    else:
        out = refresh.full_refresh(spark, a.archives, a.lake_root, a.dataset).groupBy("race_year").count()
    return [tuple(r) for r in out.collect()]


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("paddock").getOrCreate()
    for row in run(list(sys.argv[1:] if argv is None else argv), spark):
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
