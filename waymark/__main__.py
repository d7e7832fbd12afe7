"""Run a job from the command line.

    python -m waymark harvest  --tables DIR --out DIR [--resume]
    python -m waymark clean    --tables DIR --out DIR
    python -m waymark clean    --files GLOB...
    python -m waymark geocode  --tables DIR --out DIR [--carry]
    python -m waymark places-csv    --tables DIR --out DIR [--files GLOB...]
    python -m waymark merge-details --tables DIR --out DIR
    python -m waymark crawl-to-places --tables DIR --out DIR
    python -m waymark files-to-places --tables DIR --out DIR

``--tables`` holds one ``<table>.parquet`` per table; outputs go under ``--out``. ``--files`` names
details text files: ``clean`` rewrites them where they lie, ``places-csv`` reads them instead of the table.
Jobs that keep state or cut lineage use the session's ``spark.checkpoint.dir``.
"""

import argparse
import os

from waymark.plans import jobs
from waymark.session import build_session
from waymark.sources.tables import read_table, regions_from_table
from waymark.sources.text_files import line_scan


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="waymark", description="Harvest, clean and geocode an attraction catalogue.")
    parser.add_argument("job", choices=["harvest", "clean", "geocode", "places-csv", "merge-details", "crawl-to-places", "files-to-places"])
    parser.add_argument("--tables", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="folder for the job's outputs")
    parser.add_argument("--files", nargs="+", help="clean, places-csv: details text files")
    parser.add_argument("--resume", action="store_true", help="harvest: reuse saved listing entries")
    parser.add_argument("--carry", action="store_true", help="geocode: carry county and state within a file")
    parser.add_argument("--master", default=None, help="Spark master, if not set by the launcher")
    args = parser.parse_args(argv)

    in_place = args.job == "clean" and args.files
    if not in_place and not (args.tables and args.out):
        parser.error("--tables and --out are needed")
    spark = build_session(args.master, f"waymark-{args.job}")
    if in_place:
        jobs.clean_files_job(spark, args.files)
        return 0
    out = args.out.rstrip("/")
    if os.path.normpath(out) == os.path.normpath(args.tables):
        parser.error("--out must differ from --tables")
    if args.job == "harvest":
        saved = read_table(spark, args.tables, "saved_entries") if args.resume else None
        jobs.harvest_job(
            spark,
            read_table(spark, args.tables, "crawl_pages"),
            regions_from_table(spark, args.tables),
            f"{out}/entries",
            f"{out}/details",
            saved_entries=saved,
        )
    elif args.job == "clean":
        jobs.clean_job(spark, read_table(spark, args.tables, "detail_lines"), f"{out}/details", [args.tables])
    elif args.job == "geocode":
        jobs.geocode_job(
            spark,
            read_table(spark, args.tables, "detail_lines"),
            read_table(spark, args.tables, "geo_responses"),
            f"{out}/places",
            f"{out}/rejects",
            [args.tables],
            admin_fill="carry" if args.carry else "none",
        )
    elif args.job == "places-csv":
        lines = line_scan(spark, args.files) if args.files else read_table(spark, args.tables, "detail_lines")
        replies = read_table(spark, args.tables, "geo_responses")
        jobs.places_csv_job(spark, lines, replies, f"{out}/places", [args.tables, *(args.files or [])])
    elif args.job == "merge-details":
        jobs.merge_details_job(spark, read_table(spark, args.tables, "detail_lines"), f"{out}/details")
    elif args.job == "crawl-to-places":
        jobs.crawl_to_places_job(spark, args.tables, out)
    else:
        jobs.files_to_places_job(spark, args.tables, out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
