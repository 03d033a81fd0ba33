"""Run one job over a folder of source tables and write its result.

    python -m recordweave --list
    python -m recordweave student_extract /data/records --out /deliveries/extract --format csv
    spark-submit --py-files recordweave.zip recordweave/__main__.py student_extract /data/records --out ...
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from recordweave.catalog import JOBS
from recordweave.config import DEFAULT_CONFIG
from recordweave.plans.extract import change_feed, student_extract
from recordweave.plans.members import listed_cohort
from recordweave.sources.delivery import delivered, study_delivery
from recordweave.sources.export import write_extract


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("location", nargs="?", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--out", help="new folder for the result; without it, rows are counted only")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                        help="output format; csv of student_extract uses the submission layout")
    own = parser.add_argument_group("settings of student_extract")
    own.add_argument("--institution", type=int, help="institution ID of every row")
    own.add_argument("--campus-domain", help="domain of campus e-mail addresses, with @")
    own.add_argument("--visa-cutoff", type=dt.datetime.fromisoformat, help="permanent residents' visas must expire after it")
    own.add_argument("--cohort", help="CSV file with a header and a column pidm: the members, instead of study_cohort")
    own.add_argument("--study-ids", help="CSV file with a header and columns pidm,study_id for the members of --cohort")
    parser.add_argument("--deliveries", help="for study_delivery and extract_change_feed: the folder that keeps all deliveries")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="the delivery to make or, for extract_change_feed, to compare with (default: the latest)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.location:
        parser.error("name a job from --list and a location")
    settings = {"institution_id": args.institution, "campus_domain": args.campus_domain, "visa_cutoff": args.visa_cutoff}
    settings = {k: v for k, v in settings.items() if v is not None}
    if (settings or args.cohort or args.study_ids) and args.job != "student_extract":
        parser.error("these settings belong to student_extract")
    if bool(args.cohort) != bool(args.study_ids):
        parser.error("--cohort and --study-ids go together")
    if (args.deliveries or args.date) and args.job not in ("study_delivery", "extract_change_feed") or args.date and not args.deliveries:
        parser.error("--deliveries, with or without --date, belongs to study_delivery and extract_change_feed")
    logging.basicConfig(level=logging.INFO)
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"recordweave-{args.job}").getOrCreate()
    if args.job == "student_extract":
        cohort = None
        if args.cohort:
            members, ids = (spark.read.option("header", True).csv(p).withColumn("pidm", F.col("pidm").cast("long"))
                            for p in (args.cohort, args.study_ids))
            cohort = listed_cohort(members, ids)
        df = student_extract(spark, args.location, replace(DEFAULT_CONFIG, **settings), cohort)
    elif args.job == "study_delivery":
        df = study_delivery(spark, args.location, args.deliveries, args.date)
    elif args.deliveries:
        df = change_feed(delivered(spark, args.deliveries, args.date), student_extract(spark, args.location))
    else:
        df = JOBS[args.job](spark, args.location)
    if not args.out:
        print(f"{args.job}: {df.count()} rows")
    elif args.format == "csv" and args.job == "student_extract":
        write_extract(df, args.out)
    else:
        df.write.format(args.format).option("header", "true").save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
