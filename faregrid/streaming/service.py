"""Command-line entry that keeps the stored search table loaded from a landing folder.

    spark-submit faregrid/streaming/service.py --landing /landing/searches \
        --table /warehouse/search_results --quarantine /warehouse/rejected_lines \
        --checkpoints /shared/checkpoints/searches [--every "1 minute"] [--once]

Runs the continuous load and the quarantine of rejected lines as two streaming queries with
their own checkpoints; stopping and restarting the command resumes where it left off.
``--once`` processes what has landed and exits.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from faregrid.streaming.jobs import line_stream, start_ingest, start_quarantine


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--landing", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--quarantine", required=True)
    parser.add_argument("--checkpoints", required=True)
    parser.add_argument("--every", default="1 minute")
    parser.add_argument("--files-per-batch", type=int, default=16)
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("faregrid-stream-load").getOrCreate()
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    checkpoints = args.checkpoints.rstrip("/")
    queries = [
        start_ingest(line_stream(spark, args.landing, args.files_per_batch), args.table,
                     f"{checkpoints}/table", trigger),
        start_quarantine(line_stream(spark, args.landing, args.files_per_batch), args.quarantine,
                         f"{checkpoints}/quarantine", trigger),
    ]
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
