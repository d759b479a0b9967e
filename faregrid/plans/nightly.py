"""Command-line entry for the nightly load and reports, for spark-submit.

    spark-submit faregrid/plans/nightly.py --lines /landing/search_lines.parquet \
        --out /warehouse/nightly [--table analytics.search_results]
    spark-submit faregrid/plans/nightly.py --text /landing/2025-06-01.txt /landing/2025-06-02.txt \
        --out /warehouse/nightly [--table analytics.search_results]

Loads every landed line, from a table of framed lines or from delimited text files, into ``<out>/search_results`` (a full refresh, partitioned by day),
writes the four price reports as folders under ``<out>``, optionally names the loaded table in
the catalog, and prints one line per item with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from faregrid.plans.catalog import create_search_table, drop_search_table
from faregrid.plans.ingest import reports_of_decoded
from faregrid.sources.nested_text import decode_lines, read_nested_text
from faregrid.sources.searches import read_lines


def load_and_report(spark: SparkSession, decoded: DataFrame, out_dir: str, table: str | None = None) -> DataFrame:
    """Store decoded rows by day under ``out_dir``, write the reports, and name the table.

    Returns one row per item with its size. A rerun replaces the table and the reports.
    """
    sizes = reports_of_decoded(spark, decoded, out_dir)
    if table:
        drop_search_table(spark, table)
        create_search_table(spark, table, f"{out_dir}/search_results")
    return sizes


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="Parquet folder or file of landed lines")
    source.add_argument("--text", nargs="+", help="delimited text files or folders; they stay in place")
    parser.add_argument("--out", required=True, help="output folder for the table and reports")
    parser.add_argument("--table", help="catalog name to give the loaded table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("faregrid-nightly").getOrCreate()
    if args.text:
        decoded = read_nested_text(spark, *args.text)
    else:
        decoded = decode_lines(read_lines(spark, args.lines), keep=[])
    sizes = load_and_report(spark, decoded, args.out.rstrip("/"), args.table)
    for row in sizes.collect():
        print(f"{row.report}\t{row.rows}")


if __name__ == "__main__":
    main()
