"""Writes: full refresh, day replacement, append, merge by key, and their reruns."""
from pathlib import Path

from pyspark.sql import functions as F

from compare import multiset
from faregrid.operators import flatten
from faregrid.operators.quality import canonical_result
from faregrid.session import fresh_dir
from faregrid.sources.nested_text import decode_lines
from faregrid.sources.searches import  table_path


def _rows(df):
    return multiset(
        df.select(
            "userid", "unix_time", "date_of_search", canonical_result(F.col("hotelresults"))
        ).collect()
    )


def _day_files(table):
    """Modification time of each file of the table, by day folder and name."""
    return {
        str(f.relative_to(table)): f.stat().st_mtime_ns for f in Path(table).glob("date_of_search=*/*.parquet")
    }


def test_nightly_command_writes_table_and_reports(spark, small_dir, capsys):
    import os

    from faregrid.plans import nightly

    out = fresh_dir(spark, "nightly-cli")
    nightly.main(["--lines", table_path(small_dir, "search_lines"), "--out", out,
                  "--table", "faregrid_cli.search_results"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"raw", "clean", "cheapest_price", "cheapest_price_with_ties",
                            "breakfast_prices_grouped", "breakfast_prices_rowlocal"}
    assert os.path.isdir(f"{out}/cheapest_price")
    assert spark.table("faregrid_cli.search_results").count() == int(printed["clean"])
