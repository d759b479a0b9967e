"""Moving a day-partitioned table of delimited text into a stored search table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.quality import canonical_result
from faregrid.schema import DAY, HOTELRESULTS, UNIX_TIME, USERID
from faregrid.sources import versioned_table
from faregrid.sources.nested_text import decode_lines, encode_searches, read_written_text


def day_digests(searches: DataFrame) -> DataFrame:
    """Per day, the number of rows and a digest of them that doesn't depend on their order."""
    # As JSON, since hashes of nested values don't tell a NULL from nothing.
    row = F.to_json(
        F.struct(USERID, UNIX_TIME, canonical_result(F.col(HOTELRESULTS)).alias(HOTELRESULTS)),
        {"ignoreNullFields": "false"},
    )
    return searches.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(row).cast("decimal(20,0)")).alias("digest")
    )


def line_digests(lines: DataFrame) -> DataFrame:
    """Per day, the number of text lines and a digest of them that doesn't depend on their order."""
    return lines.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("value").cast("decimal(20,0)")).alias("digest")
    )


def require_equal_days(stored: DataFrame, source: DataFrame) -> None:
    """Raise if any day's rows differ between two tables, however they are ordered.

    ``source`` may also be text (``value``). Written as text again, stored rows nearly always give the very
    lines that they came from. So only days where they don't, such as those with malformed lines, are decoded
    and compared row by row.
    """
    if "value" in source.columns:
        unclear = F.col(DAY).isin(different_days(line_digests(encode_searches(stored)), line_digests(source)))
        stored, source = stored.where(unclear), decode_lines(source.where(unclear))
    different = different_days(day_digests(stored), day_digests(source))
    if different:
        raise ValueError(f"stored rows differ from their text on {', '.join(different)}")


def different_days(one: DataFrame, other: DataFrame) -> list[str]:
    """The days whose number of rows or digest differs, or that only one side has."""
    agree = (F.count(F.lit(1)) == 2) & (F.count_distinct("rows", "digest") == 1)
    both = one.unionByName(other).groupBy(DAY).agg(agree.alias("agree"))
    return [r[DAY] for r in both.where("NOT agree").orderBy(DAY).collect()]


def migrate_text_table(spark: SparkSession, text_dir: str, table_dir: str, days_at_once: int = 32) -> None:
    """Move the text folders of all days into the table at ``table_dir`` (see ``versioned_table``).

    A row's day is that of its folder, whatever its time says. Some days are written at a time and
    compared with their text; only then do readers see them, and only then do they count as moved. After
    a stop, the days not yet moved follow. The text stays where it is.
    """
    moved = versioned_table.latest(spark, table_dir).days
    days = sorted(set(versioned_table.folder_days(spark, text_dir)) - moved.keys())
    for at in range(0, len(days), days_at_once):
        lines = read_written_text(spark, text_dir).where(F.col(DAY).isin(days[at:at + days_at_once]))
        versioned_table.replace_days(
            decode_lines(lines), table_dir, check=lambda stored, lines=lines: require_equal_days(stored, lines)
        )
