"""One spelling per advertiser throughout the nested search results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.operators.quality import advertiser_name_variants
from faregrid.schema import HOTELRESULTS
from faregrid.session import written

#: Renamed spellings that the tasks look up at once. More of them are applied in turn.
RENAMES_AT_ONCE = 100_000

_DEALS = "array<struct<eurocents:int,breakfast:boolean>>"

# The names that a row's result lists, each once.
_LISTED_NAMES = (
    f"array_distinct(flatten(array_compact(transform(map_values({HOTELRESULTS}), h -> map_keys(h.advertisers)))))"
)

# One hotel's advertisers ``h.advertisers`` under new names (the row's map ``_renamed``). Lists that
# come under one name are joined in the order of the old names; NULL lists add nothing.
_RENAMED_ENTRIES = (
    "transform(array_sort(map_entries(h.advertisers)), e -> named_struct("
    "'name', coalesce(try_element_at(_renamed, e.key), e.key), 'deals', e.value))"
)
_MERGED = (
    f"aggregate(array({_RENAMED_ENTRIES}), CAST(NULL AS map<string,{_DEALS}>), (_, entries) -> "
    "map_from_entries(transform(array_distinct(transform(entries, e -> e.name)), n -> struct(n, "
    f"aggregate(filter(entries, e -> e.name = n), CAST(NULL AS {_DEALS}), (deals, e) -> "
    "CASE WHEN deals IS NULL THEN e.deals WHEN e.deals IS NULL THEN deals ELSE concat(deals, e.deals) END)))))"
)
_UNIFIED = (
    f"transform_values({HOTELRESULTS}, (k, h) -> CASE WHEN h IS NOT NULL THEN named_struct('advertisers', "
    f"CASE WHEN h.advertisers IS NOT NULL THEN {_MERGED} END) END)"
)


def chosen_spellings(searches: DataFrame) -> DataFrame:
    """``spelling`` and ``chosen`` for every spelling that gives way to another of the same name.

    Chosen is the one with the most offers, on ties the first in code point order.
    """
    variants = advertiser_name_variants(searches)
    best_first = Window.partitionBy("normal_name").orderBy(F.desc("offers"), "spelling")
    return variants.withColumn("chosen", F.first("spelling").over(best_first)).where(
        F.col("spelling") != F.col("chosen")
    )


def unify_advertiser_names(searches: DataFrame) -> DataFrame:
    """``searches`` with each advertiser under its chosen spelling; deals are never taken apart.

    Each row's names are looked up in the list of renamed spellings, and rows without any of them stay
    as they are. However long the list, a task holds at most about ``RENAMES_AT_ONCE`` of them.
    """
    chosen = written(chosen_spellings(searches), "chosen-spellings")
    turns = -(-chosen.count() // RENAMES_AT_ONCE)
    for turn in range(turns):
        some = chosen.where(F.pmod(F.xxhash64("normal_name"), F.lit(turns)) == turn)
        searches = _renamed(searches, {r.spelling: r.chosen for r in some.toLocalIterator()})
        if turn < turns - 1:
            searches = written(searches, "renamed-searches")
    return searches


def _renamed(searches: DataFrame, spellings: dict[str, str]) -> DataFrame:
    shared = searches.sparkSession.sparkContext.broadcast(spellings)

    @F.pandas_udf("map<string,string>")
    def look_up(listed: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(
            [{n: known[n] for n in names if n in known} if names is not None else {} for names in listed],
            dtype=object,
        )

    with_names = searches.withColumn("_renamed", look_up(F.expr(_LISTED_NAMES)))
    unified = F.when(F.size("_renamed") > 0, F.expr(_UNIFIED)).otherwise(F.col(HOTELRESULTS))
    return with_names.withColumn(HOTELRESULTS, unified).drop("_renamed")
