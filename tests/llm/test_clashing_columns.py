"""Filters of whole documents on tables whose columns have the names of helper columns."""

import os
import sys

import pytest
from pyspark.sql import functions as F

from faregrid.llm import exact_dedup, language_id, suffix_dedup

sys.path.insert(0, os.path.dirname(__file__))

from made_up_documents import docs

__all__ = ["docs"]
NAMES = ["_text_digest", "_kept_text", "_kept_id", "_language", "Repeats", "_key", "_own_key", "_spans"]


@pytest.mark.parametrize("keep", [
    exact_dedup.without_exact_duplicates, language_id.with_known_language, suffix_dedup.documents_without_repeats,
])
def test_columns_with_helper_names_stay_as_they_are(docs, keep):
    plain = docs.drop("n_chars")
    clashing = plain.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in NAMES))
    got, expected = keep(clashing), keep(plain)
    assert got.columns == clashing.columns
    rows = got.collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in rows) == sorted((str(r.doc_id), str(r.text)) for r in expected.collect())
    assert all(r[name] == (None if r.doc_id is None else f"{name}{r.doc_id}") for r in rows for name in NAMES)
