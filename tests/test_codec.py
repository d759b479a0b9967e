"""Decoding delimited search lines, and writing tables back as text."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import multiset

from faregrid.operators.quality import canonical_result
from faregrid.plans import reports
from faregrid.schema import RAW_SEARCH_SCHEMA
from faregrid.sources import nested_text
from fixtures import to_nested

# Malformed and well-formed lines with the rows they decode to (notation of fixtures.py). The
# lines, users and advertiser names are made up for the test; the corruption is deliberate.
LINES = [
    ("", ("", None, None)),
    ("u", ("u", None, None)),
    ("\\N\x015", (None, 5, None)),
    ("u\x01zz", ("u", None, None)),
    ("u\x015\x01", ("u", 5, {})),
    ("u\x015\r\x01", ("u", None, {})),
    ("u\x015\x0112.7\x03x\x061\x08true", ("u", 5, {})),
    ("u\x015\x011\x03x\x061\x08true\x01more", ("u", 5, {1: {"x": [(1, True)]}})),
    ("u\x015\x011\x03x\x061\x081", ("u", 5, {1: {"x": [(1, None)]}})),
    ("u\x015\x011\x03x\x061\x08TRUE", ("u", 5, {1: {"x": [(1, True)]}})),
    ("u\x015\x011\x03x\x0612.7\x08true", ("u", 5, {1: {"x": [(12, True)]}})),
    ("u\x015\x011\x03x\x06 12\x08true", ("u", 5, {1: {"x": [(None, True)]}})),
    ("u\x015\x011\x03x\x0699999999999\x08true", ("u", 5, {1: {"x": [(None, True)]}})),
    ("u\x015\x011\x03x\x061\x08true\x021\x03x\x062\x08true", ("u", 5, {1: {"x": [(1, True)]}})),
    ("u\x015\x01k\x03x\x061\x08true", ("u", 5, {})),
    ("u\x015\x011", ("u", 5, {1: None})),
    ("u\x015\x011\x03", ("u", 5, {1: {}})),
    ("u\x015\x011\x03x\x06", ("u", 5, {1: {"x": []}})),
    (
        "u\x015\x011\x03y\x067\x08true\x05x\x0610\x08true\x07\\N\x08false\x022\x03x\x063\x08false",
        ("u", 5, {1: {"y": [(7, True)], "x": [(10, True), (None, False)]}, 2: {"x": [(3, False)]}}),
    ),
    ("u\x01 5\x01", ("u", None, {})),
    ("u\x015e3\x01", ("u", None, {})),
    ("u\x01-7.\x01", ("u", -7, {})),
    ("u\x0199999999999999999999\x01", ("u", None, {})),
    ("u\x015\x013\x03x\x061\x08yes\x07\x08True\x07\\N", ("u", 5, {3: {"x": [(1, None), (None, True), None]}})),
    ("u\x015\x013\x03\\N\x05x\x06\\N", ("u", 5, {3: {"x": None}})),
    ("u\x015\x013\x03\\N", ("u", 5, {3: None})),
    ("u\x015\x01\\N", ("u", 5, None)),
]


def _plain(hotelresults):
    """Decoded map back to the compact notation (structs unwrapped, deals as tuples)."""
    if hotelresults is None:
        return None
    out = {}
    for hotel, struct in hotelresults.items():
        if struct is None:
            out[hotel] = None
            continue
        advertisers = struct["advertisers"]
        out[hotel] = None if advertisers is None else {
            name: None if deals is None else [None if d is None else (d["eurocents"], d["breakfast"]) for d in deals]
            for name, deals in advertisers.items()
        }
    return out


def test_decodes_malformed_lines(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "i int, value string")
    rows = {r.i: r for r in nested_text.decode_lines(df).collect()}
    for i, (line, expected) in enumerate(LINES):
        r = rows[i]
        assert (r.userid, r.unix_time, _plain(r.hotelresults)) == expected, repr(line)


def test_decoded_entries_keep_line_order(spark):
    df = spark.createDataFrame([("u\x011\x0130\x03b\x06\x05a\x06\x0220\x03c\x06\x0225\x03d\x06",)], "value string")
    row = nested_text.decode_lines(df).select(
        F.map_keys("hotelresults").alias("hotels"),
        F.map_keys(F.col("hotelresults")[30]["advertisers"]).alias("names"),
    ).first()
    assert row.hotels == [30, 20, 25]
    assert row.names == ["b", "a"]


def _canonical(df, *cols):
    return multiset(df.select(*cols, canonical_result(F.col("hotelresults")).alias("c")).collect())


def test_write_then_read_gives_back_the_table(spark, small_dir):
    stored = reports.scan_partitioned(spark, small_dir)
    written = reports.write_nested_text(spark, small_dir)
    assert written.count() == stored.count()
    decoded = nested_text.decode_lines(written, keep=["date_of_search"])
    # A hotel struct whose advertiser map is NULL is written as the NULL token, like a NULL
    # hotel value, and reads back as a NULL hotel value; compare with that rewrite applied.
    expected = stored.withColumn(
        "hotelresults",
        F.transform_values("hotelresults", lambda k, v: F.when(v["advertisers"].isNotNull(), v)),
    )
    cols = ("userid", "unix_time", "date_of_search")
    assert _canonical(decoded, *cols) == _canonical(expected, *cols)


def test_written_text_is_uncompressed_and_by_day(spark, small_dir):
    import glob
    import os

    from faregrid.session import fresh_dir

    out = fresh_dir(spark, "text-test")
    nested_text.write_nested_text(reports.scan_partitioned(spark, small_dir), out)
    day_dirs = [d for d in os.listdir(out) if d.startswith("date_of_search=")]
    assert len(day_dirs) > 1
    files = glob.glob(f"{out}/date_of_search=*/part-*")
    assert files and all(f.endswith(".txt") for f in files)


SAFE_TEXT = st.text(alphabet=string.ascii_letters + string.digits + " .&-", max_size=8).filter(
    lambda s: s != "\\N"
)
DEAL = st.one_of(st.none(), st.tuples(
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), st.one_of(st.none(), st.booleans())
))
# A one-element list holding only NULL writes as the NULL token, so lists here hold either no
# NULL element or at least two elements.
DEALS = st.one_of(
    st.none(),
    st.lists(DEAL, max_size=4).filter(lambda ds: not (len(ds) == 1 and ds[0] is None)),
)
ADVERTISERS = st.dictionaries(SAFE_TEXT, DEALS, max_size=4)
HOTELS = st.one_of(
    st.none(),
    st.dictionaries(st.integers(-(2**31), 2**31 - 1), st.one_of(st.none(), ADVERTISERS), max_size=5),
)
ROW = st.tuples(st.one_of(st.none(), SAFE_TEXT), st.one_of(st.none(), st.integers(-(2**62), 2**62)), HOTELS)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=60))
def test_round_trip_property(spark, rows):
    df = spark.createDataFrame([(u, t, to_nested(h)) for u, t, h in rows], RAW_SEARCH_SCHEMA)
    lines = df.select(
        nested_text.encode_line(F.col("userid"), F.col("unix_time"), F.col("hotelresults")).alias("value")
    )
    back = nested_text.decode_lines(lines)
    assert _canonical(back, "userid", "unix_time") == _canonical(df, "userid", "unix_time")
