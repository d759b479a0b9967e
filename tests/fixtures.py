"""Small hand-built search rows for edge cases, with the expected answers worked out by hand.

The users, times, hotels, advertisers and prices are made up for the tests.

``hotelresults`` is written ``{hotelid: {advertiser: [(eurocents, breakfast)]}}``; ``None`` is NULL.
"""

from faregrid.schema import RAW_SEARCH_SCHEMA

EDGE_ROWS = [
    ("u1", 1704067199, {20: {"A": [(5000, True), (4000, False)], "B": [(4500, True)]}, 10: {"A": [(6000, True)]}}),
    ("u2", 1704067200, {20: {"A": [(4000, False)]}}),
    ("u3", 1704067300, {10: {"B": [(7000, True)]}, 30: {"B": [(7000, True)]}}),
    ("u3", 1704067300, {10: {"B": [(6500, True)]}}),
    ("u4", 1704153600, {}),
    ("u5", 1704153601, None),
    ("u6", 1704153602, {40: {"A": [(None, True)], "B": []}, 50: {"A": [(3900, None), (4100, True)], "B": None}, 60: None}),
    ("", 1704153603, {40: {"A": [(4200, False)], "B": [(None, True)]}}),
    (None, 1704067200, {10: {"A": [(1, True)]}}),
    ("u7", None, {10: {"A": [(2, True)]}}),
]


def to_nested(hotels):
    """Turn the compact notation into the nested map of one-field structs."""
    if hotels is None:
        return None
    return {
        hotel: (None if advertisers is None else (advertisers,))
        for hotel, advertisers in hotels.items()
    }


def edge_staging(spark):
    rows = [(u, t, to_nested(h)) for u, t, h in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_SEARCH_SCHEMA)
