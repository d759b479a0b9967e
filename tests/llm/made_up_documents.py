"""Documents for the corpus tests."""

import pytest

# Made-up documents: copies, near copies, short and empty texts, nulls and a repeated row.
LONG = " ".join(f"word{i * 7 % 97} and{i * 5 % 89}" for i in range(120))
TEXTS = [
    (1, LONG), (2, LONG.replace(" ", "\n")), (3, LONG + " tail"), (4, ""), (5, None), (6, "é"),
    (7, "Le café est très bon aujourd'hui. " * 3), (8, "Released under the MIT License."), (9, "a" * 900),
    (9, "a" * 900), (None, "no id here"), (11, "x " + LONG[200:900] + " Ünïcödé \U0001F600  "), (12, "!!! ... 12"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The documents, with columns whose names the operators use inside."""
    rows = [(i, t, "en", "s", len(t or ""), "x", 1) for i, t in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, hash string, key int"
    )
