"""Normal form of advertiser names, for finding spellings of the same name.

The normal form is the Unicode NFKC form, trimmed of surrounding white space, then case-folded.
Spark has no Unicode normalisation built in, so this one step is a vectorised pandas function.
It is applied to distinct spellings only, after aggregation, never to every offer.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf


def normal_name(name: str | None) -> str | None:
    """NFKC, then strip surrounding white space, then case-fold."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().casefold()


@pandas_udf(T.StringType())
def normal_name_udf(names: pd.Series) -> pd.Series:
    """Column form of :func:`normal_name`, one Arrow batch at a time."""
    return names.map(normal_name, na_action="ignore")


def normalized(column: str):
    """The normal form of a string column."""
    return normal_name_udf(F.col(column))
