"""A copy of the stored searches for partners that hides who searched."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.plans.ingest import write_searches
from faregrid.schema import DAY, HOTELRESULTS, HOTELRESULTS_DDL, UNIX_TIME, USERID

SHARED_SCHEMA = f"user_token string, {UNIX_TIME} bigint, {HOTELRESULTS} {HOTELRESULTS_DDL}, {DAY} string"
MIN_KEY_BYTES = 16
#: Stands for a missing user; no text has this byte, so no user gets the same token.
NO_USER = b"\xff"


def user_token(userid: Column, key: bytes) -> Column:
    """A keyed digest (HMAC-SHA256) of the user's exact name, in hex.

    It is made in Python, because a key inside a Spark expression would show in plans and event logs.
    """
    @F.pandas_udf("string")
    def token(users: pd.Series) -> pd.Series:
        return users.map(lambda user: hmac.digest(key, NO_USER if user is None else bytes(user), "sha256").hex())

    return token(userid.cast("binary"))


def share_searches(searches: DataFrame, out_dir: str, key: bytes) -> None:
    """Write all searches by day to ``out_dir``, with ``user_token`` in place of the user.

    A user's searches keep one token, in every copy made with the same key. Without the key, a token can't
    be traced to its user, not even by trying all known users. The key must be kept secret, and should
    differ between partners who must not combine their copies.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes, or it can be guessed")
    shared = searches.select(user_token(F.col(USERID), key).alias("user_token"), UNIX_TIME, HOTELRESULTS, DAY)
    write_searches(shared, out_dir)


def read_shared_searches(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SHARED_SCHEMA).parquet(out_dir)
