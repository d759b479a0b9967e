"""Helpers for higher-order array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body, result_type: str) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may use it several times.

    Expressions inside a lambda are not shared between their uses, so an array needed twice in a
    row-level expression is bound once through a one-element fold. ``result_type`` is the DDL type
    of ``body``'s result.
    """
    return F.aggregate(F.array(value), F.lit(None).cast(result_type), lambda _, v: body(v))
