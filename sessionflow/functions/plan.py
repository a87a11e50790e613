"""Help for the optimizer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the given costly columns out of the reach of later filters.

    A filter on a projected column moves below the projection and takes a copy of its
    expression along. It can't pass a generator, so the columns leave through one.
    """
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns))))


def one_by_one(array: Column) -> Column:
    """``array`` for ``explode`` or ``inline`` of rows with very long texts, so that each new row is passed on before the next is made.

    In compiled code all rows that an array gives are held in memory together. A generator of a higher-order function isn't compiled.
    """
    return F.transform(array, lambda x: x)
