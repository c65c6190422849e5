"""Optional key arguments: every per-key operator computes all keys at once, and a caller
who wants one key passes it and gets a filter that Catalyst pushes down to the scans."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(column: str, param: str) -> Callable:
    """Give an operator an optional keyword ``param``: a value, or a list of values, keeps only
    the rows whose ``column`` matches; leaving it out computes every key."""
    def wrap(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(fn)
        def inner(*args, **kwargs) -> DataFrame:
            value = kwargs.pop(param, None)
            df = fn(*args, **kwargs)
            if value is None:
                return df
            if isinstance(value, Iterable) and not isinstance(value, (str, bytes)):
                return df.filter(F.col(column).isin(*list(value)))
            return df.filter(F.col(column) == F.lit(value))
        return inner
    return wrap
