"""Column-name and key cleaning.

The rule: lower-case, turn every run of characters that are not letters or
digits (spaces, dashes, dots, underscores) into one underscore, and drop
underscores at either end. ``'Start Station ID'`` becomes
``start_station_id`` and ``NTACode`` becomes ``ntacode``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = re.compile(r"[\W_]+", re.UNICODE)


def clean_name(name: str) -> str:
    return _SEPARATORS.sub("_", name.lower()).strip("_")


def clean_key(key: Column) -> Column:
    """The same rule as :func:`clean_name`, as a Spark expression."""
    collapsed = F.regexp_replace(F.lower(key), r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column by the cleaning rule; values are untouched.

    Raises ``ValueError`` when two columns clean to the same name.
    """
    cleaned = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both clean to {new!r}")
        seen[new] = original
    return df.toDF(*cleaned)


def clean_map_keys(m: Column) -> Column:
    """Clean the keys of a string map; two keys cleaning alike is an error."""
    return F.map_from_entries(F.transform(
        F.map_entries(m),
        lambda e: F.struct(clean_key(e["key"]).alias("key"), e["value"].alias("value"))))
