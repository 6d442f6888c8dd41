"""Un-nesting of packed comma-separated lists into rows.

``explode(split(...))`` is a Generate node: it runs inside the scan's stage,
with no shuffle. Only the key and the list are selected before the explode,
so a very long list (one business's whole check-in history) costs one array
of short strings and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.conform import ltrim_spaces, split_items

NO_FRIENDS = "None"  # the text a user feed sends for an empty friend list


def split_explode(df: DataFrame, key: str, packed: str, out: str, sep: str = ",") -> DataFrame:
    """One row per item of a packed list, left-trimmed; NULL lists give no rows."""
    return (df.select(key, F.explode(split_items(packed, sep)).alias(out))
              .select(key, ltrim_spaces(out).alias(out)))


def unnest_checkins(checkins: DataFrame) -> DataFrame:
    """business_id, date(list) -> one (business_id, date text) row per check-in."""
    return split_explode(checkins, "business_id", "date", "date")


def drop_sentinel(df: DataFrame, column: str, sentinel: str = NO_FRIENDS) -> DataFrame:
    """Drop rows whose whole list is exactly the sentinel text; NULL lists drop too."""
    return df.where(F.col(column) != F.lit(sentinel))


def unnest_friends(reviewers: DataFrame) -> DataFrame:
    """user_id, friends(list) -> one directed (user_id, friend_id) edge per row."""
    return split_explode(drop_sentinel(reviewers, "friends"), "user_id", "friends", "friend_id")
