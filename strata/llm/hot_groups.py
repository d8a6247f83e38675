"""Joins of rows with the summary of their group, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with at least one in so many of all rows is hot; there can be no more hot groups.
HOT = 1000


def join_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which counts its rows in ``size``.

    Every row's ``key`` has its group. The few hot groups are sent to all tasks
    and their rows stay where they are; only rows of small groups move by key.
    ``rows`` is read three times and should be stored.
    """
    is_hot = F.col(size) * HOT >= rows.count()
    hot = F.broadcast(groups.filter(is_hot))
    small = rows.join(F.broadcast(groups.filter(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(small.join(groups.filter(~is_hot).hint("merge"), key))
