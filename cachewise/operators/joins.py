"""Joining many rows to one row per key when a few keys hold most of the rows.

A posting stream can carry one company/title pair in a third of its rows, and a plain shuffle
join would send them all to one task. Adaptive execution splits such a partition at run time,
but only where both sides of the join come straight from their shuffle. :func:`join_per_key`
therefore stores the side with one row per key first. Its size is then known too, so Spark
broadcasts it only when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cachewise.operators.materialize import materialize


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str | Sequence[str], how: str = "left") -> DataFrame:
    """``rows.join(per_key, key, how)``, where ``per_key`` has at most one row per key."""
    return rows.join(materialize(per_key), key if isinstance(key, str) else list(key), how)
