"""Fill one column of any table through a log of earlier answers, asking once per missing key.

The key is any set of columns, compared as exact values, and every answer that is not null counts
as known, 0 included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachewise.operators.joins import join_per_key
from cachewise.operators.materialize import materialize


@dataclass
class Filled:
    """``rows`` are the input rows with the value, ``answered_in`` and ``resolution``: ``cache``,
    ``service``, ``no_response`` or ``null_key``. ``answers`` are the new rows for the log."""

    rows: DataFrame
    requests: DataFrame
    answers: DataFrame


def fill_from_answers(
    rows: DataFrame,
    log: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    *,
    keys: Sequence[str],
    value: str,
    run: int,
    null_on_hit: Sequence[str] = (),
) -> Filled:
    """Look the ``keys`` of every row up in ``log`` ``(*keys, value, answered_in)`` and ask for
    those that it lacks.

    ``ask`` takes the distinct missing keys and returns ``(*keys, value)``; a null value or a missing
    row is no response. Rows with a null in a key column are not asked for. ``run`` numbers this run
    in the log. Columns named in ``null_on_hit`` are set to null in rows that the log answers."""
    keys = list(keys)
    whole = F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda known: known)
    entry = F.struct(value, "answered_in")
    known = materialize(log.groupBy(*keys).agg(F.max_by(entry, "answered_in").alias("e")).select(*keys, "e.*"))
    requests = materialize(rows.filter(whole).select(*keys).distinct().join(known, keys, "left_anti"))
    answers = materialize(
        ask(requests).select(*keys, value).filter(F.col(value).isNotNull()).withColumn("answered_in", F.lit(run))
    )
    joined = join_per_key(rows.drop(value, "answered_in"), known.unionByName(answers), keys)
    resolution = (
        F.when(~whole, "null_key").when(F.col("answered_in").isNull(), "no_response")
        .when(F.col("answered_in") == run, "service").otherwise("cache")
    )
    filled = joined.withColumn("resolution", resolution)
    for name in null_on_hit:
        filled = filled.withColumn(name, F.when(F.col("resolution") != "cache", F.col(name)))
    return Filled(filled, requests, answers)
