"""Mix the sources of a corpus to target weights, whole documents at a time.

Every document has a random draw, a hash. From each source the mix takes the documents whose
draw lies below a threshold, at which their words add up to the source's budget. Thresholds come
from histograms: words are summed by source and the leading bits of the draw, running sums show
the bucket in which the budget ends, and only that bucket's documents are looked at again, by the
next bits. So nothing is sorted, and a larger budget only adds documents to those of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cachewise.llm.places import numbered
from cachewise.operators.materialize import materialize
from cachewise.sources.tables import read_table

#: A draw has 45 bits, looked at 15 at a time: a source has at most 32,768 buckets in a histogram.
BITS, ROUNDS = 15, 3


def n_words() -> Column:
    """Number of words of ``text``, parted by white space in ASCII."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """The rows joined to one row per source. That side is small or stored, so that a source with
    many rows can be split; a null source is a source like any other."""
    named = per_source.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def fill_level(sources: DataFrame, amount: float) -> float:
    """The level at which ``weight * level``, held at ``most`` in each row, adds up to ``amount``.
    Infinite when all of ``most`` together is no more than that."""
    free = sources.agg(F.sum("weight")).first()[0] or 0
    level, before = (amount / free if free else float("inf")), None
    while free and free != before:
        before = free
        full = F.col("most") <= F.col("weight") * F.lit(level)
        held, free = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        level = (amount - held) / free if free else float("inf")
    return level


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Stored ``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in the order of their names, null last, take the ``weights`` in turn. They divide
    ``share`` times all words by weight; none gets more than ``repeats`` times its own words, and what
    is over is divided again among the others."""
    ordered = numbered(sizes, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = ordered.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(repeats)).alias("most"))
    level = fill_level(sources, share * (sizes.agg(F.sum("source_size")).first()[0] or 0))
    return materialize(sources.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target")))


def draw_limits(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, limit)``: the words of the documents ``(source, size, draw)`` with a draw below the
    limit come as near to the source's ``budget`` as whole documents allow."""
    found = budgets.select("source", "budget", F.lit(0).cast("long").alias("limit"))
    running = Window.partitionBy("source").orderBy("slot")
    for done in range(1, ROUNDS + 1):
        shift = BITS * (ROUNDS - done)
        slot = F.shiftright("draw", shift).bitwiseAND((1 << BITS) - 1)
        cells = documents.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("words"))
        cells = cells.withColumn("before", F.sum("words").over(running) - F.col("words"))
        ends = (
            _with_source(cells, found.select("source", "budget", "limit")).filter(F.col("before") + F.col("words") > F.col("budget"))
            .groupBy("source").agg(F.min(F.struct("slot", "before", "words", "budget", "limit")).alias("end"))
        )
        found = materialize(ends.select(
            "source", (F.col("end.budget") - F.col("end.before")).alias("budget"), "end.words",
            (F.col("end.limit") + F.shiftleft("end.slot", shift)).alias("limit"),
        ))
        if done < ROUNDS:
            inside = F.shiftright("draw", shift) == F.shiftright("limit", shift)
            documents = materialize(_with_source(documents, found).filter(inside).select("source", "size", "draw"))
    nearer_with_it = (F.col("budget") * 2 > F.col("words")).cast("long")
    return found.select("source", (F.col("limit") + nearer_with_it).alias("limit"))


def mix_sources(
    documents: DataFrame, *, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` for every row of ``documents``:
    ``copies`` is how often the mix takes the document, 0 to ``repeats`` times.

    ``size`` counts words and ``target`` is what the source should give (:func:`source_targets`). A
    source whose target is above its size is taken whole as often as fits, and once more below the
    threshold. Null and empty texts have no words. Rows equal in ``doc_id``, ``source`` and ``text``
    are taken or left together. Other columns are ignored; no rows give no rows. The same documents
    give the same mix, however they are stored."""
    mask = (1 << BITS * ROUNDS) - 1
    sized = materialize(documents.select(
        "doc_id", "source", n_words().alias("size"), F.xxhash64("doc_id", "source", "text").bitwiseAND(mask).alias("draw")
    ))
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, share, repeats).withColumn("whole", whole)
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    limits = draw_limits(sized.select("source", "size", "draw"), budgets).withColumnRenamed("source", "_of")
    plan = materialize(targets.join(limits, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of"))
    once_more = F.coalesce(F.col("draw") < F.col("limit"), F.lit(False)).cast("long")
    return _with_source(sized, plan).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes of it."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
