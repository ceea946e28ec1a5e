"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, once for every epoch. A document finishes at a virtual
time: the words of its queue up to and including it, divided by the source's target. The mix is all
documents in order of that time, cut at the budget, so every prefix of it has the target proportions too.

Only ids and sizes move. Both running totals are taken over ranges of the sort key, so a source with a
third of all documents is shared among many tasks, and the sources are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from sidelined.functions.arrays import constant_array
from sidelined.llm.corpus import documents, materialize_step, words
from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import with_running_totals


class MixResult(NamedTuple):
    """The two views of a mix.

    ``draws`` has a row for each time that a document is taken: its ``position`` from 1, ``doc_id``,
    ``size``, ``epoch`` from 0 and virtual ``finish`` time. ``documents`` has a row for every ``doc_id``:
    its ``size``, the ``source_size`` and ``target`` of its source, the words ``taken`` and its ``copies``.
    """

    draws: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Draw whole documents, up to ``budget_share`` times the words of all of them.

    ``weights`` is a table of ``source`` and ``weight``, or a cycle of weights for the sources in order of
    their code points, null last. The sources share the budget by weight, but no target exceeds
    ``max_epochs`` times its source's words; what is over goes to the others, again by weight.

    Null is a source like any other. A source without a positive weight has target 0; one listed twice has
    its greater weight. Null and empty texts have size 0 and are never drawn. Ties go to the smaller id,
    and equal arguments give an equal mix. Ids and other columns are read as ``corpus.documents`` says.
    """
    size = F.size(words(col("text"))).cast("bigint").alias("size")
    sizes = materialize_step(
        documents(docs, "source").select("doc_id", col("source").cast("string"), size)
    )
    sources = materialize_step(
        _with_weights(
            materialize_step(
                sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            ),
            weights,
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targeted = materialize_step(
        lookup_join(
            sizes,
            _with_targets(sources, budget, max_epochs),
            ["source"],
            null_safe=True,
        )
    )

    timed = materialize_step(_with_finish_times(targeted, max_epochs, seed))
    served = with_running_totals(
        timed, ["finish", "doc_id"], {"position": lit(1), "served": col("size")}
    )
    draws = served.where(col("served") <= budget).select(
        "position", "doc_id", "size", "epoch", "finish"
    )

    drawn = draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), count("*").alias("copies")
    )
    accounts = targeted.select("doc_id", "size", "source_size", "target").join(
        drawn, "doc_id", "left"
    )
    return MixResult(draws, accounts.fillna({"taken": 0, "copies": 0}))


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    """The sources with their ``number`` from 1, the words of the sources ``before`` them, and their ``weight``."""
    order = [col("source").isNull(), coalesce("source", lit(""))]
    numbered = with_running_totals(
        sources, order, {"number": lit(1), "before": col("source_size")}
    )
    numbered = numbered.withColumn("before", col("before") - col("source_size"))
    if isinstance(weights, DataFrame):
        listed = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = lookup_join(numbered, listed, ["source"], null_safe=True)
    else:
        turn = ((col("number") - 1) % len(weights)).cast("int")
        weighted = numbered.withColumn(
            "weight", get(constant_array(weights, "double"), turn)
        )
    return weighted.withColumn("weight", greatest("weight", lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Raise the words per unit of weight until the sources below their cap absorb what the capped ones leave."""
    weight = col("weight")
    cap = (max_epochs * col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        totals = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        )
        capped_words, open_weight = totals.first()
        raised = (budget - (capped_words or 0)) / open_weight if open_weight else level
        if raised <= level:
            return sources.withColumn("target", least(level * weight, cap))
        level = raised


def _with_finish_times(targeted: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    queues = targeted.where("size > 0").withColumn("epoch", epochs)
    order = ["number", "epoch", xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"]
    queued = with_running_totals(queues, order, {"queued": col("size")}).where(
        "target > 0"
    )
    finish = (col("queued") - max_epochs * col("before")) / col("target")
    return queued.select("doc_id", "size", "epoch", finish.alias("finish"))
