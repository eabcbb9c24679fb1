"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source is allocated a word budget and first contributes as many full epochs as fit in it. The remainder is filled
by weighted sampling without replacement: each document's sampling key is an exponential variate divided by its
quality, and documents are selected in key order until their cumulative size reaches the budget.

Only keys and sizes are sorted, with range partitioning to spread a large source over many tasks. This yields one
cutoff key per source, so the texts do not need to be shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm.frames import (
    doc_id,
    stored,
    unwrap_documents,
    valid_utf8_text,
    join_lookup,
)
from balcao.llm.tasks import to_struct_array, apply_arrow_udf
from balcao.llm.words import build_shingle_sets, hash_words
from balcao.operators.ordering import (
    group_sum,
    group_row_number,
    running_sum,
    with_window_aggregates,
)

MIN_QUALITY = 1e-6

Weights = Mapping[str | None, float] | Sequence[float]


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count, and ``quality``, the ratio of distinct word bigrams to all word bigrams.

    Prose has a quality near 1 and repetitive text near 0. A text without words has size 0 and quality 0.
    """
    metrics = apply_arrow_udf(
        _compute_size_and_quality, valid_utf8_text(), "size long, quality double"
    )
    return docs.withColumns({name: metrics[name] for name in ("size", "quality")})


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target``, full ``epochs`` and sampling ``cutoff``.

    ``docs`` must have ``doc_id``, ``source``, ``size`` and ``quality``. A total of ``budget`` times the corpus size is
    allocated by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed among the other sources. ``weights`` is either a mapping from source to weight (default 0) or a
    sequence assigned round-robin to the sources in code point order.

    Null is treated as its own source and sorts last. A null size counts as 0, and a null, NaN or tiny quality as
    ``MIN_QUALITY``. A source deviates from its target by at most half a document. Duplicate rows get the same sampling
    key; if the cutoff falls among them, ``tied_rows`` is the number of them to select.
    """
    keyed = stored(
        docs.select(
            doc_id(),
            _source(),
            _size_or_zero().alias("size"),
            _sampling_key(seed).alias("draw"),
        ),
        "mix-keys",
    )
    sources = _with_source_weights(
        keyed.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    epochs_expr = (
        "CAST(coalesce(floor(try_divide(target, source_size)), 0) AS INT) AS epochs"
    )
    targets = stored(
        _allocate_budget(sources, budget, max_epochs).selectExpr("*", epochs_expr),
        "mix-targets",
    )

    remainder = F.expr("target - epochs * source_size")
    candidates = unwrap_documents(
        _join_source_stats(keyed, targets), remainder=remainder
    ).where("remainder > 0")
    cumulative = with_window_aggregates(
        candidates, ["draw", "doc_id"], ["source"], so_far=running_sum("size")
    )
    sampled_count = F.expr("count_if(so_far - size / 2 < remainder) AS taken")
    key_counts = cumulative.groupBy(F.col("source").alias("cut_source"), "draw").agg(
        sampled_count, F.count("*").alias("rows")
    )
    cutoff_aggs = F.expr("max(draw) AS cutoff"), F.expr(
        "max_by(nullif(taken, rows), draw) AS tied_rows"
    )
    cutoffs = key_counts.where("taken > 0").groupBy("cut_source").agg(*cutoff_aggs)
    joined = targets.join(cutoffs, F.expr("source <=> cut_source"), "left")
    return stored(
        joined.drop("cut_source").withColumn("seed", F.lit(seed).cast("bigint")),
        "mix-plan",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (occurrences in the mix) to the ``docs`` used for ``plan``."""
    joined = _join_source_stats(docs, plan).withColumn(
        "draw", _sampling_key(F.col("seed"), prefix="doc.")
    )
    flagged = joined.withColumn("sampled", F.expr("draw <= cutoff"))
    if not plan.where("tied_rows IS NOT NULL").isEmpty():
        is_tied = F.expr("tied_rows IS NOT NULL AND draw = cutoff")
        tiebreaker = F.struct(
            F.xxhash64(F.to_json("doc")), F.monotonically_increasing_id()
        )
        tied = with_window_aggregates(
            joined.where(is_tied).withColumn("order", tiebreaker),
            ["order"],
            ["key"],
            place=group_row_number(),
        )
        flagged = flagged.where(~is_tied).union(
            tied.select(*joined.columns, F.expr("place <= tied_rows"))
        )
    copies = F.expr("epochs + if(sampled, 1, 0)")
    return unwrap_documents(
        flagged, source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Score documents using ``with_size_and_quality`` and return each, unchanged, as often as ``plan_mix`` selects it."""
    scored = with_size_and_quality(
        docs.select(F.struct("*").alias("original"), "doc_id", "source", "text")
    )
    scored = scored.drop("text")
    with_copies = apply_mix(scored, plan_mix(scored, weights, budget, max_epochs, seed))
    # An outer explode stops Spark from inferring a filter on copies, which would run the scoring UDF a second time.
    exploded = with_copies.selectExpr(
        "original", "explode_outer(array_repeat(true, copies)) AS taken"
    )
    return exploded.where("taken").select("original.*")


def _compute_size_and_quality(texts: pa.Array) -> pa.StructArray:
    word_hashes, offsets = hash_words(texts)
    sizes = np.diff(offsets)
    quality = np.diff(build_shingle_sets(word_hashes, offsets, 2)[1]) / np.maximum(
        sizes - 1, 1
    )
    return to_struct_array(size=sizes, quality=quality)


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _size_or_zero(prefix: str = "") -> Column:
    return F.expr(f"coalesce(CAST({prefix}size AS BIGINT), 0)")


def _sampling_key(seed: int | Column, prefix: str = "") -> Column:
    """Return an exponential variate divided by quality. It is derived from a row hash, so it is deterministic."""
    quality = F.expr(
        f"greatest(nanvl(CAST({prefix}quality AS DOUBLE), 0D), {MIN_QUALITY}D)"
    )
    row_hash = F.xxhash64(
        F.lit(seed).cast("bigint"),
        F.col(f"{prefix}doc_id").cast("bigint"),
        _size_or_zero(prefix),
    )
    return -F.ln((F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52) / quality


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none of them may be negative")
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = F.broadcast(
            sources.sparkSession.createDataFrame(
                weight_rows, "named string, weight double"
            )
        )
        return (
            sources.join(weight_lookup, F.expr("source <=> named"), "left")
            .drop("named")
            .fillna(0, ["weight"])
        )
    ranked = with_window_aggregates(
        sources, [F.asc_nulls_last("source")], place=group_row_number()
    )
    weight_array = F.lit([float(weight) for weight in values])
    return ranked.withColumn(
        "weight", weight_array[((F.col("place") - 1) % len(values)).cast("int")]
    ).drop("place")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, subject to each source's cap, using non-iterative water-filling.

    Sources reach their caps in order of size per unit of weight. Assuming that the first k are capped gives the rest a
    fill level in words per unit of weight. A wrong k can only lower that level, so the maximum is the correct one.
    """
    cumulative = with_window_aggregates(
        sources,
        [F.expr("try_divide(source_size, weight)").asc_nulls_last(), "source"],
        size_so_far=running_sum("source_size"),
        weight_so_far=running_sum("weight"),
        total_size=group_sum("source_size"),
        total_weight=group_sum("weight"),
    )
    remaining_budget = (
        f"{float(budget)}D * total_size - {max_epochs:d} * (size_so_far - source_size)"
    )
    level = F.expr(
        f"if(weight > 0, ({remaining_budget}) / (total_weight - weight_so_far + weight), NULL)"
    )
    levels = stored(
        cumulative.select("source", "source_size", "weight", level.alias("level")),
        "mix-levels",
    )
    max_level = levels.agg(F.max("level")).first()[0] or 0.0
    target = F.least(
        F.col("weight") * max_level, F.col("source_size") * float(max_epochs)
    )
    return levels.select("source", "source_size", target.alias("target"))


def _join_source_stats(docs: DataFrame, source_stats: DataFrame) -> DataFrame:
    lookup = source_stats.withColumn("key", F.struct("source")).drop(
        "source"
    )  # A struct join key is null-safe.
    return join_lookup(docs, F.struct(_source()), lookup)
