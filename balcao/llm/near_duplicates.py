"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated to one representative, and join its group at the end.
2. Each bucket member is compared with one centre, so ``n`` members produce ``n - 1`` candidate pairs. The centre is the
   member with the most collisions across all its buckets, which tends to be the text that the others were copied from.
3. Two members can be similar to each other but not to their centre. Buckets that still span several groups are
   therefore resolved by an exact search, in blocks of bounded size (see ``outsiders``).

Every candidate pair is verified on the full shingle sets, so an edge is missed only if its endpoints share no bucket
(see ``minhash.MISS_PROBABILITY``).

Per-bucket statistics use partial aggregation. They are materialized before being joined back, so that adaptive query
execution can split the join on a skewed bucket.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm.components import connected_components
from balcao.llm.frames import (
    filter_by_doc_ids,
    doc_id,
    stored,
    unwrap_documents,
    valid_utf8_text,
)
from balcao.llm.minhash import Banding, compute_shingle_sets, compute_sketches
from balcao.llm.outsiders import is_similar, find_cross_component_edges
from balcao.llm.tasks import apply_arrow_udf

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint struct<high: long, low: long>, buckets array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its group) and ``kept`` for each row.

    Groups are the connected components of the graph linking documents whose sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``similarity``. A shorter text is a single shingle. Texts without words and
    rows without a ``doc_id`` match nothing and are kept. Rows with the same ``doc_id`` share a component.
    """
    banding = Banding.for_similarity(similarity)
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
    sketch_col = apply_arrow_udf(
        lambda batch: compute_sketches(batch, shingle_words, banding),
        "text",
        _SKETCH_SCHEMA,
    )
    sketches = stored(
        texts.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )

    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = valid_sketches.groupBy("fingerprint", "buckets").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    representatives = stored(distinct_sets, "distinct-sets")
    exact_duplicates, shared_id_edges = _resolve_exact_duplicates(
        valid_sketches, representatives
    )

    members = _get_bucket_members(representatives)
    shingles = apply_arrow_udf(
        lambda batch: compute_shingle_sets(batch, shingle_words), "text", "array<long>"
    )
    shingle_sets = filter_by_doc_ids(texts, members.select("node")).select(
        F.col("doc_id").alias("node"), shingles.alias("shingles")
    )
    shingle_sets = stored(
        shingle_sets.withColumn("set_size", F.size("shingles").cast("bigint")), "sets"
    )
    centre = F.expr("max(struct(company, node)).node AS centre")
    candidates = members.join(
        stored(members.groupBy("bucket").agg(centre), "centres"), "bucket"
    ).where("node <> centre")
    edges = stored(
        _verify_candidate_pairs(
            candidates.select("node", "centre"), shingle_sets, threshold
        ),
        "links",
    )
    edges = edges.union(
        find_cross_component_edges(
            candidates.where("size > 2").drop("size", "company"),
            edges,
            shingle_sets,
            threshold,
        )
    )

    components = connected_components(edges.union(shared_id_edges))
    nodes = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("original", "doc_id")
    )
    return nodes.join(components, "node", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "coalesce(component, node) <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return, unchanged, the document with the minimum ``doc_id`` in each group from ``find_near_duplicate_groups``.

    If several rows share that ``doc_id``, the one whose text sorts first is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity).where(
        "doc_id IS NOT NULL"
    )
    duplicates = stored(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1"),
        "duplicates",
    )
    unique_docs = filter_by_doc_ids(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_doc_ids(docs, repeated_ids).select(
        F.struct("*").alias("doc")
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc.doc_id ORDER BY doc.text NULLS LAST, to_json(doc))"
    )
    return unique_docs.union(
        unwrap_documents(
            repeated_docs.withColumn("place", row_number).where("place = 1")
        )
    )


def _resolve_exact_duplicates(
    sketches: DataFrame, representatives: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one ``original`` per exact-duplicate ``doc_id``, and the edges between nodes that share such an id."""
    matched = sketches.join(representatives.where("copies > 1"), "fingerprint").where(
        "doc_id <> node"
    )
    matched = stored(matched.select("doc_id", "node"), "matched-sets")
    duplicates = matched.groupBy("doc_id").agg(F.min("node").alias("original"))
    nodes = matched.union(representatives.selectExpr("node AS doc_id", "node"))
    return duplicates, nodes.join(duplicates, "doc_id").where(
        "node <> original"
    ).selectExpr("node AS a", "original AS b")


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return each ``node`` of every ``bucket`` with ``size`` above 1, and its total collision count as ``company``."""
    memberships = representatives.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = stored(
        memberships.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"),
        "buckets",
    )
    collision_count = F.expr("sum(size - 1) OVER (PARTITION BY node)")
    return stored(
        memberships.join(shared_buckets, "bucket").withColumn(
            "company", collision_count
        ),
        "members",
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose exact Jaccard similarity is at least ``threshold``."""
    pairs = (
        candidates.toDF("x", "y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
    joined = pairs.join(shingle_sets.toDF("a", "set_a", "size_a"), "a").join(
        shingle_sets.toDF("b", "set_b", "size_b"), "b"
    )
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    return joined.where(
        is_similar(overlap, F.expr("size_a + size_b"), threshold)
    ).select("a", "b")
