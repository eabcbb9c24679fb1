"""Find edges missed by star-shaped candidates: bucket members that are similar to each other but not to the centre.

Buckets whose centres are in the same connected component form a ``family``. A member in any other component is an
outlier. Every missing edge has an outlier as an endpoint, so each outlier becomes the centre of its own star. Within a
task, those stars are evaluated against an inverted index of one block of the family, and only edges that merge two
components are emitted.

Most families fit in one block. A larger family is first searched block by block, which takes linear time and merges
most outliers. An exact upper bound on overlap then prunes members that share too few shingles with other components,
and only the remaining outliers are compared against all blocks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm import ragged
from balcao.llm.components import connected_components
from balcao.llm.frames import stored

MAX_BLOCK_SHINGLES = 2**20
MAX_BLOCK_DOCUMENTS = 4096

_EDGE_SCHEMA = "a long, b long"

ColumnOrArray = Column | np.ndarray


def is_similar(
    overlap: ColumnOrArray, size_sum: ColumnOrArray, threshold: Fraction
) -> ColumnOrArray:
    """Check, in integer arithmetic, whether two sets with this overlap and total size meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def find_cross_component_edges(
    candidates: DataFrame,
    edges: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return enough additional edges ``(a, b)`` to connect all similar members of every bucket.

    ``candidates`` has the ``bucket``, ``node`` and ``centre`` of the initial stars, and ``edges`` their verified pairs.
    ``shingle_sets`` has each ``node`` with its ``shingles`` and their count, ``set_size``.
    """
    labelled = stored(
        _with_component_ids(
            candidates, connected_components(edges), component="node", family="centre"
        ),
        "labelled",
    )
    unresolved = labelled.join(
        _find_multi_component_keys(labelled, "bucket"), "bucket", "left_semi"
    )
    members = (
        unresolved.select("family", "node", "component")
        .distinct()
        .join(shingle_sets.select("node", "set_size"), "node")
    )
    members, block_counts = _dealt(members, "block")

    def find_block_edges(block: pa.Table) -> pa.Table:
        return _find_star_edges(
            block, block.filter(pc.field("component") != pc.field("family")), threshold
        )

    blocks = members.join(shingle_sets, ["node", "set_size"]).groupBy("family", "block")
    block_edges = stored(blocks.applyInArrow(find_block_edges, _EDGE_SCHEMA), "links")
    if block_counts.where("blocks > 1").isEmpty():
        return block_edges
    large_families = members.where("blocks > 1").select("family", "node", "set_size")
    large_families = _with_component_ids(
        large_families,
        connected_components(edges.union(block_edges)),
        component="node",
        main="family",
    )
    return block_edges.union(
        _find_cross_block_edges(
            stored(large_families, "crowded"), shingle_sets, threshold
        )
    )


def _find_cross_block_edges(
    large_families: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    min_sizes = stored(
        large_families.groupBy("family").agg(F.min("set_size").alias("smallest")),
        "smallest",
    )
    nodes = (
        large_families.select("node", "set_size", "component")
        .distinct()
        .join(shingle_sets, ["node", "set_size"])
    )
    with_bounds = large_families.join(
        _count_shared_shingles(nodes), ["node", "set_size"]
    ).join(min_sizes, "family")
    candidates = with_bounds.where(
        is_similar(
            F.col("shared"), F.expr("set_size + greatest(shared, smallest)"), threshold
        )
    )

    members, block_counts = _dealt(candidates.drop("shared", "smallest"), "block")
    outliers, lane_counts = _dealt(
        members.where("component <> main").drop("block", "blocks"), "lane"
    )
    members = members.join(lane_counts, "family").withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    outliers = outliers.join(block_counts, "family").withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )
    combined = members.withColumn("visits", F.lit(False)).unionByName(
        outliers.withColumn("visits", F.lit(True))
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_star_edges(
            tile.filter(~pc.field("visits")), tile.filter(pc.field("visits")), threshold
        )

    return (
        combined.join(shingle_sets, ["node", "set_size"])
        .groupBy("family", "block", "lane")
        .applyInArrow(find_tile_edges, _EDGE_SCHEMA)
    )


def _count_shared_shingles(nodes: DataFrame) -> DataFrame:
    """Count each set's shingles that also occur in another component, an upper bound on any cross-component overlap.

    The bound prunes the many documents that share a bucket only because they quote the same passage.
    """
    shingles = nodes.selectExpr(
        "node", "set_size", "component", "explode(shingles) AS shingle"
    )
    shared_shingles = shingles.join(
        _find_multi_component_keys(shingles, "shingle"), "shingle", "left_semi"
    )
    return shared_shingles.groupBy("node", "set_size").agg(F.count("*").alias("shared"))


def _with_component_ids(
    df: DataFrame, components: DataFrame, **node_columns: str
) -> DataFrame:
    """For each ``output_col=node_col`` keyword, add ``output_col`` with the component id of the node in ``node_col``."""
    for output_col, node_col in node_columns.items():
        df = df.join(
            components.toDF(node_col, output_col), node_col, "left"
        ).withColumn(output_col, F.coalesce(output_col, node_col))
    return df


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    spanning_keys = (
        df.groupBy(key)
        .agg(F.expr("min(component) < max(component) AS spans"))
        .where("spans")
    )
    return stored(spanning_keys.select(key), "spanning")


def _dealt(members: DataFrame, partition_col: str) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each family so that no partition is much larger than the block size limits.

    Return the members with ``partition_col`` added, and the number of partitions per family.
    """
    members = stored(members, "families")
    count_col = f"{partition_col}s"
    num_partitions = F.ceil(
        F.greatest(
            F.sum("set_size") / MAX_BLOCK_SHINGLES, F.count("*") / MAX_BLOCK_DOCUMENTS
        )
    )
    partition_counts = stored(
        members.groupBy("family").agg(num_partitions.alias(count_col)), count_col
    )
    return (
        members.join(partition_counts, "family").withColumn(
            partition_col, F.expr(f"pmod(xxhash64(node), {count_col})")
        ),
        partition_counts,
    )


def _find_star_edges(
    members: pa.Table, centres: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return one edge from each centre to every other component with a similar member, merging components as it goes."""
    shingles, offsets = ragged.from_lists(members["shingles"].combine_chunks())
    order = np.argsort(shingles)
    shingles = shingles[order]
    postings = ragged.segment_ids(offsets)[order]
    sizes = np.diff(offsets)
    nodes = members["node"].to_numpy()
    all_components = np.concatenate([members["component"], centres["component"]])
    member_components, centre_components = np.split(all_components, [len(members)])

    edges = []
    for i, (centre, centre_shingles) in enumerate(
        zip(centres["node"].to_pylist(), centres["shingles"].to_numpy())
    ):
        starts = np.searchsorted(shingles, centre_shingles)
        ends = np.searchsorted(shingles, centre_shingles, side="right")
        overlaps = np.bincount(
            postings[ragged.concat_ranges(starts, ends - starts)],
            minlength=len(members),
        )
        in_other_component = member_components != centre_components[i]
        if len(
            matches := np.flatnonzero(
                in_other_component
                & is_similar(overlaps, sizes + len(centre_shingles), threshold)
            )
        ):
            matched_components, first_indices = np.unique(
                member_components[matches], return_index=True
            )
            edges += [
                (centre, neighbour)
                for neighbour in nodes[matches[first_indices]].tolist()
            ]
            all_components[np.isin(all_components, matched_components)] = (
                centre_components[i]
            )
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
