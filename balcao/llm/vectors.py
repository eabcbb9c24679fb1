"""Shared vector search utilities: input cleaning and tiled comparison of queries with candidates.

A search partitions the vector space into regions and selects the regions each query must probe. Adjacent small regions
are packed into one cell, and an oversized cell is hash-partitioned by id into parts of about ``TILE_VALUES`` values.
The queries that probe a cell are split into blocks. A tile pairs one part with one block, and only tiles are loaded
into memory. Neither the queries nor the candidates are broadcast.

Each candidate is replicated once per block of its cell. To limit shuffle volume, blocks grow to the size of a part once
there are enough tiles for all cores, and vectors are downcast to the narrowest lossless type.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balcao.llm import ragged

TILE_VALUES = 2**20
MIN_BLOCK_QUERIES = 1024

# One tuple per query in a tile: the query id, then the ids and scores of its top candidates in that tile.
Hits = Iterable[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Cells:
    """The region-to-cell mapping, the number of parts per cell, and the target number of rows per part."""

    of_region: np.ndarray
    parts: np.ndarray
    capacity: int

    @classmethod
    def pack(cls, region_sizes: np.ndarray, width: int) -> "Cells":
        capacity = max(TILE_VALUES // width, 1)
        cell_by_region, cell_sizes = [], [0]
        for size in region_sizes.tolist():
            if size and cell_sizes[-1] and cell_sizes[-1] + size > capacity:
                cell_sizes.append(0)
            cell_by_region.append(len(cell_sizes) - 1)
            cell_sizes[-1] += size
        return cls(
            np.array(cell_by_region, np.int32),
            np.maximum(-(-np.array(cell_sizes) // capacity), 1),
            capacity,
        )

    def blocks(self, query_counts: np.ndarray, cores: int) -> np.ndarray:
        """Return the number of query blocks for each cell, given how many queries probe it."""
        block_size = max(
            min(query_counts @ self.parts // cores, self.capacity), MIN_BLOCK_QUERIES
        )
        return -(-query_counts // block_size)


def filter_finite_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles), keeping rows where neither is null and every component is finite."""
    ids = F.col(id_column).cast("bigint")
    vectors = F.col(vector_column).cast("array<double>")
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return rows.select(ids.alias("id"), vectors.alias("vector")).where(
        f"id IS NOT NULL AND {is_finite}"
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per id, choosing the lexicographically smallest vector."""
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def prune_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, since no others can appear in a query's top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        deduplicate_by_id(df)
        .withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )


def downcast_and_profile(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Losslessly downcast a materialized table's vectors, and return it with its row count and maximum dimension."""
    is_integral = dict(df.dtypes)["vector"] == "array<bigint>"
    element_types = (
        ("tinyint", "smallint", "int", "bigint") if is_integral else ("float", "double")
    )
    lossless_checks = (
        f"bool_and(vector <=> try_cast(vector AS ARRAY<{element_type}>))"
        for element_type in element_types[:-1]
    )
    count, width, *is_lossless = df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)", *lossless_checks
    ).first()
    narrowest_type = element_types[[*is_lossless, True].index(True)]
    return (
        df.withColumn("vector", F.col("vector").cast(f"array<{narrowest_type}>")),
        count,
        width,
    )


def to_dense_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as the rows of a 64-bit matrix, zero-padding or truncating each to ``width``.

    Truncation is safe because components beyond ``width`` would only be multiplied by zeros.
    """
    values, offsets = ragged.from_lists(
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    )
    values = values.astype(f"{values.dtype.kind}8", copy=False)
    lengths = np.diff(offsets)
    if np.all(lengths == width):
        return values.reshape(-1, width)
    lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        ragged.concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores in descending score order, breaking ties by the smaller id."""
    if len(scores) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_tiles(
    candidates: DataFrame,
    visits: DataFrame,
    cells: Cells,
    search: Callable[[pa.Table, pa.Table], Hits],
    score_type: str,
) -> DataFrame:
    """Apply ``search`` to the candidates and queries of every tile, returning ``query_id``, ``vec_id`` and ``score``.

    ``candidates`` must have ``id`` and ``region``. ``visits`` is a materialized table with one row per query ``id`` and
    ``cell``. The two layout tables broadcast here have at most one row per region.
    """
    spark = candidates.sparkSession
    query_counts = np.zeros_like(cells.parts)
    for cell, count in visits.groupBy("cell").count().collect():
        query_counts[cell] = count
    block_counts = cells.blocks(query_counts, spark.sparkContext.defaultParallelism)
    cell_layout = pa.table(
        {
            "cell": np.arange(len(block_counts), dtype=np.int32),
            "parts": cells.parts,
            "blocks": block_counts,
        }
    )
    region_layout = cell_layout.take(cells.of_region).append_column(
        "region", [np.arange(len(cells.of_region), dtype=np.int32)]
    )

    left = candidates.join(
        F.broadcast(spark.createDataFrame(region_layout).where("blocks > 0")), "region"
    )
    left = left.selectExpr(
        "*",
        "pmod(xxhash64(id), parts) AS part",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    right = visits.join(F.broadcast(spark.createDataFrame(cell_layout)), "cell")
    right = right.selectExpr(
        "*",
        "explode(sequence(0, parts - 1)) AS part",
        "pmod(xxhash64(id), blocks) AS block",
    )
    tiles = left.groupBy("cell", "part", "block").cogroup(
        right.groupBy("cell", "part", "block")
    )

    def search_tile(candidate_part: pa.Table, query_block: pa.Table) -> pa.Table:
        return hits_to_table(
            (
                search(candidate_part, query_block)
                if len(candidate_part) and len(query_block)
                else []
            ),
            score_type,
        )

    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def hits_to_table(hits: Hits, score_type: str) -> pa.Table:
    empty_hit = (
        0,
        np.empty(0, np.int64),
        np.empty(0, np.int64 if score_type == "long" else np.float64),
    )
    queries, ids, scores = zip(empty_hit, *hits)
    query_ids = np.repeat(np.array(queries, np.int64), list(map(len, ids)))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``. Tasks keep only ``k`` per query before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
