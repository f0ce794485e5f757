"""Searching a table of vectors block by block, so that neither the rows nor the queries are broadcast.

Rows and queries are each hashed into blocks of bounded size. One task indexes a block of rows and
answers a block of queries from it; only each query's best ``k`` leave the task.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.llm.arrays import from_lists
from evenbooks.llm.tasks import Batches, Columns, map_groups, whole
from evenbooks.sources.scratch import materialize

VALUES_PER_BLOCK = 1 << 20
MAX_QUERIES_PER_BLOCK = 8_192


class BlockIndex(Protocol):
    """An index over the rows of one matrix."""

    def search(
        self, query: np.ndarray, k: int, skip: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` rows but row ``skip`` (-1 for none) and their scores. Ties go to the earlier row."""


def best_of(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, best first, with their rows. Ties go to the earlier row."""
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def finite_vectors(table: DataFrame) -> DataFrame:
    """``id`` and ``vector``, as doubles, of the rows that have both and hold only finite numbers."""
    rows = table.selectExpr(
        "CAST(vec_id AS bigint) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    return rows.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    build: Callable[[np.ndarray], BlockIndex],
    k: int,
    score_type: str,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's best ``k`` rows with another id.

    Both frames hold ``id`` and ``vector``. A repeated id counts once, with its least vector, and
    a shorter vector is padded with zeros.
    """
    queries, rows = (
        materialize(side.groupBy("id").agg(F.min("vector").alias("vector")))
        for side in (queries, rows)
    )
    (query_count, query_width), (row_count, row_width) = (
        side.agg(F.count("*"), F.max(F.size("vector"))).first()
        for side in (queries, rows)
    )
    per_block = max(VALUES_PER_BLOCK // max(query_width or 0, row_width or 0, 64), 1)
    row_blocks = max(math.ceil(row_count / per_block), 1)
    query_blocks = max(
        math.ceil(query_count / min(per_block, MAX_QUERIES_PER_BLOCK)),
        math.ceil(rows.sparkSession.sparkContext.defaultParallelism / row_blocks),
    )

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1)))

    def search_tile(_: int, batches: Batches) -> Iterator[Columns]:
        tile = whole(batches)
        ids = tile["id"].to_numpy()
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            return
        matrix = _padded(*from_lists(tile["vector"]))
        index = build(matrix[~is_query])
        row_ids = ids[~is_query]
        row_of = {vec_id: row for row, vec_id in enumerate(row_ids.tolist())}
        asked = zip(ids[is_query].tolist(), matrix[is_query])
        found, scores = zip(
            *(
                index.search(query, k, row_of.get(query_id, -1))
                for query_id, query in asked
            )
        )
        yield [
            np.repeat(ids[is_query], list(map(len, found))),
            row_ids[np.concatenate(found)],
            np.concatenate(scores),
        ]

    names = ("id", "vector", "is_query", "row_block", "query_block")
    indexed = rows.select("*", F.lit(False), own(row_blocks), every(query_blocks)).toDF(
        *names
    )
    asking = queries.select(
        "*", F.lit(True), every(row_blocks), own(query_blocks)
    ).toDF(*names)
    tiles = indexed.unionByName(asking).selectExpr(
        f"row_block * {query_blocks} + query_block AS tile", *names[:3]
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    hits = map_groups(
        tiles,
        "tile",
        search_tile,
        schema,
        order=["id"],
        tasks=row_blocks * query_blocks,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _padded(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sizes = np.diff(bounds)
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
