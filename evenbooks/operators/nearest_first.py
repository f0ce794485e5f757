"""Greedy nearest-neighbour matching along one dimension, such as amount or time.

Among all pairs of unmatched records at most ``reach`` apart, match the closest, breaking
ties by the primary's order and then the counterpart's, and repeat.
Candidate pairs are never enumerated. Records with the same position and side form a queue, and
each primary queue considers only its nearest counterpart queue.

A regular-sized group is solved in a single task. In a larger one, records at equal positions are
paired by rank, and the remainder is partitioned by position into tiles.

A tile loads the heads of its neighbours' queues and as many of its own runs as fit, and marks
the rest as ``doubtful`` (unresolved): it emits only the pairs that data it has not loaded cannot
change. The runs are materialized once. Each iteration records only how far each queue head advanced,
and the next one shifts the tile boundaries and solves only the tiles near those heads. The result is
identical to that of the greedy algorithm, and the number of runs per task is bounded.
"""

import heapq
from bisect import bisect_left
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbooks.operators.matching import is_side
from evenbooks.operators.ordered import with_running_values
from evenbooks.operators.per_group import make_array_udf
from evenbooks.operators.runs import (
    PAIRINGS_TYPE,
    to_run_struct,
    expand_pairings,
    collect_runs,
    with_pairings,
)
from evenbooks.operators.skew import explode_range, skew_aware_join, split_by_keys
from evenbooks.schema import COUNTERPART, PRIMARY
from evenbooks.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_cleanup,
    inline_or_materialize,
    drop_working_tables,
    create_scratch_folder,
)

MAX_GROUP_RUNS = 200_000

_TILE_FIELDS = ("position", "doubtful", "_place")


def pair_nearest_first(
    runs: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    tile_queues: int,
    max_runs: int = MAX_GROUP_RUNS,
) -> DataFrame:
    """Pair records whose integer ``position`` differs by at most ``reach``, within non-null ``keys``.

    Records on each side are ranked by ``order``, then by occurrence number. ``tile_queues`` is
    the number of queues per tile for groups with more than ``max_runs`` runs. Returns
    the output of :func:`~evenbooks.operators.runs.expand_pairings`.
    """
    runs = materialize(
        runs.select(*keys, *order, "side", "first_rn", "size", "position")
    )
    skewed_keys = inline_or_materialize(
        runs.groupBy(*keys).count().filter(F.col("count") > max_runs).select(*keys)
    )
    regular_runs, hot_runs = (
        (runs, None)
        if skewed_keys.isEmpty()
        else split_by_keys(runs, broadcast_if_small(skewed_keys))
    )
    groups = collect_runs(
        regular_runs.withColumn("doubtful", F.lit(False)),
        keys,
        order,
        "position",
        "doubtful",
    )
    within_tolerance = F.expr(
        f"try_subtract(runs[0].position, runs[1].position) BETWEEN -{reach} AND {reach}"
    )
    pairs = expand_pairings(
        with_pairings(groups, within_tolerance, _greedy_pairings(reach)), keys
    )
    if hot_runs is None:
        return pairs
    matcher = _TiledMatcher(list(keys), list(order), reach, tile_queues, max_runs)
    return pairs.unionByName(
        materialize_with_cleanup(runs.sparkSession, partial(matcher.pair, hot_runs))
    )


def _greedy_pairings(reach: int) -> Column:
    pairing_udf = make_array_udf(
        lambda *run_fields: pair_queues(*run_fields, reach)[0], PAIRINGS_TYPE
    )
    return pairing_udf("runs.is_primary", "runs.position", "runs.size", "runs.doubtful")


@dataclass(frozen=True)
class _TiledMatcher:
    """Iterative tile-based matching for groups too large for one task.

    Queues are numbered in position order. A position has at most two, so queues within ``reach`` of each
    other are at most ``halo`` numbers apart, and share a tile in either the unshifted or the shifted tiling.
    """

    keys: list[str]
    order: list[str]
    reach: int
    tile_queues: int
    max_runs: int

    @property
    def halo(self) -> int:
        return 2 * self.reach + 1

    @property
    def size(self) -> int:
        return max(self.tile_queues, 2 * self.halo)

    def pair(self, runs: DataFrame) -> DataFrame:
        """Solve every tile of both tilings once, then only tiles near a head that advanced since they were last solved."""
        spark = runs.sparkSession
        (indexed_runs, queues), scratch_dir = self._number(runs), create_scratch_folder(
            spark, "passes"
        )
        new_pairs = materialize_with_cleanup(
            spark, partial(self._pair_equal_positions, indexed_runs, queues)
        )
        for iteration in count():
            pairs = _append_and_read(new_pairs, f"{scratch_dir}/pairs")
            heads = _append_and_read(
                self._moved_heads(new_pairs).withColumn("_turn", F.lit(iteration - 1)),
                f"{scratch_dir}/heads",
            )
            drop_working_tables(new_pairs)
            active_queues = (
                queues
                if iteration < 2
                else heads.filter(F.col("_turn") >= iteration - 2)
            )
            min_number, max_number = active_queues.agg(
                F.min("_number"), F.max("_number")
            ).first()
            if min_number is None:
                break
            # The tables are sorted by queue, so this range filter lets their scans skip the rest of a long chain.
            in_range = F.col("_number").between(
                min_number - 2 * self.size, max_number + 2 * self.size
            )
            solve = partial(
                self._solve_tiles,
                *(df.filter(in_range) for df in (indexed_runs, queues, heads)),
                active_queues,
                iteration,
            )
            new_pairs = materialize_with_cleanup(spark, solve)
        return pairs.withColumns(
            {side: F.col(side).dropFields("_place") for side in (PRIMARY, COUNTERPART)}
        )

    def _number(self, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the runs with queue ``_number``, run offset ``_ahead`` and record offset ``_before``, and the queues."""
        queue_keys = [*self.keys, "side", "position"]
        one = F.lit(1).alias("_one")
        sums = {"_ahead": "_one", "_before": "size"}
        ranked = materialize(
            with_running_values(
                runs.select("*", one), queue_keys, [*self.order, "first_rn"], sums
            )
        )
        queue_sizes = ranked.groupBy(*queue_keys).agg(
            F.count("*").alias("count"), F.sum("size").alias("records"), one
        )
        queues = materialize(
            with_running_values(
                materialize(queue_sizes),
                self.keys,
                ["position", "side"],
                {"_number": "_one"},
            )
        )
        indexed_runs = skew_aware_join(
            ranked, queues.select(*queue_keys, "_number"), queue_keys, "inner"
        )
        indexed_runs = materialize(
            indexed_runs.sortWithinPartitions("_number", "_ahead")
        )
        drop_working_tables(ranked)
        return indexed_runs, queues

    def _pair_equal_positions(
        self, indexed_runs: DataFrame, queues: DataFrame
    ) -> DataFrame:
        """Join the two queues at each position by rank, whatever their length, since exact matches always come first."""
        position_keys = [*self.keys, "position"]
        pair_counts = queues.groupBy(*position_keys).agg(
            F.min("records").alias("_pairs"), F.count("*").alias("_sides")
        )
        exact_runs = skew_aware_join(
            indexed_runs, pair_counts.filter("_sides = 2"), position_keys, "inner"
        ).withColumn("doubtful", F.lit(False))
        last_rank = F.expr("least(_before + size, _pairs) - 1")
        records = explode_range(
            _with_queue_offset(exact_runs), F.col("_before"), last_rank, "_rank"
        )
        run = to_run_struct(self.order, *_TILE_FIELDS)
        rn = F.expr("first_rn + _rank - _before")
        primaries, counterparts = (
            records.filter(is_side(side)).select(
                *position_keys, "_rank", run.alias(side), rn.alias(f"{side}_rn")
            )
            for side in (PRIMARY, COUNTERPART)
        )
        return primaries.join(
            counterparts.hint("merge"), [*position_keys, "_rank"]
        ).drop("position", "_rank")

    def _solve_tiles(
        self,
        indexed_runs: DataFrame,
        queues: DataFrame,
        heads: DataFrame,
        active_queues: DataFrame,
        iteration: int,
    ) -> DataFrame:
        """Solve each tile from a quota of runs per queue, a ``doubtful`` run for each remainder, and its neighbours' heads."""
        queue_keys = [*self.keys, "_number"]
        tile_keys = [*self.keys, "tile"]

        def tile_index(offset: int) -> Column:
            return F.floor(
                (F.col("_number") + offset + iteration % 2 * (self.size // 2))
                / self.size
            )

        halo_tiles = F.explode(
            F.sequence(tile_index(-self.halo), tile_index(self.halo))
        ).alias("tile")
        progress = (
            heads.groupBy(*queue_keys)
            .agg(F.max(F.struct("_done", "_used")).alias("head"))
            .select(*queue_keys, "head.*")
        )
        queues_by_tile = (
            queues.join(progress, queue_keys, "left")
            .fillna(0, ["_done", "_used"])
            .withColumn("count", F.expr("count - _done"))
            .filter("count > 0")
            .select("*", halo_tiles)
            .join(
                active_queues.select(*self.keys, halo_tiles).distinct(),
                tile_keys,
                "left_semi",
            )
        )
        quota = (
            F.when(F.col("tile") == tile_index(0), F.col("_share"))
            .otherwise(0)
            .alias("_share")
        )
        tile_quotas = _with_run_quotas(
            queues_by_tile, self.keys, self.max_runs
        ).groupBy(*queue_keys, "_done", "_used")
        tile_quotas = tile_quotas.agg(
            F.collect_list(F.struct("tile", quota)).alias("views")
        )
        consumed = F.when(F.col("_ahead") == F.col("_done"), F.col("_used")).otherwise(
            0
        )
        tile_runs = (
            _with_queue_offset(
                skew_aware_join(indexed_runs, tile_quotas, queue_keys, "inner")
            )
            .select("*", F.inline("views"))
            .filter("_ahead BETWEEN _done AND _done + _share")
            .withColumn("doubtful", F.expr("_ahead = _done + _share"))
            .withColumns(
                {
                    "first_rn": F.col("first_rn") + consumed,
                    "size": F.col("size") - consumed,
                }
            )
        )
        groups = collect_runs(tile_runs, tile_keys, self.order, *_TILE_FIELDS)
        return expand_pairings(
            groups.withColumn("pairings", _greedy_pairings(self.reach)), self.keys
        )

    def _moved_heads(self, pairs: DataFrame) -> DataFrame:
        """Return each paired queue's new head: runs fully consumed (``_done``) and records ``_used`` from the next run."""
        unpivot_expr = "stack(2, primary._place, primary_rn, counterpart._place, counterpart_rn) AS (place, rn)"
        consumed = pairs.selectExpr(*self.keys, unpivot_expr).selectExpr(
            *self.keys, "place.*", "rn - place.first_rn + 1 AS used"
        )
        head = F.expr(
            "max(struct(_ahead + used DIV size AS _done, used % size AS _used)) AS head"
        )
        return (
            consumed.groupBy(*self.keys, "_number")
            .agg(head)
            .select(*self.keys, "_number", "head.*")
        )


def _with_queue_offset(runs: DataFrame) -> DataFrame:
    """Add each untrimmed run's queue offset as ``_place``, so the new queue head can be derived from its pairs."""
    return runs.withColumn("_place", F.struct("_number", "_ahead", "first_rn", "size"))


def _append_and_read(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a working table and return its full contents."""
    df.hint("rebalance").write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_run_quotas(
    queues: DataFrame, keys: Sequence[str], max_runs: int
) -> DataFrame:
    """Add ``_share``, the number of runs that a tile may load from each queue.

    Each side of a tile splits ``max_runs`` evenly across its queues, and gets another ``max_runs``
    for the queues nearest to the opposite side, because those are consumed first.
    """
    tile_window = Window.partitionBy(*keys, "tile")
    side_window = Window.partitionBy(*keys, "tile", "side")
    position = F.col("position")
    distances = []
    for other_side, sort_order in product(
        (PRIMARY, COUNTERPART), (position.asc(), position.desc())
    ):
        other_position = F.last(
            F.when(is_side(other_side), position), ignorenulls=True
        ).over(tile_window.orderBy(sort_order))
        distances.append(
            F.when(
                ~is_side(other_side), F.abs(position.cast("double") - other_position)
            )
        )
    nearer_runs = F.sum("count").over(
        side_window.orderBy(F.asc_nulls_last("distance"), position)
    ) - F.col("count")
    quota = F.greatest(
        F.ceil(max_runs / F.count("*").over(side_window)), max_runs - nearer_runs
    )
    return queues.withColumn("distance", F.least(*distances)).withColumn(
        "_share", quota
    )


def _get_unresolved_runs(
    runs: DataFrame, tiles: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the remaining runs of the queues that their own tile could not resolve."""
    rank_columns = [*order, "first_rn"]
    unresolved = F.transform(
        "solution.undecided",
        lambda head: F.col("runs")[head["run"]].withField("used", head["used"]),
    )
    heads = tiles.select(*keys, F.inline(unresolved)).filter("is_own")
    side = F.when(F.col("is_primary"), PRIMARY).otherwise(COUNTERPART).alias("side")
    heads = heads.select(
        *keys, side, "position", F.struct(*rank_columns).alias("_head"), "used"
    )
    remaining = skew_aware_join(
        runs, heads, [*keys, "side", "position"], "inner"
    ).filter(F.struct(*rank_columns) >= F.col("_head"))
    consumed = F.when(
        F.struct(*rank_columns) == F.col("_head"), F.col("used")
    ).otherwise(0)
    trimmed_columns = {
        "first_rn": F.col("first_rn") + consumed,
        "size": F.col("size") - consumed,
    }
    return remaining.withColumns(trimmed_columns).drop("_head", "used")


def pair_queues(
    is_primary: list[bool],
    positions: list[int],
    sizes: list[int],
    unresolved: list[bool],
    reach: int,
) -> tuple[list[tuple], list[tuple]]:
    """Greedily match runs given in rank order; return the pairings and the heads of the unresolved queues.

    When the next pair includes an unresolved run, the outcome for both queues is unknown. Both stay
    unresolved from then on, and the flag propagates to every queue they would later pair with.
    """
    queues: dict[bool, dict[int, deque]] = {True: {}, False: {}}
    for run, (side, position) in enumerate(zip(is_primary, positions)):
        queues[side].setdefault(position, deque()).append(run)
    primaries = queues[True]
    counterparts = queues[False]
    sorted_positions = sorted(counterparts)
    # For each primary queue, track the next counterpart queue to check below it and above it.
    starts = {
        position: bisect_left(sorted_positions, position) for position in primaries
    }
    cursors = {
        position: {-1: start - 1, 1: start} for position, start in starts.items()
    }

    def find_nearest(position: int) -> tuple[int, int, int] | None:
        """Return the distance, head run and direction of the nearest remaining counterpart queue within ``reach``."""
        cursor, candidates = cursors[position], []
        for step in cursor:
            while (
                0 <= cursor[step] < len(sorted_positions)
                and abs(sorted_positions[cursor[step]] - position) <= reach
            ):
                if queue := counterparts[sorted_positions[cursor[step]]]:
                    candidates.append(
                        (abs(sorted_positions[cursor[step]] - position), queue[0], step)
                    )
                    break
                cursor[step] += step
        return min(candidates, default=None)

    consumed, pairings = [0] * len(sizes), []
    heap = sorted((0, queue[0]) for queue in primaries.values())
    while heap:
        distance, primary = heapq.heappop(heap)
        position = positions[primary]
        if not (nearest := find_nearest(position)):
            continue
        nearest_distance, counterpart, step = nearest
        if nearest_distance == distance and (
            unresolved[primary] or unresolved[counterpart]
        ):
            unresolved[primary] = unresolved[counterpart] = True
            cursors[position][step] += step
        elif nearest_distance == distance:
            size = min(
                sizes[primary] - consumed[primary],
                sizes[counterpart] - consumed[counterpart],
            )
            pairings.append(
                (primary, consumed[primary], counterpart, consumed[counterpart], size)
            )
            for run in (primary, counterpart):
                consumed[run] += size
                if consumed[run] == sizes[run]:
                    queues[is_primary[run]][positions[run]].popleft()
        if primaries[position]:
            heapq.heappush(heap, (nearest_distance, primaries[position][0]))
    heads = (queue[0] for side in queues.values() for queue in side.values() if queue)
    return pairings, [(run, consumed[run]) for run in heads if unresolved[run]]
