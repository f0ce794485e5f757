"""Near-duplicate detection: LSH on SetSketch bands, filtering by Jaccard estimate, then exact verification.

Only connected components are needed, so the full table of similar pairs is never built:

1. Identical texts are deduplicated into one node.
2. Nodes that match on a band of registers share a bucket. Each is compared with its bucket's
   leader, which connects most of a large component in linear time.
3. In buckets that still contain several components, members of different components are compared.
   This covers every pair that step 2 missed, so bucket sizes are not capped. Hot buckets, caused by
   a common passage, are first pruned of members whose unique shingles rule out any match there.

Comparisons run in *tiles* of bounded size, and a tile emits only edges that merge two of its components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    factorize,
    from_binary_array,
    parent_indices,
    concat_ranges,
)
from evenbooks.llm.set_sketch import REGISTER_DTYPE, JaccardEstimator, sketch_sets
from evenbooks.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    low_memory_conf,
    map_groups,
    map_texts,
    whole,
    sanitize_text,
)
from evenbooks.llm.words import Words, tokenize_on_whitespace
from evenbooks.operators.components import connected_components
from evenbooks.operators.skew import null_safe_join, skew_aware_join
from evenbooks.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_cleanup,
)

# A tile holds two blocks of about this weight. A node's weight is its shingle count plus NODE_WEIGHT.
BLOCK_WEIGHT = 1_000_000
NODE_WEIGHT = 400
# Above this many blocks outside a bucket's main component, counting shingles is cheaper than comparing sketches.
HOT_BUCKET_BLOCKS = 4
TILE_ROWS_PER_TASK = 20_000
# Bit flags: within a tile, every LEFT member is compared with every RIGHT member. A member may be both.
LEFT, RIGHT = 1, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent``.

    With the default bands, the probability that a pair shares no bucket is 3 in a million at exactly
    80% similarity and 7 in a billion at 85%. A lower ``percent`` needs narrower bands or more of them.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5


def compute_shingle_sets(texts: pa.Array, width: int) -> Words:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    hashes, offsets = tokenize_on_whitespace(texts)
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = Words(
        np.insert(hashes, np.repeat(offsets[1:], padding), 0),
        offsets + sizes_to_offsets(padding),
    )
    shingles, offsets = padded.ngrams(width)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Words(shingles[unique_indices], np.searchsorted(unique_indices, offsets))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is
    the row's own id. Texts are split on ASCII whitespace, with A to Z lowercased. A text that is null or
    has no words matches nothing. Rows that share an id are each evaluated on their own text. Null
    ids sort last.
    """
    with low_memory_conf(docs.sparkSession):
        return materialize_with_cleanup(
            docs.sparkSession, lambda: _label_documents(docs, config)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, deduplicated by id and text."""
    join_keys = ["doc_id", "text_sha256"]
    label_counts = (
        find_near_duplicates(docs, config).groupBy(*join_keys, "kept").count()
    )
    duplicate_keys = materialize(label_counts.filter("NOT kept OR count > 1"))
    rows = docs.select(
        "doc_id",
        _sha256_digest(sanitize_text()).alias("text_sha256"),
        F.struct("*").alias("row"),
    )
    unique_rows = null_safe_join(
        rows, broadcast_if_small(duplicate_keys), join_keys, "left_anti"
    )
    repeated_rows = null_safe_join(
        rows, broadcast_if_small(duplicate_keys.filter("kept")), join_keys, "left_semi"
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates(join_keys)).select(
        "row.*"
    )


def _sha256_digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _label_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    docs = select_id_and_text(docs).withColumn("text_sha256", _sha256_digest("text"))
    sketches = materialize(_sketch_documents(docs, config))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("text_sha256", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_build_bucket_members(nodes, config))
    candidates = materialize(nodes.join(members.select("node"), "node", "left_semi"))
    candidate_keys = broadcast_if_small(
        candidates.select("doc_id", "text_sha256", "node")
    )
    texts = null_safe_join(docs, candidate_keys, ["doc_id", "text_sha256"]).select(
        "node", "text"
    )
    texts = materialize(texts.dropDuplicates(["node"]))

    leader_edges = _verify_candidate_pairs(
        _build_leader_tiles(members), candidates, texts, config
    )
    initial_components = connected_components(leader_edges)
    followers = members.filter("node <> leader").join(
        initial_components, "node", "left"
    )
    followers = _filter_mixed_buckets(
        followers.withColumn("component", F.coalesce("component", "node"))
    )
    followers = _prune_unmatchable_nodes(followers, texts, config)
    follower_edges = _verify_candidate_pairs(
        _remaining_tiles(followers), candidates, texts, config
    )
    components = connected_components(
        initial_components.toDF("node", "other").unionByName(follower_edges)
    )

    duplicates = nodes.join(components, "node", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.select(
            "text_sha256", "doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_ids = duplicates.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    min_id_by_text = skew_aware_join(duplicates, min_ids, ["component"]).select(
        "text_sha256", "smallest"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return skew_aware_join(
        sketches.drop("registers"), min_id_by_text, ["text_sha256"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_registers = config.bands * config.band_registers

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], config.words)
        registers = to_binary_array(
            sketch_sets(shingles, offsets, num_registers).ravel(),
            num_registers * np.arange(len(offsets)),
        )
        return [batch["doc_id"], batch["text_sha256"], np.diff(offsets), registers]

    return map_texts(
        docs,
        sketch_batch,
        "doc_id bigint, text_sha256 binary, n_shingles bigint, registers binary",
    )


def _build_bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of every multi-node bucket. The leader is the most copied text, as the likeliest original."""
    width = config.band_registers * REGISTER_DTYPE.itemsize
    bucket_exprs = [
        f"xxhash64({band}, substring(registers, {band * width + 1}, {width}))"
        for band in range(config.bands)
    ]
    banded = nodes.selectExpr(
        "node",
        f"n_shingles + {NODE_WEIGHT} AS weight",
        "copies + xxhash64(text_sha256) / power(2, 65) AS priority",
        f"posexplode(array({', '.join(bucket_exprs)})) AS (band, bucket)",
    )
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(skew_aware_join(banded, shared_buckets, ["bucket"], "inner"))
    bucket_stats = members.groupBy("bucket").agg(
        F.max_by("node", "priority").alias("leader"),
        F.sum("weight").alias("bucket_weight"),
    )
    return skew_aware_join(members.drop("priority"), bucket_stats, ["bucket"])


def _num_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


def _node_block_id(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each pair one leader with a block of its followers from any band."""
    pairs = (
        members.filter("node <> leader")
        .groupBy("leader", "node")
        .agg(F.max("bucket_weight").alias("weight"))
    )
    pairs = pairs.withColumn(
        "tile", F.xxhash64("leader", _node_block_id(_num_blocks(F.col("weight"))))
    )
    tile_members = pairs.selectExpr(
        "tile", f"stack(2, leader, {LEFT}, node, {RIGHT}) AS (node, side)"
    ).distinct()
    return tile_members.selectExpr(
        "tile", "0 AS band", "side", "node", "node AS component"
    )


def _filter_mixed_buckets(followers: DataFrame) -> DataFrame:
    """Keep followers in multi-component buckets, adding the ``main`` component and block counts for it and the rest."""
    followers = materialize(
        followers.select("bucket", "band", "node", "component", "weight")
    )
    mixed_buckets = (
        followers.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("total"),
        )
        .filter("total > largest.weight")
        .select(
            "bucket",
            F.col("largest.component").alias("main"),
            _num_blocks(F.col("largest.weight")).alias("main_blocks"),
            _num_blocks(F.col("total") - F.col("largest.weight")).alias("rest_blocks"),
        )
    )
    return materialize(skew_aware_join(followers, mixed_buckets, ["bucket"], "inner"))


def _prune_unmatchable_nodes(
    followers: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Remove nodes from hot buckets if too many of their shingles occur in no other hot-bucket node.

    The filter is exact and runs in linear time. The remaining nodes share most of their text with others.
    """
    is_hot = F.col("rest_blocks") > HOT_BUCKET_BLOCKS
    if followers.filter(is_hot).isEmpty():
        return followers
    hot_nodes = materialize(
        followers.filter(is_hot)
        .selectExpr("node", f"weight - {NODE_WEIGHT} AS size")
        .distinct()
    )

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], config.words)
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return [
            distinct.view(np.int64),
            batch["node"].take(parent_indices(offsets)[first_indices]),
            counts,
        ]

    partial_counts = map_texts(
        texts.join(hot_nodes, "node", "left_semi"),
        count_shingles,
        "shingle bigint, node bigint, holders bigint",
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .count()
        .join(hot_nodes, "node")
    )
    unmatchable = unshared_counts.filter(
        f"100 * (size - count) < {config.percent} * size"
    )
    candidates = followers.filter(is_hot).join(unmatchable, "node", "left_anti")
    return _filter_mixed_buckets(followers.filter(~is_hot).unionByName(candidates))


def _remaining_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of followers in a bucket, except pairs within its main component."""
    is_main = F.col("component") == F.col("main")
    rest_blocks = F.col("rest_blocks")
    block_id = F.when(is_main, rest_blocks + _node_block_id("main_blocks")).otherwise(
        _node_block_id(rest_blocks)
    )
    num_partners = F.when(is_main, rest_blocks).otherwise(
        rest_blocks + F.col("main_blocks")
    )
    return (
        followers.withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "band",
            f"if(block <= partner, {LEFT}, 0) + if(block >= partner, {RIGHT}, 0) AS side",
            "node",
            "component",
        )
    )


def _verify_candidate_pairs(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges. Tiles are filtered by sketch first, so texts are joined only to remaining candidates."""
    tiles, parallelism = (
        materialize(tiles),
        tiles.sparkSession.sparkContext.defaultParallelism,
    )
    map_tiles = partial(
        map_groups,
        key="tile",
        tasks=max(2 * parallelism, tiles.count() // TILE_ROWS_PER_TASK),
    )
    tile_sketches = skew_aware_join(
        tiles, sketches.select("node", "n_shingles", "registers"), ["node"]
    )

    def filter_by_sketch(_: int, batches: Batches) -> Iterator[Columns]:
        tile = _Tile(whole(batches), config)
        if (candidates := tile.hopeful_members()).num_rows:
            yield candidates.columns

    def verify_exact(_: int, batches: Batches) -> Iterator[Columns]:
        return _Tile(whole(batches), config).links()

    candidates = materialize(
        map_tiles(
            tile_sketches, work=filter_by_sketch, schema=tile_sketches.schema.toDDL()
        )
    )
    return materialize(
        map_tiles(
            skew_aware_join(candidates, texts, ["node"]),
            work=verify_exact,
            schema="node bigint, other bigint",
        )
    )


class _Tile:
    """The members of one tile and their known component assignments."""

    def __init__(self, members: pa.RecordBatch, config: SimilarityConfig):
        self.members, self.likeness = members, config
        self.sizes = members["n_shingles"].to_numpy()
        self.groups = members["component"].to_numpy().copy()

    def hopeful_members(self) -> pa.RecordBatch:
        has_candidate = np.zeros(len(self.members), bool)
        for member, candidates in self._likely_partners():
            has_candidate[member] = has_candidate[candidates] = True
        return self.members.filter(has_candidate)

    def links(self) -> Iterator[Columns]:
        """Yield edges verified on the full shingle sets, one for each merge of two components."""
        nodes = self.members["node"].to_numpy()
        shingles, offsets = compute_shingle_sets(
            self.members["text"], self.likeness.words
        )
        distinct, codes = factorize(shingles)
        in_member = np.zeros(len(distinct), bool)
        for member, candidates in self._likely_partners():
            member_codes = codes[offsets[member] : offsets[member + 1]]
            sizes = self.sizes[candidates]
            in_member[member_codes] = True
            is_shared = in_member[codes[concat_ranges(offsets[candidates], sizes)]]
            in_member[member_codes] = False
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.likeness.percent * (len(member_codes) + sizes - overlap)
            ]
            if len(matches):
                merged_components, first_indices = np.unique(
                    self.groups[matches], return_index=True
                )
                self.groups[np.isin(self.groups, merged_components)] = self.groups[
                    member
                ]
                yield [
                    np.full(len(first_indices), nodes[member]),
                    nodes[matches[first_indices]],
                ]

    def _likely_partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left member with the right members of other components that pass the sketch filter.

        Pairs that match on an earlier band are skipped, because that band's tile handles them.
        """
        registers = from_binary_array(self.members["registers"], REGISTER_DTYPE)[
            0
        ].reshape(len(self.members), -1)
        sides = self.members["side"].to_numpy()
        band = self.members["band"][0].as_py()
        threshold = self.likeness.percent / 100
        num_registers = registers.shape[1]
        # Skip the likelihood for pairs whose count of equal registers is seven standard deviations below a match's.
        min_equal = num_registers * threshold - 7 * math.sqrt(
            num_registers * threshold * (1 - threshold)
        )
        is_pending = sides & RIGHT > 0
        for member in np.flatnonzero(sides & LEFT):
            is_pending[member] = False
            candidates = np.flatnonzero(
                is_pending & (self.groups != self.groups[member])
            )
            is_equal = registers[candidates] == registers[member]
            is_close = is_equal.sum(axis=1, dtype=np.uint16) >= min_equal
            if not is_close.any():
                continue
            equal_by_band = is_equal[is_close].reshape(
                -1, self.likeness.bands, self.likeness.band_registers
            )
            candidates = candidates[is_close][
                ~equal_by_band[:, :band].all(axis=2).any(axis=1)
            ]
            if not len(candidates):
                continue
            estimator = JaccardEstimator(
                registers[member],
                self.sizes[member],
                registers[candidates],
                self.sizes[candidates],
            )
            if len(candidates := candidates[estimator.may_reach(threshold)]):
                yield member, candidates
