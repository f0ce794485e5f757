"""Score texts with a fitted Pitman-Yor model.

The model grows with the number of bigrams in the corpus, so it is never broadcast. Instead, each text's
distinct bigrams are shuffled to their tiles, which return one partial sum per text and tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import find_sorted_indices, find_run_offsets
from evenbooks.llm.bigram_grid import (
    BOUNDARY_TOKEN,
    TEXT_BYTES_PER_BLOCK,
    TEXT_BYTES_PER_TILE,
    BigramGrid,
)
from evenbooks.llm.parcels import (
    MESSAGE_SCHEMA,
    Arrays,
    Message,
    ShuffleRouter,
    messages_to_columns,
    shuffle_messages,
    coalesce_batches,
    opened,
)
from evenbooks.llm.pitman_yor import MessageKind, PitmanYorModel, PitmanYorPrior
from evenbooks.llm.tasks import (
    ROW_BYTES,
    Batches,
    Columns,
    select_id_and_text,
    low_memory_conf,
    map_groups,
    map_texts,
)
from evenbooks.session import create_local_df
from evenbooks.sources.scratch import materialize

# Log probabilities are summed in fixed point at this resolution, so results are independent of summation order.
LOG_PROB_RESOLUTION = 2.0**-30

_SUM_COLUMNS = ("ends", "n_tokens", "n_known", "base_cost", "cost")


def score_texts(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the text's log10 probability, with each token's probability averaged over the sampled
    seating arrangements. ``base_score`` is the same under an add-one unigram baseline. ``n_known`` counts
    the tokens seen in training. Duplicate rows are preserved. A null or empty text is scored as just the
    end token. A model with no training texts has only the unknown word in its vocabulary, and scores 0.
    """
    spark, grid = docs.sparkSession, model.grid
    # A text hash distinguishes rows that share an id. Duplicates are summed, then divided by their end token count.
    docs = select_id_and_text(docs).selectExpr(
        "*", "coalesce(doc_id, 0) AS id", "hash(doc_id, text) AS variant"
    )
    doc_keys = materialize(
        docs.selectExpr(
            "doc_id", "id", "variant", f"octet_length(text) + {ROW_BYTES} AS bytes"
        )
    )
    num_partitions = math.ceil(
        (doc_keys.agg(F.sum("bytes")).first()[0] or 1) / TEXT_BYTES_PER_TILE
    )
    reducer_router = ShuffleRouter(
        MessageKind.TEXT, max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    # Replicate all tiles if the input is larger than the grid was sized for. Hot tiles get extra replicas.
    base_copies = max(num_partitions // grid.tiles, 1)
    copies = np.full(grid.tiles, base_copies, np.int32)
    copies[list(model.tile_copies)] *= np.array(
        list(model.tile_copies.values()), np.int32
    )
    tile_router = ShuffleRouter(MessageKind.TEXT, grid.tiles * int(copies.max()))

    build_requests = partial(_build_tile_requests, grid, copies, tile_router)
    requests = tile_router.relayed(
        map_texts(
            docs.drop("doc_id"), build_requests, MESSAGE_SCHEMA, TEXT_BYTES_PER_BLOCK
        )
    )
    scorer = _Scorer(
        grid,
        model.prior,
        model.tokens,
        model.distinct_tokens,
        model.parent_totals,
        reducer_router,
    )
    partial_sums = shuffle_messages(
        _build_model_messages(model, base_copies).union(requests),
        int(copies.sum()),
        scorer.score_tile,
    )
    schema = "id bigint, variant int, " + ", ".join(
        f"{name} bigint" for name in _SUM_COLUMNS
    )
    sums = map_groups(
        reducer_router.relayed(partial_sums),
        "address",
        _sum_partial_scores,
        schema,
        tasks=reducer_router.addresses,
    )
    with low_memory_conf(spark):
        sums = materialize(sums)
    scored = doc_keys.join(sums, ["id", "variant"]).selectExpr(
        "doc_id",
        "n_tokens DIV ends AS n_tokens",
        "n_known DIV ends AS n_known",
        f"-base_cost DIV ends * {LOG_PROB_RESOLUTION!r}D AS base_score",
        f"-cost DIV ends * {LOG_PROB_RESOLUTION!r}D AS score",
    )
    return scored.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def _build_model_messages(model: PitmanYorModel, base_copies: int) -> DataFrame:
    """Address each tile's messages, and those of its two stripes, to every replica of the tile.

    Stripe messages are retagged as ``sample * num_stripes + stripe``.
    """
    num_stripes = model.grid.stripes
    num_tiles = model.grid.tiles
    row_tiles = f"sequence(address * {num_stripes}, (address + 1) * {num_stripes} - 1)"
    column_tiles = f"sequence(address, {num_tiles - 1}, {num_stripes})"
    stripe_messages = model.stripes.selectExpr(
        f"explode(array_union({row_tiles}, {column_tiles})) AS tile",
        "kind",
        f"tag * {num_stripes} + address",
        "body",
    )
    hot_tiles = create_local_df(
        model.tiles.sparkSession,
        model.tile_copies.items(),
        "address bigint, copies bigint",
    )
    last_address = f"address + (coalesce(copies, 1) * {base_copies} - 1) * {num_tiles}"
    return (
        model.tiles.union(stripe_messages)
        .join(F.broadcast(hot_tiles), "address", "left")
        .selectExpr(
            f"explode(sequence(address, {last_address}, {num_tiles})) AS address",
            "kind",
            "tag",
            "body",
        )
    )


def _build_tile_requests(
    grid: BigramGrid, copies: np.ndarray, route: ShuffleRouter, block: pa.RecordBatch
) -> Columns:
    bigrams = grid.count(block["text"], per_text=True)
    ids, variants = (
        block[name].to_numpy()[bigrams.texts] for name in ("id", "variant")
    )
    addresses = (
        bigrams.tiles + (variants % copies[bigrams.tiles]).astype(np.int64) * grid.tiles
    )
    return messages_to_columns(
        route.send(
            addresses, (ids, variants, bigrams.contexts, bigrams.words, bigrams.counts)
        )
    )


def _sum_partial_scores(_: int, batches: Batches) -> Iterator[Columns]:
    partial_sums = [
        pa.record_batch(list(message.arrays), ["id", "variant", *_SUM_COLUMNS])
        for message in opened(batches)
    ]
    grouped = pa.Table.from_batches(partial_sums).group_by(
        ["id", "variant"], use_threads=False
    )
    sums = grouped.aggregate([(name, "sum") for name in _SUM_COLUMNS])
    yield [
        sums[name].combine_chunks()
        for name in ("id", "variant", *(f"{name}_sum" for name in _SUM_COLUMNS))
    ]


@dataclass(frozen=True)
class _Scorer:
    """Scores tiles, holding only the model state that is small enough to serialize with each task."""

    grid: BigramGrid
    prior: PitmanYorPrior
    tokens: int
    distinct_tokens: int
    parent_totals: np.ndarray
    to_adders: ShuffleRouter

    def score_tile(
        self, address: int, messages: Iterator[Message]
    ) -> Iterator[Message]:
        for sums in coalesce_batches(
            self._partial_sums(_TileModel(self, address % self.grid.tiles), messages)
        ):
            yield from self.to_adders.send(sums[1] % self.to_adders.addresses, sums)

    def _partial_sums(
        self, tile_model: "_TileModel", messages: Iterator[Message]
    ) -> Iterator[Arrays]:
        """Yield each text's id, variant and :data:`_SUM_COLUMNS` totals over the bigrams in this tile."""
        for _, kind, tag, arrays in messages:
            if kind != MessageKind.TEXT:
                tile_model.take_in(kind, tag, arrays)
                continue
            ids, variants, contexts, words, counts = arrays
            train_counts, model_prob = tile_model.predict(
                self.grid.decode(contexts), words := self.grid.decode(words)
            )
            base_prob = (train_counts + 1) / (self.tokens + self.distinct_tokens + 1)
            costs = (
                np.rint(np.log10(prob) / -LOG_PROB_RESOLUTION).astype(np.int64)
                for prob in (base_prob, model_prob)
            )
            starts = np.union1d(find_run_offsets(ids), find_run_offsets(variants))[:-1]
            token_metrics = (words == BOUNDARY_TOKEN, 1, train_counts > 0, *costs)
            yield ids[starts], variants[starts], *(
                np.add.reduceat(counts * metric, starts) for metric in token_metrics
            )


class _TileModel:
    """Predicts bigram probabilities for one tile. Arrays have a sentinel at index -1 for items unseen in training.

    For one sample, P(word | context) = (count - discount * tables + opening * P(word)) / (strength + customers),
    where ``opening``, the backoff weight, is the strength plus the discount times the context's table count.
    """

    def __init__(self, scorer: _Scorer, tile_id: int):
        self._prior = scorer.prior
        self._stripes = scorer.grid.stripes
        self._context_stripe, self._word_stripe = scorer.grid.stripes_of(tile_id)
        customers, tables = scorer.parent_totals.T
        self._parent_room = self._prior.parent_strength + customers
        self._uniform = self._prior.parent_pull(tables, scorer.distinct_tokens)
        empty_words = np.zeros(0, np.uint64)
        empty_ints = np.zeros(0, np.int64)
        self._start_contexts(empty_words, empty_ints, empty_ints)
        self._start_words(empty_words, empty_ints, empty_ints)
        self._cells, self._own = empty_ints, np.zeros(1)

    def take_in(self, kind: int, tag: int, arrays: tuple[np.ndarray, ...]) -> None:
        """Load one model message, keeping only the state needed for prediction."""
        prior, (sample, stripe) = self._prior, divmod(tag, self._stripes)
        if kind == MessageKind.WORDS:
            words, counts, successors, predecessors = arrays
            if stripe == self._context_stripe:
                self._start_contexts(words, counts, successors)
            if stripe == self._word_stripe:
                self._start_words(words, counts, predecessors)
        elif kind == MessageKind.WORD_SAMPLE:
            extra_context_tables, extra_word_tables, extra_parent_tables = arrays
            if stripe == self._context_stripe:
                self._opening[:-1, sample] += prior.discount * extra_context_tables
            if stripe == self._word_stripe:
                count_delta = (
                    extra_word_tables - prior.parent_discount * extra_parent_tables
                )
                self._in_parent[:-1, sample] += count_delta / self._parent_room[sample]
        elif kind == MessageKind.BIGRAMS:
            contexts, words, rows, columns, counts = arrays
            self._cells = self._first_cell(
                find_sorted_indices(self._contexts, contexts)
            )[rows]
            self._cells += find_sorted_indices(self._words, words)[columns]
            self._own, self._repeated = np.append(
                counts - prior.discount, 0
            ), np.flatnonzero(counts > 1)
        else:
            self._own[self._repeated] -= prior.discount * arrays[0] / len(self._uniform)

    def _start_contexts(
        self, contexts: np.ndarray, counts: np.ndarray, successors: np.ndarray
    ) -> None:
        """Initialize every sample with one table per successor. Sample messages add the extra tables."""
        self._contexts, self._room = contexts, self._prior.strength + np.append(
            counts, 0
        )
        backoff_weight = self._prior.strength + self._prior.discount * np.append(
            successors, 0
        )
        self._opening = np.repeat(backoff_weight[:, None], len(self._uniform), axis=1)

    def _start_words(
        self, words: np.ndarray, counts: np.ndarray, predecessors: np.ndarray
    ) -> None:
        """Initialize each word with one parent table and one customer per predecessor. Sample messages add the rest."""
        self._words, self._counts = words, np.append(counts, 0)
        self._in_parent = (
            np.append(predecessors - self._prior.parent_discount, 0)[:, None]
            + self._uniform
        )
        self._in_parent /= self._parent_room

    def _first_cell(self, rows: np.ndarray) -> np.ndarray:
        return rows * (len(self._words) + 1)

    def predict(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's training count and its probability given its context, averaged over the samples."""
        rows = find_sorted_indices(self._contexts, contexts)
        columns = find_sorted_indices(self._words, words)
        discounted_counts = self._own[
            find_sorted_indices(self._cells, self._first_cell(rows) + columns)
        ]
        backoff_mass = np.einsum(
            "ij,ij->i",
            self._opening.take(rows, axis=0),
            self._in_parent.take(columns, axis=0),
        )
        return (
            self._counts[columns],
            (discounted_counts + backoff_mass / len(self._uniform)) / self._room[rows],
        )
