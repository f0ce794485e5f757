"""Fitting a hierarchical Pitman-Yor language model (Teh, 2006) on every bigram of a corpus.

Each word is the context of a Chinese restaurant, whose customers are the words that follow it.
Every table there is a customer of one shared parent restaurant, whose own base is uniform over
the vocabulary and one unknown word. A Gibbs sweep is two shuffles:

1. Each stripe of the vocabulary adds up its words' tables, reseats them in the parent, and draws
   their readiness as contexts and their probability as dishes.
2. Given those, bigrams are independent, and each tile reseats its own.

A bigram that occurs once always has one table, so only repeated ones take part. Parcels and samples
therefore count *extra* tables, beyond the first. No count is pruned, and the model stays in tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import factorize, find_run_offsets
from evenbooks.llm.bigram_grid import TEXT_BYTES_PER_BLOCK, BigramGrid
from evenbooks.llm.parcels import (
    MESSAGE_SCHEMA,
    Message,
    ShuffleRouter,
    messages_to_columns,
    shuffle_messages,
    deserialize_arrays,
)
from evenbooks.llm.seating import sample_auxiliary_variables, sample_table_counts
from evenbooks.llm.tasks import Columns, select_id_and_text, low_memory_conf, map_texts
from evenbooks.sources.scratch import materialize, drop_working_tables
from evenbooks.sources.tables import union_all

# A tile with more tokens holds very frequent bigrams, and texts are scored against several copies of it.
MAX_TOKENS_PER_TILE = 8_000_000


class MessageKind(IntEnum):
    """What a parcel holds. A task meets them in this order."""

    WORDS = (
        auto()
    )  # a stripe's words, their counts, and their distinct followers and predecessors
    WORD_SAMPLE = (
        auto()
    )  # their extra tables in one sweep: as contexts, as dishes, and in the parent
    BIGRAMS = (
        auto()
    )  # a tile's contexts and words, each bigram's place in both, and its count
    BIGRAM_SAMPLE = auto()  # the extra tables of its repeated bigrams in one sweep
    REPEATS = auto()  # as BIGRAMS, for the repeated ones alone
    AS_CONTEXT = auto()  # between a tile and the stripe of its contexts
    AS_DISH = auto()  # between a tile and the stripe of its words
    TOTALS = auto()  # a few numbers for the application
    TEXT = auto()  # bigrams from a block of texts, or their scores


@dataclass(frozen=True)
class PitmanYorPrior:
    """The discount (between 0 and 1) and strength (above 0) of the context restaurants and of their parent."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.5
    parent_strength: float = 10.0

    def parent_pull(
        self, tables: np.ndarray | int, distinct_tokens: int
    ) -> np.ndarray | float:
        """The weight with which the parent opens a table for any one word, the unknown word included."""
        return (self.parent_strength + self.parent_discount * tables) / (
            distinct_tokens + 1
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """Counts and sampled seatings. ``parent_totals`` has the parent's customers and tables in each sample."""

    grid: BigramGrid
    prior: PitmanYorPrior
    stripes: DataFrame
    tiles: DataFrame
    tile_copies: dict[int, int]
    tokens: int
    distinct_tokens: int
    parent_totals: np.ndarray


def fit_pitman_yor(
    docs: DataFrame,
    prior: PitmanYorPrior = PitmanYorPrior(),
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
) -> PitmanYorModel:
    """Count all bigrams, run ``burn_in`` sweeps, and keep the seatings of ``samples`` more.

    Tokens are what stands between ASCII white space, with A to Z lower-cased, and one end per text.
    A null or empty text is the end alone, and repeated rows count each time. The seatings depend
    on the texts and the seed, and not on partitioning or retries.
    """
    docs = select_id_and_text(docs)
    with low_memory_conf(docs.sparkSession):
        grid = BigramGrid.for_corpus(docs)
        route = ShuffleRouter(MessageKind.TEXT, grid.tiles)

        def count_block(block: pa.RecordBatch) -> Columns:
            found = grid.count(block["text"], per_text=False)
            return messages_to_columns(
                route.send(found.tiles, (found.contexts, found.words, found.counts))
            )

        blocks = map_texts(
            docs.select("text"), count_block, MESSAGE_SCHEMA, TEXT_BYTES_PER_BLOCK
        )
        counted = materialize(
            shuffle_messages(
                route.relayed(blocks), grid.tiles, partial(_count_tile, grid)
            )
        )
        words = materialize(
            shuffle_messages(
                filter_by_kind(counted, MessageKind.WORDS), grid.stripes, _count_stripe
            )
        )
        tile_copies = {
            row.address: row.tag
            for row in filter_by_kind(counted, MessageKind.TOTALS).collect()
        }
        tokens, distinct_tokens = _sum_stripe_totals(words)

        stripes, tiles, parent_totals = (
            [filter_by_kind(words, MessageKind.WORDS)],
            [filter_by_kind(counted, MessageKind.BIGRAMS)],
            [],
        )
        seated, parent_tables, made = counted, distinct_tokens, [counted, words]
        for sweep in range(burn_in + samples):
            parent_pull = prior.parent_pull(parent_tables, distinct_tokens)
            to_stripes = filter_by_kind(words, MessageKind.WORDS).union(
                filter_by_kind(seated, MessageKind.AS_CONTEXT, MessageKind.AS_DISH)
            )
            step = _GibbsSweep(grid, prior, seed, sweep)
            drawn = materialize(
                shuffle_messages(
                    to_stripes, grid.stripes, partial(step.reseat_stripe, parent_pull)
                )
            )
            parent_customers, parent_tables = _sum_stripe_totals(drawn)
            to_tiles = filter_by_kind(counted, MessageKind.REPEATS).union(
                filter_by_kind(drawn, MessageKind.AS_CONTEXT, MessageKind.AS_DISH)
            )
            seated = materialize(
                shuffle_messages(
                    to_tiles, grid.tiles, partial(step.reseat_tile, parent_customers)
                )
            )
            if 0 < sweep <= burn_in:
                drop_working_tables(made.pop(), made.pop())
            made += [drawn, seated]
            if sweep >= burn_in:
                stripes.append(
                    filter_by_kind(drawn, MessageKind.WORD_SAMPLE).withColumn(
                        "tag", F.col("tag") - burn_in
                    )
                )
                tiles.append(filter_by_kind(seated, MessageKind.BIGRAM_SAMPLE))
                parent_totals.append((parent_customers, parent_tables))
        stripes, tiles = materialize(union_all(stripes)), materialize(union_all(tiles))
        drop_working_tables(*made)
    return PitmanYorModel(
        grid,
        prior,
        stripes,
        tiles,
        tile_copies,
        tokens,
        distinct_tokens,
        np.array(parent_totals),
    )


def filter_by_kind(parcels: DataFrame, *kinds: MessageKind) -> DataFrame:
    return parcels.filter(F.col("kind").isin(*map(int, kinds)))


def _sum_stripe_totals(from_stripes: DataFrame) -> list[int]:
    totals = (
        deserialize_arrays(row.body)[0]
        for row in filter_by_kind(from_stripes, MessageKind.TOTALS).collect()
    )
    return sum(totals, np.zeros(2, np.int64)).tolist()


def _sum_by_index(
    places: np.ndarray, values: np.ndarray | int, size: int
) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, places, values)
    return sums


def _merge_blocks(
    grid: BigramGrid, parcels: Iterator[Message]
) -> tuple[np.ndarray, ...]:
    """The arrays of a BIGRAMS parcel. These are a task's largest, so each step lets go of its input."""
    parts = list(zip(*(parcel.arrays for parcel in parcels)))

    def next_array() -> np.ndarray:
        return np.concatenate(parts.pop(0))

    contexts, cells = factorize(grid.decode(next_array()))
    words, columns = factorize(grid.decode(next_array()))
    cells *= len(words)
    cells += columns
    del columns
    counts = next_array()[np.argsort(cells)]
    cells.sort()
    starts = find_run_offsets(cells)[:-1]
    cells = cells[starts]
    counts = np.add.reduceat(counts, starts, dtype=np.int64)
    return (
        contexts,
        words,
        (cells // len(words)).astype(np.int32),
        (cells % len(words)).astype(np.int32),
        counts,
    )


def _count_tile(
    grid: BigramGrid, tile: int, parcels: Iterator[Message]
) -> Iterator[Message]:
    """Merge the blocks' counts, tell both stripes their words' totals, and seat each bigram at one table."""
    contexts, words, rows, columns, counts = _merge_blocks(grid, parcels)
    yield Message(
        tile, MessageKind.BIGRAMS, 0, (contexts, words, rows, columns, counts)
    )
    if (copies := -(-int(counts.sum()) // MAX_TOKENS_PER_TILE)) > 1:
        yield Message(tile, MessageKind.TOTALS, copies, ())

    context_stripe, word_stripe = grid.stripes_of(tile)
    nothing = np.zeros(len(contexts), np.int64)
    yield Message(
        context_stripe,
        MessageKind.WORDS,
        tile,
        (contexts, nothing, np.bincount(rows), nothing),
    )
    as_dish = (
        _sum_by_index(columns, counts, len(words)),
        np.zeros(len(words), np.int64),
        np.bincount(columns),
    )
    yield Message(word_stripe, MessageKind.WORDS, tile, (words, *as_dish))

    repeated = np.flatnonzero(counts > 1)
    contexts, rows = factorize(contexts[rows[repeated]])
    words, columns = factorize(words[columns[repeated]])
    repeats = Message(
        tile, MessageKind.REPEATS, 0, (contexts, words, rows, columns, counts[repeated])
    )
    yield repeats
    yield from _emit_table_counts(grid, repeats, np.zeros(len(repeated), np.int64))


def _count_stripe(stripe: int, parcels: Iterator[Message]) -> Iterator[Message]:
    """Merge the tiles' totals one parcel at a time, so that a task holds no more than the stripe's words."""
    words, totals = np.zeros(0, np.uint64), [np.zeros(0, np.int64)] * 3
    for parcel in parcels:
        more_words, *more = parcel.arrays
        words, places = np.unique(np.append(words, more_words), return_inverse=True)
        totals = [
            _sum_by_index(places, np.append(old, new), len(words))
            for old, new in zip(totals, more)
        ]
    yield Message(stripe, MessageKind.WORDS, 0, (words, *totals))
    yield Message(
        stripe, MessageKind.TOTALS, 0, (np.array([totals[0].sum(), len(words)]),)
    )


def _emit_table_counts(
    grid: BigramGrid, repeats: Message, extra: np.ndarray
) -> Iterator[Message]:
    contexts, words, rows, columns, _ = repeats.arrays
    context_stripe, word_stripe = grid.stripes_of(repeats.address)
    yield Message(
        context_stripe,
        MessageKind.AS_CONTEXT,
        repeats.address,
        (contexts, _sum_by_index(rows, extra, len(contexts))),
    )
    yield Message(
        word_stripe,
        MessageKind.AS_DISH,
        repeats.address,
        (words, _sum_by_index(columns, extra, len(words))),
    )


@dataclass(frozen=True)
class _GibbsSweep:
    grid: BigramGrid
    prior: PitmanYorPrior
    seed: int
    number: int

    def reseat_stripe(
        self, parent_pull: float, stripe: int, parcels: Iterator[Message]
    ) -> Iterator[Message]:
        """Answer each tile with its contexts' readiness, or its words' weights in the parent.

        The parent's own totals are sums over all words, and are taken as they were last counted.
        """
        prior = self.prior
        random = np.random.default_rng([self.seed, self.number, 0, stripe])
        words, _, followers, predecessors = next(parcels).arrays
        extra = {
            MessageKind.AS_CONTEXT: np.zeros(len(words), np.int64),
            MessageKind.AS_DISH: np.zeros(len(words), np.int64),
        }
        askers = []
        for _, kind, tile, (listed, tables) in parcels:
            places = np.searchsorted(words, listed)
            extra[kind][places] += tables
            askers.append((tile, kind, places.astype(np.int32)))
        customers = predecessors + extra[MessageKind.AS_DISH]
        tables = sample_table_counts(
            customers, np.full(len(words), parent_pull), prior.parent_discount, random
        )
        drawn = {
            MessageKind.AS_CONTEXT: sample_auxiliary_variables(
                followers + extra[MessageKind.AS_CONTEXT],
                prior.discount,
                prior.strength,
                random,
            ),
            MessageKind.AS_DISH: random.standard_gamma(
                customers - prior.parent_discount * tables
            )
            + parent_pull,
        }
        for tile, kind, places in askers:
            yield Message(tile, kind, 0, (drawn[kind][places].astype(np.float32),))
        yield Message(
            stripe, MessageKind.WORD_SAMPLE, self.number, (*extra.values(), tables - 1)
        )
        yield Message(
            stripe, MessageKind.TOTALS, 0, (np.array([customers.sum(), tables.sum()]),)
        )

    def reseat_tile(
        self, parent_customers: int, tile: int, parcels: Iterator[Message]
    ) -> Iterator[Message]:
        """Draw the tables of every repeated bigram, and report their sums to both stripes."""
        random = np.random.default_rng([self.seed, self.number, 1, tile])
        repeats, readiness, weights = parcels
        _, _, rows, columns, counts = repeats.arrays
        in_parent = weights.arrays[0].astype(np.float64) / (
            self.prior.parent_strength + parent_customers
        )
        extra = (
            sample_table_counts(
                counts,
                readiness.arrays[0][rows] * in_parent[columns],
                self.prior.discount,
                random,
            )
            - 1
        )
        yield Message(tile, MessageKind.BIGRAM_SAMPLE, self.number, (extra,))
        yield from _emit_table_counts(self.grid, repeats, extra)
