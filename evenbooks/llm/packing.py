"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each sequence takes the combination of remaining pieces with the least slack, found by subset-sum
dynamic programming on a bitset. Pieces of equal length are interchangeable, so planning needs only
the length histogram, which has at most ``capacity`` entries regardless of corpus size.
Spark then ranks the pieces of each length, and a piece's rank determines its sequence.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbooks.llm.arrays import to_binary_array, sizes_to_offsets, parent_indices
from evenbooks.llm.tasks import Columns, select_id_and_text, low_memory_conf, map_texts
from evenbooks.llm.tokenizing import DocumentTokenizer
from evenbooks.operators.ordered import range_partition, with_running_values_skewed
from evenbooks.session import create_local_df
from evenbooks.sources.scratch import materialize

# Packing patterns (piece counts by length), each with the number of bins that use it.
PackingPlan = list[tuple[Counter[int], int]]


def chunk_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize every row and split those longer than ``capacity``. Only the first piece may be shorter than that.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only the end
    token. Rows with a null or duplicate id are processed like any other.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = tokenizer.encode(batch["text"])
        sizes = np.diff(offsets)
        piece_offsets = sizes_to_offsets(-(-sizes // capacity))
        doc_idx = parent_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        ends = (sizes[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        starts = np.maximum(ends - capacity, 0)
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            starts,
            ends - starts,
            to_binary_array(token_ids, sizes_to_offsets(ends - starts)),
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_texts(select_id_and_text(docs), chunk_batch, schema)


def find_min_slack_bin(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that minimize slack, breaking ties in favor of longer pieces.

    Bit ``s`` of ``reachable[i]`` is set if pieces of the ``i`` shortest lengths can sum to ``s``.
    """
    lengths = sorted(length for length in available if length <= capacity)
    capacity_mask = (2 << capacity) - 1
    reachable = [1]
    for length in lengths:
        sums = reachable[-1]
        remaining = min(available[length], capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            sums |= (sums << batch_size * length) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        reachable.append(sums)
    pattern = Counter()
    target_sum = reachable.pop().bit_length() - 1
    for length, shorter_sums in zip(reversed(lengths), reversed(reachable)):
        for count in range(min(available[length], target_sum // length), 0, -1):
            if shorter_sums >> target_sum - count * length & 1:
                pattern[length] = count
                target_sum -= count * length
                break
    return pattern


def fill_bins(
    histogram: Mapping[int, int], capacity: int, num_seeds: int = 0
) -> PackingPlan:
    """Build a plan greedily, reusing each pattern because it stays the fullest until one of its lengths runs out.

    Each bin is first seeded ``num_seeds`` times with the longest piece that fits (Fleszar and Hindi,
    2002). This keeps early bins from using up the short pieces that later bins need.
    """
    available, plan = Counter(histogram), []
    while available:
        pattern, free_space = Counter(), capacity
        for _ in range(num_seeds):
            if seed_length := next(
                (
                    n
                    for n in range(free_space, 0, -1)
                    if available.get(n, 0) > pattern.get(n, 0)
                ),
                0,
            ):
                pattern[seed_length] += 1
                free_space -= seed_length
        pattern += find_min_slack_bin(
            {
                n: count - pattern[n]
                for n, count in available.items()
                if n <= free_space
            },
            free_space,
        )
        num_bins = min(available[length] // count for length, count in pattern.items())
        available -= {length: num_bins * count for length, count in pattern.items()}
        plan.append((pattern, num_bins))
    return plan


def plan_bins(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Try 0, 1 and 2 seeds per bin and return the plan with the fewest bins, since no setting is always best."""
    plans = (fill_bins(histogram, capacity, num_seeds) for num_seeds in range(3))
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def _iter_slot_assignments(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the length, rank range, pieces per bin, first bin and starting offset for each length in each pattern."""
    assigned, first_bin = Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + num_bins * count, count, first_bin, offset
            assigned[length] += num_bins * count
            offset += length * count
        first_bin += num_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are
    placed in order of id and piece, and duplicate rows are placed separately.
    """
    required_cols = (
        "doc_id",
        "piece",
        "length",
        F.monotonically_increasing_id().alias("_row"),
    )
    with low_memory_conf(pieces.sparkSession):
        indexed_pieces = materialize(
            pieces.drop("sequence_id", "offset").select(
                *required_cols, F.struct("*").alias("given")
            )
        )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slot_cols = (
        "length",
        "first_rank",
        "end_rank",
        "per_bin",
        "first_bin",
        "first_offset",
    )
    slots = create_local_df(
        pieces.sparkSession,
        _iter_slot_assignments(histogram, capacity),
        ", ".join(f"{n} bigint" for n in slot_cols),
    )

    # Lengths can be heavily skewed, so rank over range partitions instead of one window per length.
    order_cols = ["doc_id", "piece", "_row"]
    partitioned = range_partition(
        indexed_pieces.select("length", *order_cols, F.lit(1).alias("one")),
        ["length"],
        order_cols,
    )
    ranked = with_running_values_skewed(
        partitioned, ["length"], order_cols, sums={"rank": "one"}, latest={}
    )
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "_row",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )
    return indexed_pieces.join(assignments.hint("shuffle_hash"), "_row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
