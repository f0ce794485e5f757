"""Store token ids as raw binary shards, with a minimal perfect hash index from document key to location.

A store is a folder of little-endian files:

``shard-N.ids``
    Token ids only, 16 bits wide if the vocabulary allows and 32 otherwise. Read in order of N, the
    shards hold the documents in ascending order of ``doc_id``.
``shard-N.keys``
    The shard's keys in the same order: ``doc_id`` and ``copy``, which numbers the shard's rows that share an id.
``index-N.mph``
    One index partition: its pilots, then one slot per key with the fingerprint, shard, offset and length.
``manifest.json``
    The id type, the size of each shard and index partition, and how many copies of each shard's first
    ``doc_id`` are in earlier shards. It is written last, so its presence marks the store as complete.

Tasks access the files through ``pyarrow.fs``: a shared mount, HDFS or an object store. Writes are
idempotent, because a retried task writes the same bytes.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from evenbooks.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from evenbooks.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    get_bucket_index,
    find_pilots,
    get_slot_index,
)
from evenbooks.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    text_blocks,
    whole,
)
from evenbooks.llm.tokenizing import TOKEN_ID_DTYPE, DocumentTokenizer
from evenbooks.session import create_local_df
from evenbooks.sources.filesystem import FileSystem, create_in_task, open_on_executor
from evenbooks.sources.scratch import (
    broadcast_by_known_size,
    materialize,
    drop_working_tables,
)

KEY_DTYPE = np.dtype([("doc_id", "<i8"), ("copy", "<i8")])
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<i8"), ("length", "<u4")]
)
TOKENS_PER_READ = 1 << 20
# Range partitioning collects a sample of sort keys to the driver, so a key cannot hold the full text.
SORT_KEY_CHARACTERS = 32

_ENTRY_SCHEMA = "doc_id bigint, copy bigint, shard bigint, offset bigint, length bigint"


def _hash_keys(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Hash keys to 64 bits: the low half selects the index partition and the high half is the fingerprint.

    Distinct keys with ``copy`` 0 never collide.
    """
    return mix64(
        mix64(doc_ids.astype(np.uint64)) + copies.astype(np.uint64) * GOLDEN_GAMMA
    )


def _hash_row_keys(batch: pa.RecordBatch) -> np.ndarray:
    return _hash_keys(batch["doc_id"].to_numpy(), batch["copy"].to_numpy())


def _get_index_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return ((hashes & 0xFFFFFFFF) % num_partitions).astype(np.int64)


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    def add_partition_column(batches: Batches) -> Iterator[Columns]:
        return (
            [
                *batch.columns,
                _get_index_partition(_hash_row_keys(batch), num_partitions),
            ]
            for batch in batches
        )

    return map_batches(
        df,
        add_partition_column,
        ", ".join(f"{name} bigint" for name in [*df.columns, "part"]),
    )


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip_bytes: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, skip_bytes + int(start) * dtype.itemsize
        ),
        dtype,
    )


def _shard_path(folder: str, shard: int, suffix: str) -> str:
    return f"{folder}/shard-{shard:06d}.{suffix}"


def _index_path(folder: str, partition: int) -> str:
    return f"{folder}/index-{partition:06d}.mph"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed token store. Empty shards and index partitions have no files."""

    folder: str
    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]
    earlier_copies: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        with open_on_executor(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Look up one document's token ids without Spark, using three small reads regardless of store size.

        Returns None for an unknown key, barring a fingerprint collision (probability 1 in 2^32).
        """
        key_hash = _hash_keys(np.array([doc_id]), np.array([copy]))
        partition = int(_get_index_partition(key_hash, len(self.index_keys))[0])
        if not (num_slots := self.index_keys[partition]):
            return None
        with open_on_executor(_index_path(self.folder, partition)) as index_file:
            pilot = _read(
                index_file, PILOT_TYPE, get_bucket_index(key_hash, num_slots)[0], 1
            )
            pilot_bytes = bucket_count(num_slots) * PILOT_TYPE.itemsize
            (slot,) = _read(
                index_file,
                SLOT_DTYPE,
                get_slot_index(key_hash, pilot, num_slots)[0],
                1,
                pilot_bytes,
            )
        if slot["fingerprint"] != key_hash[0] >> 32:
            return None
        with open_on_executor(
            _shard_path(self.folder, slot["shard"], "ids")
        ) as shard_file:
            return _read(
                shard_file, np.dtype(self.id_type), slot["offset"], slot["length"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""

        def read_keys(batches: Batches) -> Iterator[Columns]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                if self.shard_tokens[shard]:
                    with open_on_executor(
                        _shard_path(self.folder, shard, "keys")
                    ) as file:
                        keys = np.frombuffer(file.read(), KEY_DTYPE)
                    doc_ids = keys["doc_id"].copy()
                    yield [
                        doc_ids,
                        keys["copy"]
                        + (doc_ids == doc_ids[0]) * self.earlier_copies[shard],
                    ]

        num_shards = len(self.shard_tokens)
        return map_batches(
            spark.range(num_shards, numPartitions=num_shards),
            read_keys,
            "doc_id bigint, copy bigint",
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up keys (``doc_id``, ``copy``) in bulk and read their token ids, using two shuffles of narrow rows.

        Adds ``start`` (the token count of all earlier documents), ``n_tokens`` and ``token_ids`` (little-endian
        unsigned 32-bit integers). Null and unknown keys are dropped; duplicate keys yield one row each.
        """
        valid_keys = keys_df.select(
            F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint")
        ).dropna()
        num_partitions = len(self.index_keys)
        num_shards = len(self.shard_tokens)
        entries_df = map_groups(
            _with_index_partition(valid_keys, num_partitions),
            "part",
            self._probe,
            _ENTRY_SCHEMA,
            tasks=num_partitions,
        )
        shard_starts = list(accumulate(self.shard_tokens, initial=0))

        def read_ids(shard: int, batches: Batches) -> Iterator[Columns]:
            with open_on_executor(_shard_path(self.folder, shard, "ids")) as shard_file:
                for group in chain.from_iterable(map(_group_adjacent_entries, batches)):
                    offsets, lengths = (
                        group["offset"].to_numpy(),
                        group["length"].to_numpy(),
                    )
                    span = _read(
                        shard_file,
                        np.dtype(self.id_type),
                        offsets[0],
                        offsets[-1] + lengths[-1] - offsets[0],
                    )
                    ids = [
                        span[start : start + length]
                        for start, length in zip(offsets - offsets[0], lengths)
                    ]
                    packed_ids = to_binary_array(
                        np.concatenate(ids, dtype=TOKEN_ID_DTYPE),
                        sizes_to_offsets(lengths),
                    )
                    yield [
                        group["doc_id"],
                        group["copy"],
                        shard_starts[shard] + offsets,
                        lengths,
                        packed_ids,
                    ]

        schema = "doc_id bigint, copy bigint, start bigint, n_tokens bigint, token_ids binary"
        return map_groups(
            entries_df, "shard", read_ids, schema, order=["offset"], tasks=num_shards
        )

    def _probe(self, partition: int, batches: Batches) -> Iterator[Columns]:
        if not (num_slots := self.index_keys[partition]):
            return
        with open_on_executor(_index_path(self.folder, partition)) as index_file:
            pilots = _read(index_file, PILOT_TYPE, 0, bucket_count(num_slots))
            slots = _read(index_file, SLOT_DTYPE, 0, num_slots, pilots.nbytes)
        for batch in batches:
            hashes = _hash_row_keys(batch)
            candidates = slots[
                get_slot_index(
                    hashes, pilots[get_bucket_index(hashes, num_slots)], num_slots
                )
            ]
            is_match = candidates["fingerprint"] == hashes >> 32
            locations = (
                candidates[field][is_match].astype(np.int64)
                for field in ("shard", "offset", "length")
            )
            yield [
                batch["doc_id"].filter(is_match),
                batch["copy"].filter(is_match),
                *locations,
            ]


def _group_adjacent_entries(entries: pa.RecordBatch) -> Batches:
    """Split entries sorted by offset into groups that can each be fetched with a single read."""
    bounds = find_run_offsets(entries["offset"].to_numpy() // TOKENS_PER_READ).tolist()
    return (entries[start:end] for start, end in zip(bounds, bounds[1:]))


def _partition_into_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Range-partition documents into one sorted partition per shard.

    A skewed id can span several shards, and identical rows are salted with their input partition id.
    """
    sort_keys = [
        "doc_id",
        F.substring("text", 1, SORT_KEY_CHARACTERS),
        F.xxhash64("text"),
    ]
    partitioned_df = docs.withColumn(
        "reader", F.spark_partition_id()
    ).repartitionByRange(num_shards, *sort_keys, "reader")
    return partitioned_df.sortWithinPartitions(*sort_keys).drop("reader")


def _compute_copy_offsets(shard_stats: Sequence[Row]) -> dict[int, int]:
    """Map each shard whose ``first_id`` also occurs in earlier shards to the number of those earlier copies."""
    copy_offsets = {}
    for previous, current in pairwise(shard_stats):
        if current.first_id == previous.last.doc_id:
            previous_offset = (
                copy_offsets.get(previous.shard, 0)
                if previous.first_id == current.first_id
                else 0
            )
            copy_offsets[current.shard] = previous_offset + previous.last.copy + 1
    return copy_offsets


def _renumber_copies_across_shards(
    entries: DataFrame, shard_stats: Sequence[Row], copy_offsets: dict[int, int]
) -> DataFrame:
    offset_rows = [
        (row.shard, row.first_id, copy_offsets[row.shard])
        for row in shard_stats
        if row.shard in copy_offsets
    ]
    offsets_df = create_local_df(
        entries.sparkSession, offset_rows, "shard bigint, doc_id bigint, earlier bigint"
    )
    joined_df = entries.join(
        broadcast_by_known_size(offsets_df, len(offset_rows)),
        ["shard", "doc_id"],
        "left",
    )
    return joined_df.withColumn("copy", F.expr("copy + coalesce(earlier, 0)")).select(
        *entries.columns
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    shard_text_bytes: int = 64 << 20,
    keys_per_index_part: int = 1_000_000,
) -> TokenStore:
    """Tokenize every document in full and write a store to ``folder``, which must be new or empty.

    A null or empty text is stored as just the EOS token. Rows with a duplicate ``doc_id`` are all stored,
    across multiple shards if needed, as copies 0, 1, ... ordered by text prefix and then by text hash.
    Rows with a null ``doc_id`` have no key and are dropped.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    folder = fs.resolve(folder)
    id_type = "<u2" if tokenizer.largest_id < 1 << 16 else "<u4"
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    num_rows, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = max(
        num_cores,
        math.ceil((text_bytes or 0) / shard_text_bytes),
        math.ceil(num_rows / keys_per_index_part),
    )
    num_partitions = max(num_cores, math.ceil(num_rows / keys_per_index_part))

    def write_shard(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        doc_ids = []
        lengths = []
        with create_in_task(_shard_path(folder, shard, "ids")) as shard_file:
            for block in chain.from_iterable(
                map(text_blocks, chain([first_batch], batches))
            ):
                ids, offsets = tokenizer.encode(block["text"])
                shard_file.write(ids.astype(id_type))
                doc_ids.append(block["doc_id"].to_numpy().copy())
                lengths.append(np.diff(offsets))
        doc_ids = np.concatenate(doc_ids)
        lengths = np.concatenate(lengths)
        run_lengths = np.diff(find_run_offsets(doc_ids))
        copies = concat_ranges(np.zeros_like(run_lengths), run_lengths)
        with create_in_task(_shard_path(folder, shard, "keys")) as file:
            file.write(np.rec.fromarrays([doc_ids, copies], KEY_DTYPE).tobytes())
        yield [
            doc_ids,
            copies,
            np.full(len(doc_ids), shard),
            sizes_to_offsets(lengths)[:-1],
            lengths,
        ]

    def write_index_partition(partition: int, batches: Batches) -> Iterator[Columns]:
        partition_entries = whole(batches)
        hashes = _hash_row_keys(partition_entries)
        slots = np.zeros(len(partition_entries), SLOT_DTYPE)
        pilots = find_pilots(hashes)
        slot_idx = get_slot_index(
            hashes, pilots[get_bucket_index(hashes, len(slots))], len(slots)
        )
        slots["fingerprint"][slot_idx] = hashes >> 32
        for field in ("shard", "offset", "length"):
            slots[field][slot_idx] = partition_entries[field].to_numpy()
        with create_in_task(_index_path(folder, partition)) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        yield [[partition], [len(slots)]]

    entries = materialize(
        map_batches(
            _partition_into_shards(docs, num_shards), write_shard, _ENTRY_SCHEMA
        )
    )
    key_range_aggs = (
        F.min("doc_id").alias("first_id"),
        F.max(F.struct("doc_id", "copy")).alias("last"),
    )
    shard_stats = sorted(
        entries.groupBy("shard")
        .agg(F.sum("length").alias("tokens"), *key_range_aggs)
        .collect()
    )
    token_counts = {row.shard: row.tokens for row in shard_stats}
    copy_offsets = _compute_copy_offsets(shard_stats)
    index_df = _with_index_partition(
        _renumber_copies_across_shards(entries, shard_stats, copy_offsets),
        num_partitions,
    )
    key_counts = dict(
        map_groups(
            index_df,
            "part",
            write_index_partition,
            "part int, keys bigint",
            tasks=num_partitions,
        ).collect()
    )
    drop_working_tables(entries)
    shard_ids = range(max(token_counts, default=0) + 1)
    manifest = {
        "id_type": id_type,
        "shard_tokens": [token_counts.get(shard, 0) for shard in shard_ids],
        "index_keys": [
            key_counts.get(partition, 0) for partition in range(num_partitions)
        ],
        "earlier_copies": [copy_offsets.get(shard, 0) for shard in shard_ids],
    }
    with create_in_task(f"{folder}/manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(folder)
