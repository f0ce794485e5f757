"""Shuffle NumPy arrays as compressed messages, for workloads with too many items to use one Spark row each.

A message is a row of ``address``, ``kind``, ``tag`` and ``body``. All messages with the same address
are processed by one task, sorted by kind and tag.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from evenbooks.llm.arrays import group_indices_by_label, find_run_offsets
from evenbooks.llm.tasks import Batches, Columns, map_groups

MESSAGE_SCHEMA = "address bigint, kind int, tag bigint, body binary"
# Maximum number of messages a task splits its items into, so messages stay large for any number of addresses.
FAN_OUT = 128
ITEMS_PER_SEND = 1 << 19

Arrays = Sequence[np.ndarray]


class Message(NamedTuple):
    address: int
    kind: int
    tag: int
    arrays: Arrays


def serialize_arrays(arrays: Arrays) -> bytes:
    """Compress 1-D arrays one byte plane at a time, so the high bytes of small values take almost no space."""
    encoded = [(array.dtype.str, *_encode_array(array)) for array in arrays]
    header = [
        (dtype, encoding, [(part.dtype.str, len(part)) for part in parts])
        for dtype, encoding, parts in encoded
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [compressor.compress(json.dumps(header).encode() + b"\n")]
    for part in (part for _, _, parts in encoded for part in parts):
        for plane in (
            np.ascontiguousarray(part).view(np.uint8).reshape(-1, part.itemsize).T
        ):
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def _encode_array(array: np.ndarray) -> tuple[str, list[np.ndarray]]:
    """Encode an array as ``runs`` (run-length), ``split`` (a minority of large values stored apart) or ``plain``."""
    array = _downcast(array)
    if array.dtype == np.uint64 and 2 * np.count_nonzero(
        is_large := array >= 1 << 24
    ) < len(array):
        return "split", [_downcast(np.where(is_large, 0, array + 1)), array[is_large]]
    if (
        array.itemsize > 1
        and 2 * np.count_nonzero(array[1:] == array[:-1]) > len(array)
        and array.dtype.kind != "f"
    ):
        offsets = find_run_offsets(array)
        return "runs", [array[offsets[:-1]], _downcast(np.diff(offsets))]
    return "plain", [array]


def _downcast(array: np.ndarray) -> np.ndarray:
    can_downcast = array.dtype.kind in "iu" and array.min(initial=0) >= 0
    return (
        array.astype(np.min_scalar_type(array.max(initial=0)), copy=False)
        if can_downcast
        else array
    )


def deserialize_arrays(body: bytes) -> Arrays:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(body)
    arrays, offset = [], data.index(b"\n") + 1
    for dtype, encoding, part_specs in json.loads(data[:offset]):
        parts = []
        for stored_dtype, count in part_specs:
            itemsize = np.dtype(stored_dtype).itemsize
            planes = np.frombuffer(data, np.uint8, itemsize * count, offset).reshape(
                itemsize, count
            )
            parts.append(np.stack(planes, axis=1).reshape(-1).view(stored_dtype))
            offset += planes.size
        array = parts[0].astype(dtype, copy=False)
        if encoding == "split":
            array = array - 1
            array[parts[0] == 0] = parts[1]
        arrays.append(np.repeat(array, parts[1]) if encoding == "runs" else array)
    return arrays


def messages_to_columns(messages: Iterable[Message]) -> Columns:
    """Serialize messages into the columns of :data:`MESSAGE_SCHEMA`."""
    rows = [
        (
            message.address,
            int(message.kind),
            message.tag,
            serialize_arrays(message.arrays),
        )
        for message in messages
    ]
    return [[row[column] for row in rows] for column in range(4)]


def opened(batches: Batches) -> Iterator[Message]:
    """Deserialize messages one at a time."""
    for batch in batches:
        for address, kind, tag, body in zip(*batch.columns):
            yield Message(
                address.as_py(),
                kind.as_py(),
                tag.as_py(),
                deserialize_arrays(body.as_py()),
            )


def shuffle_messages(
    messages: DataFrame,
    num_addresses: int,
    handler: Callable[[int, Iterator[Message]], Iterable[Message]],
) -> DataFrame:
    """Shuffle messages by address, apply ``handler`` to each group, and return the messages it emits."""

    def process_group(address: int, batches: Batches) -> Iterator[Columns]:
        return (
            messages_to_columns([message])
            for message in handler(address, opened(batches))
        )

    return map_groups(
        messages,
        "address",
        process_group,
        MESSAGE_SCHEMA,
        ["kind", "tag"],
        num_addresses,
    )


def coalesce_batches(batches: Iterable[Arrays]) -> Iterator[Arrays]:
    """Concatenate small batches so that all but the last have at least :data:`ITEMS_PER_SEND` items."""
    buffer, num_items = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_items := num_items + len(batch[0])) >= ITEMS_PER_SEND:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, num_items = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes items, each consisting of one value per array, to ``addresses`` destinations.

    Up to :data:`FAN_OUT` addresses need one shuffle. Each further factor of ``FAN_OUT`` adds a shuffle
    through relays, which repartition the items of an address range into narrower ranges.
    """

    kind: int
    addresses: int

    def send(self, destinations: np.ndarray, arrays: Arrays) -> Iterator[Message]:
        """Partition items into messages for the first hop to ``destinations``. Must be called inside a task."""
        return self._sort_out(self._widths()[0], destinations, arrays)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Run sent messages through any relay stages, so they are ready for :func:`shuffle_messages`."""
        max_width, *relay_widths = self._widths()
        for width in relay_widths:
            messages = shuffle_messages(
                messages, self.addresses + max_width, partial(self._relay, width)
            )
        return messages

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * FAN_OUT < self.addresses:
            widths.insert(0, widths[0] * FAN_OUT)
        return widths

    def _relay(
        self, width: int, _: int, messages: Iterator[Message]
    ) -> Iterator[Message]:
        for destinations, *arrays in coalesce_batches(
            message.arrays for message in messages
        ):
            yield from self._sort_out(width, destinations, arrays)

    def _sort_out(
        self, width: int, destinations: np.ndarray, arrays: Arrays
    ) -> Iterator[Message]:
        """Partition items by address range, each of which has one relay per address.

        The sender's partition id selects the relay, so task retries are deterministic.
        """
        relay = TaskContext.get().partitionId() % width
        payload = arrays if width == 1 else [destinations, *arrays]
        for range_id, indices in group_indices_by_label(destinations // width).items():
            yield Message(
                range_id * width + relay,
                self.kind,
                0,
                [array[indices] for array in payload],
            )
