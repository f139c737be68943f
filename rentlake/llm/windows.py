"""Shuffle word windows in packed blocks. There is one window per corpus word, too many to store one per row."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentlake.llm.arrays import to_binary_array, flatten_bytes, run_offsets

PACKED_WINDOWS_SCHEMA = "part bigint, names binary, halves binary, places binary"
_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("later", "?")])


class Windows(NamedTuple):
    """A columnar batch of windows. `name` is the content hash; `later` flags known duplicates of an earlier window.

    The optional `half` is the hash of the window's first half, used to guard against collisions on `name`.
    """

    doc_id: np.ndarray
    start: np.ndarray
    later: np.ndarray
    name: np.ndarray
    half: np.ndarray | None = None

    @property
    def contents(self) -> list[np.ndarray]:
        return [self.name] if self.half is None else [self.name, self.half]

    def take(self, rows: np.ndarray) -> "Windows":
        return Windows(*(None if column is None else column[rows] for column in self))


@dataclass(frozen=True)
class WindowPartitioner:
    """Distributes windows over `parts` evenly sized partitions, co-locating those with the same hash key.

    With very many partitions, each block would hold a single window. In that case the shuffle runs in several
    stages over progressively finer key ranges, so that no task emits many more than `max_parcels` blocks.
    """

    key_of: Callable[[Windows], np.ndarray]
    parts: int
    max_parcels: int

    def send(self, windows: Windows, stage: int = 1) -> pa.RecordBatch:
        """Pack the windows into one block per key range. Coarse ranges are salted across several partitions."""
        n_ranges = math.ceil(self.parts ** (stage / self._hops))
        keys = self.key_of(windows)
        n_salts = -(-self.parts // n_ranges)
        range_ids = ((keys >> 32) * np.uint64(n_ranges) >> 32).astype(
            np.min_scalar_type(n_ranges)
        )
        order = np.argsort(range_ids, kind="stable")
        offsets = run_offsets(range_ids[order])
        partition_ids = (
            range_ids[order[offsets[:-1]]].astype(np.int64) * n_salts
            + int(keys.sum()) % n_salts
        )
        return _pack_windows(partition_ids, windows.take(order), offsets)

    def deliver(
        self, blocks: DataFrame, func: Callable[[Windows], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle the blocks produced by `send` and apply `func` to each partition's windows."""
        for stage in range(2, self._hops + 1):
            blocks = _apply_per_partition(
                blocks,
                lambda windows, stage=stage: self.send(windows, stage),
                PACKED_WINDOWS_SCHEMA,
            )
        return _apply_per_partition(blocks, func, schema)

    @property
    def _hops(self) -> int:
        return max(1, math.ceil(math.log(self.parts, self.max_parcels)))


def _apply_per_partition(
    blocks: DataFrame, func: Callable[[Windows], pa.RecordBatch], schema: str
) -> DataFrame:
    return blocks.groupBy("part").applyInArrow(
        lambda table: pa.table(func(_unpack_windows(table))), schema
    )


def _pack_windows(
    partition_ids: np.ndarray, windows: Windows, offsets: np.ndarray
) -> pa.RecordBatch:
    """Serialize windows into blocks. Hashes are incompressible, but positions compress well once byte-transposed."""
    positions = np.rec.fromarrays(
        [windows.doc_id, windows.start, windows.later], _POSITION_DTYPE
    )
    raw = np.asarray(positions).view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize)
    compressed = [
        pa.compress(raw[start:end].T.copy(), "zstd", asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "part": partition_ids,
            "names": to_binary_array(windows.name, offsets),
            "halves": (
                pa.nulls(len(partition_ids), pa.binary())
                if windows.half is None
                else to_binary_array(windows.half, offsets)
            ),
            "places": pa.array(compressed, pa.binary()),
        }
    )


def _unpack_windows(blocks: pa.Table) -> Windows:
    hash_bytes, byte_offsets = flatten_bytes(blocks["names"].combine_chunks())
    half_hashes = (
        None
        if blocks["halves"].null_count
        else flatten_bytes(blocks["halves"].combine_chunks())[0].view("<u8")
    )
    raw = np.empty((len(hash_bytes) // 8, _POSITION_DTYPE.itemsize), np.uint8)
    for (start, end), compressed in zip(pairwise(byte_offsets // 8), blocks["places"]):
        byte_planes = pa.decompress(compressed.as_buffer(), raw[start:end].size, "zstd")
        raw[start:end] = (
            np.frombuffer(byte_planes, np.uint8).reshape(_POSITION_DTYPE.itemsize, -1).T
        )
    positions = raw.reshape(-1).view(_POSITION_DTYPE)
    return Windows(
        *(positions[field].copy() for field in _POSITION_DTYPE.names),
        hash_bytes.view("<u8"),
        half_hashes
    )
