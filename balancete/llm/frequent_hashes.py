"""Which 64-bit hashes occur often in a whole corpus, as one bit for each of ``BITS`` ranges of hashes.

Tasks sort their hashes and send each of ``BUCKETS`` ranges as compressed differences, about three bytes a hash. One range's
hashes meet in one group, which adds up their counts and sets its own part of the bits. Only the first 42 bits
of a hash count, and a bit stands for several hashes: a few more seem frequent, never fewer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 1 << 27
BUCKETS = 1 << 10
#: Hashes that a task gathers before it sorts and sends them.
GATHERED = 1 << 21
_OWN = BITS // BUCKETS


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> np.uint64(64 - 27)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 in compressed form, all their low bytes first."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4")[:, 0]


def _sent(gathered: list[np.ndarray]) -> pa.RecordBatch:
    found, counts = np.unique(np.concatenate(gathered) >> np.uint64(22), return_counts=True)
    cuts = np.searchsorted(found, np.arange(BUCKETS + 1, dtype=np.uint64) << np.uint64(32))
    low = (found & np.uint64(0xFFFFFFFF)).astype(np.int64)
    steps = np.diff(low, prepend=0)
    filled = np.flatnonzero(np.diff(cuts))
    steps[cuts[filled]] = low[cuts[filled]]
    parts = [slice(cuts[bucket], cuts[bucket + 1]) for bucket in filled]
    columns = filled.astype(np.int32), np.diff(cuts)[filled].astype(np.int32), [_packed(steps[x]) for x in parts], [_packed(counts[x]) for x in parts]
    return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), *(pa.array(x, pa.binary()) for x in columns[2:])], ["bucket", "size", "steps", "counts"])


def frequent_hashes(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: tuple[int, ...]) -> list[np.ndarray]:
    """For each number in ``least``, bits that tell which of the ``hashes`` of ``rows`` occur at least so often."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for found in hashes(batches):
            gathered.append(found)
            held += len(found)
            if held >= GATHERED:
                yield _sent(gathered)
                gathered, held = [], 0
        if held:
            yield _sent(gathered)

    def add_up(group: pa.Table) -> pa.Table:
        sizes = group.column("size").to_pylist()
        steps, counts = ([_unpacked(data, size) for data, size in zip(group.column(name).to_pylist(), sizes, strict=True)] for name in ("steps", "counts"))
        found = np.concatenate([np.cumsum(x, dtype=np.int64) for x in steps])
        order = np.argsort(found, kind="stable")
        found, counts = found[order], np.concatenate(counts)[order].astype(np.int64)
        first = np.flatnonzero(np.diff(found, prepend=-1))
        totals = np.add.reduceat(counts, first)
        parts = []
        for number in least:
            own = np.zeros(_OWN, dtype=bool)
            own[found[first[totals >= number]] >> 15] = True
            parts.append(pa.compress(np.packbits(own, bitorder="little").tobytes(), codec="zstd", asbytes=True))
        return pa.table({"bucket": group.column("bucket")[:1], "bits": pa.array([parts], pa.list_(pa.binary()))})

    sent = rows.mapInArrow(send, "bucket int, size int, steps binary, counts binary")
    found = sent.groupBy("bucket").applyInArrow(add_up, "bucket int, bits array<binary>").toArrow()  # at most BUCKETS rows
    out = [np.zeros((BUCKETS, _OWN // 8), dtype=np.uint8) for _ in least]
    # One bucket's bits are unpacked at a time, so that the driver holds all of them only once.
    for bucket, parts in zip(found.column("bucket"), found.column("bits"), strict=True):
        for bits, part in zip(out, parts, strict=True):
            bits[bucket.as_py()] = np.frombuffer(pa.decompress(part.as_py(), _OWN // 8, codec="zstd"), dtype=np.uint8)
    return [bits.ravel() for bits in out]
