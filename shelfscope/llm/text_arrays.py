"""Words and rolling hashes of many texts at once, as numpy arrays.

Functions here run inside Spark tasks on Arrow batches.  A batch is taken in slices of a few
megabytes, so memory stays bounded by the slice (or by one text, if that is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z become a-z; every other byte stays, so UTF-8 sequences are kept whole.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``most`` bytes together."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (null counts as empty)."""
    column = pa.compute.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray, kinds: np.ndarray | None = None):
    """Start and end of every run of bytes outside ``gap``, and each text's first word number.

    With ``kinds`` (a number for each byte), runs are also parted between bytes of kinds 0 and 1.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~gap[data]
    parted = ~(inside[1:] & inside[:-1])
    if kinds is not None:
        of = kinds[data]
        parted |= (of[1:] ^ of[:-1]) == 1
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= parted
    closes[:-1] &= parted
    borders = offsets[:-1][np.diff(offsets) > 0]
    opens[borders] = inside[borders]
    closes[borders[1:] - 1] = inside[borders[1:] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits are usable as hash bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power(len(data))
    codes = np.where(gap, np.uint64(0), _BYTE_CODES)
    return mix(np.add.reduceat(codes[data] * up, starts) * down[starts])


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` values, by its first position."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values of each span; spans may overlap."""
    up, down = _power(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, by its first position."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:len(values) - step], values[step:]), done + step
    return values


def rolling_minimum_place(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each run of ``width`` values stands (the first, if several do)."""
    place, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = values[:len(values) - step], values[step:]
        other = right < left
        place = np.where(other, place[step:], place[:len(place) - step])
        values, done = np.where(other, right, left), done + step
    return place


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, as input of ``rolling_hashes``."""
    return _BYTE_CODES[data]


def inside_texts(first: np.ndarray, width: int) -> np.ndarray:
    """Which positions begin a run of ``width`` elements that ends in the same text."""
    lengths = np.diff(first)
    place = np.arange(first[-1] - first[0]) - np.repeat(first[:-1] - first[0], lengths)
    return place + width <= np.repeat(lengths, lengths)


def covered(starts: np.ndarray, width, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``width`` elements beginning at ``starts``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps[:-1]) > 0


def join_kept(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts again from the bytes that ``keep`` marks."""
    counts = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(counts.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes())]).cast(pa.binary())
