"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints that may be close meet in cells that share two of several bit blocks.  Inside a cell
they are compared bit-sliced: one integer holds the same bit of 64 fingerprints, counters for all 64
distances are kept as bit planes too, and comparisons whose distances are all too large are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.tables import stored, texts

ONE, ALL = np.uint64(1), ~np.uint64(0)
LANES = np.arange(64, dtype=np.uint64)
COMPARISONS = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits set in over half of the XXH64 hashes (seed 42) of a text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints, pa.int64())})

    docs = texts(docs)
    return docs.mapInArrow(run, docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def block_masks(max_bits: int) -> list[int]:
    """Masks of two bit blocks each; close fingerprints agree on at least one of them.

    Of ``max_bits + 2`` blocks, ``max_bits`` differing bits leave two untouched.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def _near(prints: np.ndarray, row: np.ndarray, block: np.ndarray, planes: np.ndarray, lanes: np.ndarray,
          max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare fingerprint ``row`` with the 64 of ``block``: pairs with near ones, and which these are."""
    size = (max_bits + 1).bit_length()
    # Counters begin so high that they overflow with the first bit too many.
    start = (1 << size) - 1 - max_bits
    counters = [np.full(len(row), ALL if start >> k & 1 else 0, np.uint64) for k in range(size)]
    over = ~lanes[block]
    value = prints[row]
    for bit in range(64):
        carry = planes[bit][block] ^ (np.uint64(0) - ((value >> np.uint64(bit)) & ONE))
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != ALL
            row, block, value, over = row[alive], block[alive], value[alive], over[alive]
            counters = [c[alive] for c in counters]
            if not len(row):
                break
    return row, block, ~over


def _smallest_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is connected with by the links (a, b)."""
    label = np.arange(size)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link_cells(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each cell; rows come sorted by cell.

    At most one link leaves each row, however many near ones it has.
    """
    n = len(cell)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(np.append(first, n))
    blocks_of = -(-sizes // 64)
    place = np.arange(n) - np.repeat(first, sizes)
    block_base = np.cumsum(blocks_of) - blocks_of
    own = np.repeat(block_base, sizes) + place // 64
    lane = (place % 64).astype(np.uint64)
    begins = np.flatnonzero(place % 64 == 0)
    planes = np.stack([np.bitwise_or.reduceat(((prints >> np.uint64(b)) & ONE) << lane, begins) for b in range(64)])
    lanes = np.bitwise_or.reduceat(ONE << lane, begins)

    # First inside each block of 64: who is connected with whom, as one word a row.
    near = np.zeros(n, np.uint64)
    for at in range(0, n, COMPARISONS):
        row = np.arange(at, min(n, at + COMPARISONS))
        row, _, found = _near(prints, row, own[row], planes, lanes, max_bits)
        near[row] = found
    linked = np.flatnonzero(near & (near - ONE))
    while len(linked):
        old = near[linked]
        for k in range(64):
            has = linked[(near[linked] >> np.uint64(k)) & ONE > 0]
            near[has] |= near[begins[own[has]] + k]
        if np.array_equal(old, near[linked]):
            break
    top = begins[own] + np.bitwise_count((near & (~near + ONE)) - ONE).astype(np.int64)
    a, b = [np.arange(n)], [top]

    # Then with the later blocks of the same cell: one link to each connected set there.
    later = np.repeat(block_base + blocks_of, sizes) - own - 1
    ends = np.cumsum(later)
    at = 0
    while at < n and later.any():
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COMPARISONS, side="right")))
        count = later[at:to]
        row = np.repeat(np.arange(at, to), count)
        block = own[row] + 1 + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        if len(row):
            row, block, found = _near(prints, row, block, planes, lanes, max_bits)
            while len(row):
                other = begins[block] + np.bitwise_count((found & (~found + ONE)) - ONE)
                a.append(row)
                b.append(top[other])
                found = found & ~near[other]
                row, block, found = row[found > 0], block[found > 0], found[found > 0]
        at = to
    label = _smallest_labels(n, np.concatenate(a), np.concatenate(b))
    rows = np.flatnonzero(label != np.arange(n))
    return prints[rows], prints[label[rows]]


def _whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cells, prints, held = [], [], 0
    for batch in batches:
        cells.append(batch["cell"].to_numpy())
        prints.append(batch["fingerprint"].to_numpy().view(np.uint64))
        held += batch.num_rows
        if held >= rows:
            cell, value = np.concatenate(cells), np.concatenate(prints)
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut:
                yield cell[:cut], value[:cut]
            cells, prints, held = [cell[cut:]], [value[cut:]], len(cell) - cut
    if held:
        yield np.concatenate(cells), np.concatenate(prints)


def near_links(prints: DataFrame, max_bits: int = 4, cell_rows: int = 8192) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values at ``max_bits`` or fewer bits.

    A cell of more than ``cell_rows`` fingerprints is cut into parts, and every two parts meet in a
    cell of their own, so that no task ever holds more than two parts of one cell.
    """
    masks = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m)))
                      for k, m in enumerate(block_masks(max_bits))))
    rows = prints.select("fingerprint", F.explode(masks).alias("cell"))
    shared = rows.groupBy("cell").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / cell_rows)
    part = F.pmod(F.xxhash64(F.col("fingerprint"), F.lit("part")), parts)
    met = F.when(parts == 1, F.array("cell")).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda k: F.xxhash64("cell", F.least(k, part), F.greatest(k, part))))
    cells = rows.join(shared, "cell").select("fingerprint", F.explode(met).alias("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, values in _whole_cells(batches):
            a, b = link_cells(cell, values, max_bits)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    The component is the smallest ``doc_id`` that is reachable over fingerprints at most ``max_bits``
    apart, itself included.  Null, empty and blank texts share the fingerprint zero.  Rows without an
    id belong to components too, but name none; a component of such rows alone has the id null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    joined = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each set of near-duplicates.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    others = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")
