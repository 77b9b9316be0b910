"""Hash values of many documents, packed for the shuffle.

A value per word would make one shuffled row per word.  Instead each slice of documents makes one row
for every bucket of values, holding the ids of its documents, how many values each has there, and the
values themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PACKED = "bucket int, kind int, docs array<long>, counts array<int>, values array<long>"
#: With the upper half of each value only: enough to find candidates that are compared again.
PACKED_HALVES = PACKED.replace("values array<long>", "values array<int>")
REPLIES = "doc_id long, hits array<long>"


def bucket_count(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, so that partitions come out even."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def halves(values: np.ndarray) -> np.ndarray:
    """The upper 32 bits, which don't decide the bucket alone."""
    return values >> np.uint64(32)


def pack(kind: int, docs: np.ndarray, values: np.ndarray, n_buckets: int, halved: bool = False,
         by: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket that ``values`` (uint64) fall into; ``docs`` are their documents' ids.

    ``by`` holds other values that decide the bucket; equal values must have equal ones.
    """
    bucket = ((values if by is None else by) % np.uint64(n_buckets)).astype(np.uint16 if n_buckets < 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    bucket, docs, values = bucket[order], docs[order], values[order]
    new = np.ones(len(order), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (docs[1:] != docs[:-1])
    runs = np.flatnonzero(new)
    names, first = np.unique(bucket, return_index=True)
    ends = np.append(first[1:], len(order)) if len(order) else first
    run_ends = np.searchsorted(runs, ends)
    stored = halves(values).astype(np.uint32).view(np.int32) if halved else values.view(np.int64)
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(names.astype(np.int32)), "kind": pa.array(np.full(len(names), kind, np.int32)),
        "docs": _lists(run_ends, pa.array(docs[runs])),
        "counts": _lists(run_ends, pa.array(np.diff(np.append(runs, len(order))).astype(np.int32))),
        "values": _lists(ends, pa.array(stored))})


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Bucket, kind, document ids and values (uint64) of each packed row."""
    for batch in batches:
        buckets, kinds = batch["bucket"].to_pylist(), batch["kind"].to_pylist()
        for row, (bucket, kind) in enumerate(zip(buckets, kinds, strict=True)):
            docs, counts, values = (batch[c][row].values.to_numpy() for c in ("docs", "counts", "values"))
            yield bucket, kind, np.repeat(docs, counts), values.view(f"u{values.itemsize}").astype(np.uint64)


def reply(docs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row for each document with the values that concern it."""
    order = np.argsort(docs, kind="stable")
    ids, first = np.unique(docs[order], return_index=True)
    ends = np.append(first[1:], len(order)) if len(order) else first
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids.astype(np.int64)), "hits": _lists(ends, pa.array(values[order].view(np.int64)))})
