"""Find keys that recur across a whole corpus, for keys too many to be rows.

Every text yields a sequence of entries: 64-bit keys, each with a bucket.  A task
packs the keys of its texts into one row per bucket, so the shuffle moves eight bytes
a key.  Each bucket is sorted on its own, neighbours are compared, and what comes back
is a byte of flags for each entry of the texts that have any.

Rows may share an id: flags belong to an id and a text, and equal rows have theirs in
common, each entry with what any of the rows got.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.staging import staged
from gaugewatch.llm.text_arrays import slices

# Flags: the key stands elsewhere too; this entry is the first of them; a text with a smaller id has it.
ELSEWHERE, FIRST, EARLIER = 1, 2, 4

# Buckets made of any input, so that small ones also use many cores.
LEAST_BUCKETS = 32

# (batch) -> per entry its text's index, ascending; its key; its bucket.
Entries = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]



def _pack(entries: Entries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, hashes = batch.column("id").to_numpy(), batch.column("text_hash").to_numpy()
            text, key, bucket = entries(batch)
            order = np.argsort(bucket, kind="stable")
            text, key, bucket = text[order], key[order], bucket[order]
            edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else [0]
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                new = np.concatenate([[0], np.flatnonzero(np.diff(text[a:b])) + 1, [b - a]])
                mine = text[a:b][new[:-1]]
                rows.append((int(bucket[a]), ids[mine].tobytes(), hashes[mine].tobytes(), np.diff(new).astype(np.int32).tobytes(), key[a:b].tobytes()))
            if rows:
                buckets, *packed = zip(*rows)
                columns = [pa.array(buckets, pa.int32()), *map(pa.array, packed)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "ids", "hashes", "counts", "keys"])

    return run


def _compare(table: pa.Table) -> pa.Table:
    """One bucket: sort all entries by key, then text and place, and compare neighbours."""
    joined = lambda c, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(c)])
    ids, counts, keys = joined("ids", np.int64), joined("counts", np.int32), joined("keys", np.uint64)
    hashes = joined("hashes", np.int64)
    by_id = np.argsort(ids, kind="stable")
    starts = np.concatenate([[0], np.cumsum(counts)])
    if (by_id[1:] < by_id[:-1]).any():
        counts_sorted = counts[by_id]
        shift = starts[:-1][by_id] - np.concatenate([[0], np.cumsum(counts_sorted)[:-1]])
        keys = keys[np.arange(len(keys)) + np.repeat(shift, counts_sorted)]
        ids, hashes, counts = ids[by_id], hashes[by_id], counts_sorted
        starts = np.concatenate([[0], np.cumsum(counts)])
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    again = np.concatenate([~new[1:], [False]])
    del ranked
    text = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[order]
    first = text[new][np.cumsum(new) - 1]
    flags = np.zeros(len(keys), np.uint8)
    flags[order] = np.where(~new | again, ELSEWHERE, 0) | np.where(new & again, FIRST, 0) | np.where(ids[text] != ids[first], EARLIER, 0)
    del order, text, first
    some = np.add.reduceat(flags, starts[:-1], dtype=np.int64) > 0
    found: dict[tuple[int, int], np.ndarray] = {}
    for i in np.flatnonzero(some).tolist():
        row, mine = (int(ids[i]), int(hashes[i])), flags[starts[i] : starts[i + 1]]
        found[row] = found[row] | mine if row in found else mine
    i, h = zip(*found) if found else ((), ())
    bucket = np.full(len(found), table.column("bucket")[0].as_py(), np.int32)
    data = pa.array([f.tobytes() for f in found.values()], pa.binary())
    return pa.table({"id": pa.array(i, pa.int64()), "text_hash": pa.array(h, pa.int64()), "bucket": bucket, "flags": data})


def recurring(rows: DataFrame, entries: Entries) -> DataFrame:
    """``rows`` (id, text, and what ``entries`` reads) with ``repeats``: flags by bucket, for ``unpack``."""
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    packed = rows.mapInArrow(_pack(entries), "bucket int, ids binary, hashes binary, counts binary, keys binary")
    flagged = packed.groupBy("bucket").applyInArrow(_compare, "id long, text_hash long, bucket int, flags binary")
    per_text = flagged.groupBy("id", "text_hash").agg(F.collect_list(F.struct("bucket", "flags")).alias("repeats"))
    return rows.join(staged(per_text, "recurring_keys"), ["id", "text_hash"], "left").drop("text_hash")


def unpack(repeats: pa.Array, text: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The flags of each entry of a batch, whose entries are made again as they were packed."""
    flags = np.zeros(len(text), np.uint8)
    first = np.searchsorted(text, np.arange(len(repeats) + 1))
    for i, found in enumerate(repeats.to_pylist()):
        if found:
            mine = bucket[first[i] : first[i + 1]]
            order = np.argsort(mine, kind="stable")
            ranked = mine[order]
            for part in found:
                a = np.searchsorted(ranked, part["bucket"])
                data = np.frombuffer(part["flags"], np.uint8)
                flags[first[i] + order[a : a + len(data)]] = data
    return flags


def bucket_count(rows: DataFrame, text_bytes: int) -> int:
    """Buckets for one per ``text_bytes`` of text, LEAST_BUCKETS at least."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BUCKETS, -(-size // text_bytes))
