"""Remove bytes covered by a long string that also starts anywhere else.

A suffix array of every position would hold far more than the corpus, so suffixes are
sorted where that can tell something.  In each stretch of ``width`` bytes the same
short string is singled out, the one with the least hash; neighbouring windows with the
same one form a run.  Windows can be equal only if their runs' short strings are.

1. Runs are compared whole.  A run that stands elsewhere as it is goes altogether, and
   one copy of it stands for all.  A run whose short string stands nowhere else stays.
2. For the rest, at the edges of repeated passages, every suffix is looked at.  Sampled
   splitters range-partition the suffixes by their leading bytes; a range that one
   leading string fills is split by what follows.  Each bucket is sorted on its own, by
   a hash of the first ``width`` bytes of each suffix, and neighbours are compared;
   equal suffixes always share a bucket, so none match across its boundaries.

Defined results: null and empty texts have no bytes; texts shorter than ``width`` keep
all; overlapping occurrences, also in one text, count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.repeats import ELSEWHERE, FIRST, bucket_count, recurring, unpack
from gaugewatch.llm.text_arrays import RangeHasher, slices, text_bytes

BUCKET_TEXT_BYTES = 64 << 20
# Texts whose suffixes are sampled for the splitters; these only balance the buckets.
SAMPLED_TEXTS = 2_000


class Runs:
    """Runs of neighbouring windows that single out the same short string."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.width = width
        self.raw, self.offsets = text_bytes(batch.column("text"))
        self.hasher = RangeHasher(self.raw)
        self.starts = self.lengths = self.text = np.zeros(0, np.int64)
        self.keys = np.zeros((0, 2), np.uint64)
        n = len(self.raw) - width + 1
        if n <= 0:
            return
        short = max(1, width // 6)
        at = np.arange(len(self.raw) - short + 1)
        least, place, size, reach = self.hasher(at, at + short), at.astype(np.int32), 1, width - short + 1
        values = least
        while size < reach:
            step = min(size, reach - size)
            later = least[step:] < least[:-step]
            place = np.where(later, place[step:], place[:-step])
            least = np.where(later, least[step:], least[:-step])
            size += step
        inside = np.zeros(n, bool)
        edges = np.zeros(n + 1, np.int64)
        long = np.diff(self.offsets) >= width
        np.add.at(edges, self.offsets[:-1][long], 1)
        np.add.at(edges, self.offsets[1:][long] - width + 1, -1)
        inside = np.cumsum(edges[:-1]) > 0
        new = inside.copy()
        new[1:] &= (place[1:n] != place[: n - 1]) | ~inside[:-1]
        text_start = self.offsets[:-1][long]
        new[text_start] = True
        self.starts = np.flatnonzero(new)
        breaks = np.flatnonzero(np.concatenate([new[1:] | ~inside[1:], [True]]) & inside)
        self.lengths = breaks - self.starts + 1
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1
        whole = self.hasher(self.starts, self.starts + self.lengths - 1 + width)
        self.keys = np.stack([values[place[self.starts]], whole], axis=1)

    def entries(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = self.keys.ravel()
        return np.repeat(self.text, 2), keys, ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)

    def flags(self, repeats: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Flags of each run's short string, and of the run as a whole."""
        text, _, bucket = self.entries(buckets)
        both = unpack(repeats, text, bucket).reshape(-1, 2)
        return both[:, 0], both[:, 1]

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and text of every window of the chosen runs."""
        starts, lengths = self.starts[chosen], self.lengths[chosen]
        before = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(starts - before, lengths)
        return at, np.repeat(self.text[chosen], lengths)

    def leading(self, at: np.ndarray) -> np.ndarray:
        """The first eight bytes of suffixes as numbers that sort like them."""
        lead = np.zeros(len(at), np.uint64)
        for k in range(min(8, self.width)):
            lead = (lead << np.uint64(8)) | self.raw[at + k]
        return lead


def _open_suffixes(runs: Runs, repeats: pa.Array, buckets: int, splitters: np.ndarray):
    """Entries for the windows that comparing whole runs did not settle, and one copy of those it did."""
    short, whole = runs.flags(repeats, buckets)
    chosen = ((short & ELSEWHERE) > 0) & (((whole & ELSEWHERE) == 0) | ((whole & FIRST) > 0))
    at, text = runs.suffixes(chosen)
    keys = runs.hasher(at, at + runs.width)
    lead = runs.leading(at)
    low, high = np.searchsorted(splitters, lead, "left"), np.searchsorted(splitters, lead, "right")
    bucket = low + ((keys >> np.uint64(20)) % (high - low + 1).astype(np.uint64)).astype(np.int64)
    return at, text, keys, bucket.astype(np.int32), (whole & ELSEWHERE) > 0


def _splitters(rows: DataFrame, width: int, ranges: int) -> np.ndarray:
    n = rows.count()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = Runs(batch, width)
            if len(runs.starts):
                lead = runs.leading(runs.starts[:: 1 + len(runs.starts) // 500])
                yield pa.RecordBatch.from_arrays([pa.array(lead.view(np.int64))], ["lead"])

    few = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * SAMPLED_TEXTS // max(n, 1))
    leads = np.array([r["lead"] for r in few.mapInArrow(sample, "lead long").collect()], np.int64).view(np.uint64)
    if not len(leads) or ranges == 1:
        return np.zeros(0, np.uint64)
    return np.sort(leads)[np.arange(1, ranges) * len(leads) // ranges]


def _cut(width: int, buckets: int, splitters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        for batch in slices(batches):
            runs = Runs(batch, width)
            at, text, _, bucket, whole = _open_suffixes(runs, batch.column("runs"), buckets, splitters)
            again = at[(unpack(batch.column("repeats"), text, bucket) & ELSEWHERE) > 0]
            edges = np.zeros(len(runs.raw) + 1, np.int64)
            np.add.at(edges, np.concatenate([again, runs.starts[whole]]), 1)
            np.add.at(edges, np.concatenate([again, (runs.starts + runs.lengths - 1)[whole]]) + width, -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows = []
            for a, b in zip(runs.offsets[:-1].tolist(), runs.offsets[1:].tolist()):
                mine = gone[a:b]
                spans = int(np.count_nonzero(mine[1:] & ~mine[:-1])) + int(b > a and mine[0])
                kept = runs.raw[a:b][~mine] if spans else runs.raw[a:b]
                rows.append((b - a, int(mine.sum()), spans, hashlib.sha256(kept.tobytes()).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c) for c in zip(*rows))], names)

    return run


def remove_repeated_strings(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the digest of the bytes kept."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    buckets = bucket_count(rows, BUCKET_TEXT_BYTES)
    compared = recurring(rows, lambda batch: Runs(batch, width).entries(buckets)).withColumnRenamed("repeats", "runs")
    splitters = _splitters(rows, width, 2 * buckets)

    def open_suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _open_suffixes(Runs(batch, width), batch.column("runs"), buckets, splitters)[1:4]

    settled = recurring(compared, open_suffixes)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return settled.mapInArrow(_cut(width, buckets, splitters), schema).withColumnRenamed("id", id_col)
