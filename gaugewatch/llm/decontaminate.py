"""Documents that hold benchmark passages, also where a few words were changed.

Word sequences are embedded so that edit distance becomes Hamming distance (the
random walk of Chakraborty, Goldenberg and Koucky): a walk writes the word it
stands on at every step, and moves on or stays by a random bit that depends on the
step and the word.  Two windows a few edits apart write mostly the same words.
Sampling some of the steps gives a locality-sensitive hash; several walks and
samples, and several starts in each item, reach the recall aimed at.  Every
collision is then checked by the exact edit distance of the item to its place.

Windows start in a document wherever a word stands that some item's window starts
with.  The benchmark is a query set: it is read in blocks of bounded size, each
compared with all documents.

Items so short that no word of them may change are looked up whole, by the hash of
their words.

Defined results: words are folded in A-Z; null texts hold nothing, and items without
words match nothing; of repeated item rows each is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.text_arrays import Words, mix, slices, window_hashes, words

# Benchmark text held by each task at a time.
BLOCK_BYTES = 8 << 20
_STARTS = 6
# Places of one item compared at once.
_PLACES = 1024
_GATE_BITS = np.uint64(22)


@dataclass
class Hashing:
    """Random walks and, for each, the steps sampled by its hashes; by length class of the item."""

    walks: int = 4
    samples: int = 3
    sampled: int = 3
    longest: int = 64

    def steps(self, walk: int, sample: int, n_words: int) -> np.ndarray:
        """Sampled steps, within the walk that an item of this length surely fills."""
        reach = 4
        while reach * 2 <= min(n_words, self.longest):
            reach *= 2
        rng = np.random.default_rng([walk, sample, reach])
        return np.sort(rng.choice(np.arange(1, reach), min(self.sampled, reach - 1), replace=False))


def fenced(table: Words) -> np.ndarray:
    """The word hashes of several texts, with a 0 after each text, where walks stop."""
    units = np.zeros(len(table.hashes) + len(table.first) - 1, np.uint64)
    units[np.arange(len(table.hashes)) + table.text_of_each()] = table.hashes
    return units


def walk(units: np.ndarray, starts: np.ndarray, seed: int, steps: int) -> Iterator[np.ndarray]:
    """Where walks from ``starts`` stand at each of up to 64 steps; bit k of a word's hash moves step k on."""
    moves = np.where(units == 0, np.uint64(0), mix(units, np.full(1, seed + 1, np.uint64))).view(np.int64)
    at = starts
    for step in range(steps):
        yield at
        at = at + ((moves[at] >> step) & 1)


def _bit_table(keys: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """A table that tells most other keys apart, and how far to shift a key to look it up."""
    bits = max(18, len(keys).bit_length() + 4)
    table, shift = np.zeros(1 << bits, bool), np.uint64(64 - bits)
    table[keys >> shift] = True
    return table, shift


def edit_distances(item: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each row of ``places``, the fewest word edits that turn ``item`` into some part of it."""
    ramp = np.arange(places.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(places), len(ramp)), np.int32)
    for word in item:
        changed = row[:, :-1] + (places != word)
        row += 1
        np.minimum(row[:, 1:], changed, out=row[:, 1:])
        row = np.minimum.accumulate(row - ramp, axis=1) + ramp
    return row.min(axis=1)


class Benchmark:
    """A block of items, their words, and an index of the hashes of their windows."""

    def __init__(self, items: list[tuple[int, str]], hashing: Hashing, similarity: float):
        self.hashing, self.similarity = hashing, similarity
        table = words(pa.array([t for _, t in items], pa.string()), lower=True)
        self.ids = [i for i, _ in items]
        self.items = [table.hashes[a:b] for a, b in zip(table.first[:-1], table.first[1:])]
        known, counts = np.unique(table.hashes, return_counts=True)
        self.classes: dict[tuple, dict] = {}
        pairs: dict[tuple, list] = {}
        first_words = []
        # Items that allow no edits: by length, the items of each hash.
        self.fixed: dict[int, dict[int, list[int]]] = {}
        for k, item in enumerate(self.items):
            if not len(item):
                continue
            if not self.allowed(k):
                self.fixed.setdefault(len(item), {}).setdefault(int(window_hashes(item, len(item))[0]), []).append(k)
                continue
            # Windows start at the rarest words of the item's first half.
            half = item[: -(-len(item) // 2)]
            starts = np.argsort(counts[np.searchsorted(known, half)], kind="stable")[:_STARTS]
            first_words.append(half[starts])
            units = np.append(item, np.uint64(0))
            for seed in range(hashing.walks):
                written = [units[at] for at in walk(units, starts, seed, hashing.longest)]
                for sample in range(hashing.samples):
                    steps = hashing.steps(seed, sample, len(item) // 2).tolist()
                    keys = mix(written[0], written[steps[0]])
                    c = seed, sample, tuple(steps)
                    pairs.setdefault(c, []).append(keys)
                    for step in steps[1:]:
                        keys = mix(keys, written[step])
                    for key, start in zip(keys.tolist(), starts.tolist()):
                        self.classes.setdefault(c, {}).setdefault(key, []).append((k, start))
        self.keys = {c: np.array(sorted(index), np.uint64) for c, index in self.classes.items()}
        # Most windows differ from all items in the first two words sampled; the others go on.
        self.pairs = {c: _bit_table(np.concatenate(keys)) for c, keys in pairs.items()}
        self.gate = np.zeros(1 << int(_GATE_BITS), bool)
        if first_words:
            self.gate[np.concatenate(first_words) >> (np.uint64(64) - _GATE_BITS)] = True

    def allowed(self, k: int) -> int:
        """Edits at which item k still counts as found."""
        return int((1 - self.similarity) * len(self.items[k]) + 1e-9)

    def unchanged(self, table: Words) -> Iterator[tuple[int, int]]:
        """(text, item) for each text that holds an item that allows no edits."""
        text = table.text_of_each()
        for n, items in self.fixed.items():
            runs = window_hashes(table.hashes, n)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            at = at[text[at] == text[at + n - 1]]
            for t, key in set(zip(text[at].tolist(), runs[at].tolist())):
                yield from ((t, k) for k in items[key])

    def collisions(self, table: Words) -> set[tuple[int, int, int]]:
        """(item, text, word where the item would begin) for windows that share a hash."""
        starts = np.flatnonzero(self.gate[table.hashes >> (np.uint64(64) - _GATE_BITS)])
        text = np.searchsorted(table.first, starts, "right") - 1
        units, begin = fenced(table), starts + text
        first, found = units[begin], set()
        for seed in range(self.hashing.walks):
            mine = [c for c in self.classes if c[0] == seed]
            last = max((c[2][-1] for c in mine), default=-1)
            left: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
            for step, at in enumerate(walk(units, begin, seed, last + 1)):
                for c in mine:
                    if step == c[2][0]:
                        keys, (table_of_pairs, shift) = mix(first, units[at]), self.pairs[c]
                        likely = np.flatnonzero(table_of_pairs[keys >> shift])
                        left[c] = likely, keys[likely]
                    elif step in c[2]:
                        likely, keys = left[c]
                        left[c] = likely, mix(keys, units[at[likely]])
            for c, (likely, keys) in left.items():
                known = self.keys[c]
                same = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
                for i, key in zip(likely[same].tolist(), keys[same].tolist()):
                    for item, offset in self.classes[c][key]:
                        found.add((item, int(text[i]), int(starts[i]) - offset))
        return found


def _closest(item: np.ndarray, table: Words, text: np.ndarray, begin: np.ndarray, allowed: int) -> Iterator[tuple[int, int]]:
    """(text, edits) for each text where ``item`` stands near one of the places, with at most ``allowed`` edits."""
    best: dict[int, int] = {}
    for k in range(0, len(text), _PLACES):
        t, at = text[k : k + _PLACES, None], begin[k : k + _PLACES, None] + np.arange(-allowed, len(item) + allowed)
        inside = (at >= table.first[t]) & (at < table.first[t + 1])
        edits = edit_distances(item, np.where(inside, table.hashes[np.where(inside, at, 0)], np.uint64(0)))
        for i in np.flatnonzero(edits <= allowed).tolist():
            best[int(t[i, 0])] = min(int(edits[i]), best.get(int(t[i, 0]), allowed))
    yield from best.items()


def _find(items: list[tuple[int, str]], hashing: Hashing, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(items, hashing, similarity)
        for batch in slices(batches):
            table = words(batch.column("text"), lower=True)
            ids = batch.column("id").to_pylist()
            rows = [(ids[t], benchmark.ids[k], 0, len(benchmark.items[k])) for t, k in benchmark.unchanged(table)]
            for k, places in groupby(sorted(benchmark.collisions(table)), key=lambda c: c[0]):
                item = benchmark.items[k]
                _, text, begin = np.array(list(places)).T
                for t, edits in _closest(item, table, text, begin, benchmark.allowed(k)):
                    rows.append((ids[t], benchmark.ids[k], edits, len(item)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "item_id", "edits", "item_words"])

    return run


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    hashing: Hashing | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """(document, item) for each item found with at least ``similarity`` of its words unchanged, and the ``edits``."""
    hashing = hashing or Hashing()
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(F.col(id_col).cast("long").alias("id"), "text")
    found = []
    for block in range(blocks):
        of_block = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        held = [(r["item_id"], r["text"]) for r in of_block.collect()]
        found.append(rows.mapInArrow(_find(held, hashing, similarity), "id long, item_id long, edits long, item_words long"))
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)
