"""Periodic runs: stretches of a text that say the same words again and again.

A run of period q is a stretch of words in which each word equals the one q places
before it, at least ``min_repeats`` periods and ``min_words`` words long, and which no
neighbouring word extends.  On a diagonal of the text's self-comparison - all pairs of
words q apart - a run is a row of matches.

A text is read once, keeping only the diagonals that are matching now.  At each word,
earlier occurrences lengthen the matches at their lags by one; a diagonal that the word
doesn't lengthen has ended and gives its run at once.  Common words recur at thousands of
lags that lead nowhere, so an occurrence counts only together with the words after it: as
a block of 8 words for periods up to 8, of 16 for periods up to 16, and so on.  A run is
long enough to hold such blocks, and inside it a block recurs one period apart, no closer.
So the nearest earlier occurrence of each block is enough, and n words take about n log n
steps even where a text repeats a single word.

Defined results: null, empty and blank texts have no runs and an empty ``text``.  Rows are
treated one by one, so repeated rows and repeated ids each get a result of their own.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.text_arrays import mix, slices, text_bytes, words


def recurring_blocks(units: np.ndarray, text_of: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words whose block stands earlier in the same text, and how many words earlier.

    Blocks of ``least`` words look up to ``least`` words back, each twice as long block twice
    as far.  A block can recur only where both its halves do, so ever fewer places remain.
    """
    at, size, places, lags = np.arange(len(units)), 1, [], []
    while len(at):
        if size >= least:
            keys = mix(units[at], text_of[at].astype(np.uint64))
            order = np.argsort(keys)
            same = np.diff(keys[order]) == 0
            again = order[np.append(same, False) | np.insert(same, 0, False)]
            again = again[np.lexsort((again, keys[again]))]
            at, keys = at[again], keys[again]
            lag = np.diff(at)
            own = (np.diff(keys) == 0) & (lag <= size) & ((lag > size // 2) | (size == least))
            places.append(at[1:][own])
            lags.append(lag[own])
            at = np.sort(at)
        known = np.zeros(len(units) + size, bool)
        known[at] = True
        at = at[known[at + size]]
        at = at[text_of[at] == text_of[at + size]]
        longer = np.zeros_like(units)
        longer[at] = mix(units[at], units[at + size])
        units, size = longer, 2 * size
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, lags = np.concatenate(places), np.concatenate(lags)
    order = np.argsort(places, kind="stable")
    return places[order], lags[order]


def ended_diagonals(places: list[int], lags: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every diagonal's row of matches, as soon as it ends."""

    def ended(matches: dict[int, int], last: int) -> Iterator[tuple[int, int, int]]:
        for lag, count in matches.items():
            block = max(least, 1 << (lag - 1).bit_length())
            yield last - count + 1 - lag, lag + count + block - 1, lag

    matches: dict[int, int] = {}
    last = -1
    for place, found in groupby(zip(places, lags), itemgetter(0)):
        if place != last + 1:
            yield from ended(matches, last)
            matches = {}
        longer = {lag: matches.pop(lag, 0) + 1 for _, lag in found}
        yield from ended(matches, last)
        matches, last = longer, place
    yield from ended(matches, last)


def _find(min_words: int, min_repeats: int):
    least = 1 << ((min_words // 2).bit_length() - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = words(batch.column("text"))
            runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            places, lags = recurring_blocks(table.hashes, table.text_of_each(), least)
            first = table.first.tolist()
            for start, length, period in ended_diagonals(places.tolist(), lags.tolist(), least):
                if length >= max(min_words, min_repeats * period):
                    text = int(np.searchsorted(table.first, start, "right")) - 1
                    runs[text].append({"start": start - first[text], "length": length, "period": period})
            raw, offsets = text_bytes(batch.column("text"))
            raw, kept = raw.tobytes(), []
            for found, begin, end in zip(runs, offsets[:-1].tolist(), offsets[1:].tolist()):
                said = raw[begin:end].split()
                if found:
                    found.sort(key=itemgetter("start", "period"))
                    keep = np.ones(len(said), bool)
                    for r in found:
                        keep[r["start"] + r["period"] : r["start"] + r["length"]] = False
                    said = compress(said, keep.tolist())
                kept.append(b" ".join(said))
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "text"])

    return run


def collapse_periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``runs`` (start, length, period) and its ``text`` with each run said once.

    Starts are word numbers from 0; runs are in order of start, then period.  The kept words
    are joined by one space.
    """
    if min_repeats < 3 or min_words < 2:
        raise ValueError("runs need at least three periods and two words")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_find(min_words, min_repeats), "id long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumnRenamed("id", id_col)
