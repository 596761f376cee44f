"""Remove word passages that an earlier document already holds.

Recurring phrases of ``width`` words are confirmed over the whole corpus from the
hashes of each document's distinct phrases.  Each slice of documents then compiles an
Aho-Corasick automaton of the phrases confirmed for it, one character a word, and
streams its documents through it to locate every occurrence; the words covered go.

Defined results: words are split at ASCII white space and compared as they stand; a
null text has none; the document with the smallest id keeps its words, also those that
it repeats itself, and in every row if it occurs more than once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.repeats import EARLIER, bucket_count, recurring, unpack
from gaugewatch.llm.text_arrays import Words, mix, slices, text_bytes, window_hashes, words

# Text whose phrases one bucket compares.
BUCKET_TEXT_BYTES = 24 << 20
_CHARACTERS = 0x10FFFF - 0x800


class Phrases:
    """The distinct phrases of each text of a batch, at their first occurrence."""

    def __init__(self, batch: pa.RecordBatch, width: int, buckets: int):
        self.table: Words = words(batch.column("text"))
        text = self.table.text_of_each()
        self.keys = window_hashes(self.table.hashes, width)
        inside = text[: len(self.keys)] == text[width - 1 :] if len(self.keys) else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        _, first = np.unique(mix(self.keys[at], text[at].astype(np.uint64)), return_index=True)
        self.at = at[np.sort(first)]
        self.text = text[self.at]
        self.bucket = ((self.keys[self.at] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.text, self.keys[self.at], self.bucket


def _characters(hashes: np.ndarray) -> str:
    """One character for each word, equal for equal words."""
    number = np.unique(hashes, return_inverse=True)[1] % _CHARACTERS + 1
    return (number + np.where(number >= 0xD800, 0x800, 0)).astype("<u4").tobytes().decode("utf-32-le")


def covered_words(found: Phrases, confirmed: np.ndarray, width: int) -> np.ndarray:
    """Marks the words of every occurrence of each text's confirmed phrases."""
    import ahocorasick

    table, edges = found.table, np.zeros(len(found.table.hashes) + 1, np.int64)
    if confirmed.any():
        at, text = found.at[confirmed], found.text[confirmed]
        characters, automaton = _characters(table.hashes), ahocorasick.Automaton()
        for start in at[np.unique(found.keys[at], return_index=True)[1]].tolist():
            automaton.add_word(characters[start : start + width], True)
        automaton.make_automaton()
        starts, texts = [], []
        for i in np.unique(text).tolist():
            ends = [end for end, _ in automaton.iter(characters, int(table.first[i]), int(table.first[i + 1]))]
            starts += ends
            texts.append(np.full(len(ends), i, np.uint64))
        # A phrase goes only from the texts it was confirmed for, not from the first that has it.
        starts = np.array(starts, np.int64) - width + 1
        wanted = mix(found.keys[at], text.astype(np.uint64))
        starts = starts[np.isin(mix(found.keys[starts], np.concatenate(texts)), wanted)]
        edges += np.bincount(starts, minlength=len(edges)) - np.bincount(starts + width, minlength=len(edges))
    return np.cumsum(edges[:-1]) > 0


def _cut(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_words", "n_removed", "kept_sha256"]
        for batch in slices(batches):
            found = Phrases(batch, width, buckets)
            flags = unpack(batch.column("repeats"), found.text, found.bucket)
            covered = covered_words(found, (flags & EARLIER) > 0, width)
            raw, offsets = text_bytes(batch.column("text"))
            first, data, rows = found.table.first, raw.tobytes(), []
            for i in range(batch.num_rows):
                texts, gone = data[offsets[i] : offsets[i + 1]].split(), covered[first[i] : first[i + 1]]
                kept = compress(texts, ~gone) if gone.any() else texts
                rows.append((len(texts), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c) for c in zip(*rows))], names)

    return run


def remove_repeated_phrases(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and the digest of the words kept, joined by spaces."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    buckets = bucket_count(rows, BUCKET_TEXT_BYTES)
    confirmed = recurring(rows, lambda batch: Phrases(batch, width, buckets).entries())
    schema = "id long, n_words long, n_removed long, kept_sha256 string"
    return confirmed.mapInArrow(_cut(width, buckets), schema).withColumnRenamed("id", id_col)
