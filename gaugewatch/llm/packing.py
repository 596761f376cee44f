"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each task tokenises its documents, cuts those longer than a sequence into
sequence-sized pieces and packs its pieces best-fit, longest first.  Bins that are
nearly full are done.  The underfull ones, a small share, are items of the next
round: groups of tasks' bins are packed best-fit again, and so on up a tree.  A
round passes on a bounded number of open bins from each task, the emptiest; the
others stay as they are.  Every piece keeps its place: its bin and offset, and the
bin's place in the sequence it was merged into.

Tokens are looked up word by word: the vocabulary's rules never join characters
across white space, so a text's ids are its words' ids in a row, and each distinct
word is encoded once per worker.

Defined results: a null text is empty and gives a single end-of-document id.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.staging import staged

END_OF_DOCUMENT = 1
# Pieces packed at once by a task, and open bins a task of a later round passes on.
PIECES_AT_ONCE = 100_000
OPEN_BINS = 20_000
# Distinct words whose ids a worker remembers.
WORDS_KEPT = 1_000_000
_ID_BYTES = struct.Struct("<I").pack
# The byte-level alphabet: visible Latin-1 characters stand for themselves, the others follow from 256 on.
_HIDDEN = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
_BYTE_ALPHABET = {b: 256 + k for k, b in enumerate(_HIDDEN)}
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class WordEncoder:
    """Token ids of texts as little-endian uint32 bytes, remembering words already encoded.

    Words are keyed with A-Z folded, as the vocabulary does.  A word of letters alone is
    one unit of the vocabulary and goes straight to its merge rules, in the byte alphabet;
    a full stop or comma after such a word is a unit of its own.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()).encode() or b"(?!)", re.I)
        self.known: dict[bytes, bytes] = {}

    def _unit(self, word: str) -> bytes:
        if not word.isascii():
            folded = self.tokenizer.normalizer.normalize_str(word)
            if not folded.isalpha():  # folding split a letter into a letter and its mark
                return b"".join(map(_ID_BYTES, self.tokenizer.encode(word, add_special_tokens=False).ids))
            word = folded.encode().decode("latin-1").translate(_BYTE_ALPHABET)
        return b"".join([_ID_BYTES(t.id) for t in self.tokenizer.model.tokenize(word)])

    def _whole(self, text: bytes) -> bytes:
        return b"".join(map(_ID_BYTES, self.tokenizer.encode(text.decode(), add_special_tokens=False).ids))

    def _learn(self, new: set[bytes]) -> None:
        others = [b".", b","]
        for word in new:
            text = word.decode()
            if text.isalpha():
                self.known[word] = self._unit(text)
            elif text[-1:] not in (".", ",") or not text[:-1].isalpha():
                others.append(word)
        for word, e in zip(others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            self.known[word] = b"".join(map(_ID_BYTES, e.ids))
        for word in new.difference(self.known):
            if word[:-1] not in self.known:
                self.known[word[:-1]] = self._unit(word[:-1].decode())
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # A text with a special token's string, in any case as words are folded, is left to the tokenizer whole.
        whole = {i: self._whole(t) for i, t in enumerate(texts) if self.special.search(t)}
        split = [[] if i in whole else t.translate(_FOLD).split(b" ") for i, t in enumerate(texts)]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        ids = self.known.__getitem__
        return [whole[i] if i in whole else b"".join(map(ids, ws)) for i, ws in enumerate(split)]


@lru_cache(1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_file)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Bin and offset of each item, and the number of bins; longest items first, each in the fullest bin it fits."""
    bins, offsets, open_by_room = [0] * len(sizes), [0] * len(sizes), [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of ``rooms``: some bin has room for exactly r
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - room
        open_by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets, count


_PIECES = "id long, piece int, start long, length long, ids_crc32 long, bin long, offset long"
_MOVES = "bin long, into long, shift long, filled long, open boolean"


def _pack_documents(tokenizer_file: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        names = [c.split()[0] for c in _PIECES.split(", ")]
        rows, next_bin = [], (TaskContext.get().partitionId() + 1) << 36

        def packed() -> pa.RecordBatch:
            nonlocal next_bin
            bins, offsets, count = best_fit([r[3] for r in rows], capacity)
            columns = [pa.array(c) for c in zip(*rows)]
            columns[1] = columns[1].cast(pa.int32())
            made = pa.RecordBatch.from_arrays([*columns, pa.array(np.array(bins) + next_bin), pa.array(offsets)], names)
            next_bin += count
            return made

        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), batch.column("text").cast(pa.large_binary())
            for at in range(0, len(ids), 500):
                for doc_id, tokens in zip(ids[at : at + 500], encoder.encode(texts[at : at + 500].to_pylist())):
                    tokens += end
                    for k, start in enumerate(range(0, len(tokens), 4 * capacity)):
                        cut = tokens[start : start + 4 * capacity]
                        rows.append((doc_id, k, start // 4, len(cut) // 4, zlib.crc32(cut)))
                if len(rows) >= PIECES_AT_ONCE:
                    yield packed()
                    rows = []
        if rows:
            yield packed()

    return run


def _pack_bins(capacity: int, slack: int):
    """Pack a task's open bins as items; a merged bin takes the name of its first member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        names, sizes = table.column("bin").to_numpy(), table.column("filled").to_pylist()
        bins, offsets, count = best_fit(sizes, capacity)
        bins, offsets = np.array(bins), np.array(offsets)
        filled = np.bincount(bins, weights=sizes, minlength=count).astype(np.int64)
        into = np.zeros(count, np.int64)
        into[bins[offsets == 0]] = names[offsets == 0]
        is_open = filled < capacity - slack
        emptiest = np.argsort(filled, kind="stable")[:OPEN_BINS]
        passed_on = np.zeros(count, bool)
        passed_on[emptiest] = True
        is_open &= passed_on
        columns = [names, into[bins], offsets, filled[bins], is_open[bins]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _MOVES.split(", ")])

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    slack: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    bins_per_task: int = 20_000,
) -> DataFrame:
    """One row per piece: ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A bin with at most ``slack`` free places counts as full.  ``tokenizer_file`` must be
    readable on every executor.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = staged(rows.mapInArrow(_pack_documents(tokenizer_file, capacity), _PIECES), "packed_pieces")
    filled = pieces.groupBy("bin").agg(F.sum("length").alias("filled"))
    items = filled.where(F.col("filled") < capacity - slack)
    places = None
    n_open = items.count()
    while n_open:
        tasks = -(-n_open // bins_per_task)
        moves = staged(items.repartition(tasks).mapInArrow(_pack_bins(capacity, slack), _MOVES), "packed_bins")
        step = moves.select(F.col("bin").alias("was"), "into", F.col("shift").alias("by"))
        if places is None:
            places = step.select(F.col("was").alias("bin"), F.col("into").alias("sequence_id"), F.col("by").alias("shift"))
        else:
            moved = places.join(step, F.col("sequence_id") == F.col("was"), "left")
            places = moved.select("bin", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"))
        if tasks == 1:
            break
        items = moves.where("open").groupBy(F.col("into").alias("bin")).agg(F.max("filled").alias("filled"))
        still = items.count()
        if still > 0.9 * n_open:
            break
        n_open = still
    if places is None:
        placed = pieces.withColumns({"sequence_id": F.col("bin"), "shift": F.lit(0)})
    else:
        placed = pieces.join(places, "bin", "left")
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
