"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text starts as single characters.  All pairs of neighbours that form a piece of the
vocabulary wait on an agenda, best score first and leftmost among equals.  The first pair
is merged, the pairs it now forms with its neighbours join the agenda, and so on until
none is left.  A character that is no piece becomes its UTF-8 bytes, or the unknown id if
the vocabulary has no bytes.

No piece joins a blank to a character before it, so words are merged one by one, each
distinct word once per worker.  The ids of a batch's new words are checked against the
sentencepiece library before they are used; a difference stops the job.

Supported are vocabularies that leave the characters of a text as they are and mark each
blank by one U+2581, with one more in front.  Others are refused.

Defined results: a null text is empty, and an empty text has no ids; repeated rows and ids
each get a result of their own; the begin and end ids of the vocabulary are never made,
and decode to nothing.  U+2581 in a text decodes to a blank.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.text_arrays import slices

BLANK = "▁"
_WORD = re.compile(" *[^ ]+| +")
# Distinct words whose ids a worker remembers.
WORDS_KEPT = 1_000_000
# Texts decoded before they are passed on.
ROWS_DECODED = 500

# The library writes one replacement character for each byte that is not part of a character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def merged_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """The symbols left when no two neighbours form a piece; pairs of lowest cost are merged first."""
    symbols, n = list(word), len(word)
    agenda = [(costs[pair], i, pair) for i in range(n - 1) if (pair := word[i : i + 2]) in costs]
    heapify(agenda)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while agenda:
        _, left, pair = heappop(agenda)
        right = after[left]
        # Pairs whose symbols have been merged with others meanwhile are out of date.
        if right == n or not symbols[left] or symbols[left] + symbols[right] != pair:
            continue
        symbols[left], symbols[right] = pair, ""
        following = after[left] = after[right]
        if following < n:
            before[following] = left
            joined = pair + symbols[following]
            if joined in costs:
                heappush(agenda, (costs[joined], left, joined))
        previous = before[left]
        if previous >= 0:
            joined = symbols[previous] + pair
            if joined in costs:
                heappush(agenda, (costs[joined], previous, joined))
    return [s for s in symbols if s]


class PieceCoder:
    """Ids of texts and texts of ids for one vocabulary file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        kinds, rules = model.SentencePiece, model.normalizer_spec
        special = {p.type for p in model.pieces} - {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or special or not plain:
            raise ValueError("the vocabulary is not of the merge type or changes the characters of a text")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach over a blank")
        self.costs = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.unknown = self.library.unk_id()
        self.said = [p.piece.encode() for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.said[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kinds.CONTROL:
                self.said[i] = b""
        self.said[self.unknown] = model.trainer_spec.unk_surface.encode()
        self.known: dict[str, bytes] = {}

    def word_ids(self, word: str) -> list[int]:
        made = []
        for symbol in merged_symbols(word, self.costs):
            if symbol in self.ids:
                made.append(self.ids[symbol])
            elif self.bytes:
                made.extend(self.bytes[b] for b in symbol.encode())
            elif made[-1:] != [self.unknown]:
                made.append(self.unknown)
        return made

    def learn(self, new: list[str]) -> None:
        """Encode words that no earlier batch held, and check them against the library."""
        for word, wanted in zip(new, self.library.encode(new, num_threads=1)):
            ids = self.word_ids(BLANK + word.replace(" ", BLANK))
            # Only an empty text gets no blank in front; as a word it stands for a blank at the end.
            if word and ids != wanted:
                raise RuntimeError(f"ids {ids} of {word!r} differ from the library's {wanted}")
            self.known[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers.  Words go without the one blank before them."""
        split = []
        for text in texts:
            text = text.replace(BLANK, " ")
            if "  " in text or text[:1] == " ":
                split.append([w[1:] for w in _WORD.findall(" " + text)])
            else:
                split.append(text.split(" ") if text else [])
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self.learn(list(set().union(*split).difference(self.known)))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.said.__getitem__, ids)).decode(errors="each_byte")
        return text.removeprefix(BLANK).replace(BLANK, " ")


@lru_cache(1)
def _coder(model_file: str) -> PieceCoder:
    """One coder for all tasks that a Python worker runs."""
    return PieceCoder(model_file)


def _encode(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in slices(batches):
            made = coder.encode(["" if t is None else t for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 for ids in made)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(made), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    return run


def _decode(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in batches:
            ids, ends = batch.column("ids").values.to_numpy(), batch.column("ids").offsets.to_pylist()
            for at in range(0, batch.num_rows, ROWS_DECODED):
                part = batch.slice(at, ROWS_DECODED)
                texts = [coder.decode(ids[a:b].tolist()) for a, b in pairwise(ends[at : at + ROWS_DECODED + 1])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return run


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``ids``.  ``model_file`` must be readable on every executor."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_encode(model_file), "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``encoded``: its ``ids`` (null: none) and their ``text``."""
    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(_decode(model_file), "id long, ids array<int>, text string").withColumnRenamed("id", id_col)
