"""Phrases whose words keep each other's company, counted on a weighted de Bruijn graph.

The words of a text are a walk through a graph: a node is a run of ``longest - 1`` words,
and an edge is one word more and joins two nodes that overlap.  Only edges are counted in
the texts.  Every shorter count follows from them: a node occurs as often as its outgoing
edges together, plus the pieces that end with it, and so on down to single words.

1. A bit table of fixed size marks the pairs of words that can be frequent: pairs are
   counted by hash, and one that is rare leaves its bit unset unless others share it.
2. Each word starts one run of at most ``longest`` words.  It is cut at the end of its piece
   and before a rare pair, as if the piece ended there: no frequent phrase is lost, and the
   many runs that occur once shrink to a few short ones.  Equal runs are counted together.
3. Counts flow from each length to the next shorter one.
4. A node that one edge enters and one edge leaves, each as often as the node occurs, lies on
   a unary path: the passage around it is always said whole.  The edges of a path follow each
   other also where they first occur, so paths are compacted by sorting, not by walking.

Defined results: null texts are empty; documents without a language count as ``und``;
repeated rows count each time.  Ids aren't used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.llm.staging import staged
from gaugewatch.llm.text_arrays import LOWER, RangeHasher, mix, slices, text_bytes

UNDETERMINED = "und"
# Size of the table of frequent pairs: 16 MB, whatever the input.
PAIR_BITS = 27
# Pairs that a task counts together before it passes them on.
PAIRS_AT_ONCE = 4_000_000
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_BLOCK_BITS = 32768
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t")] = True


class Pieces:
    """Words of an Arrow batch with ``text`` and ``lang``, and the pieces that they form."""

    def __init__(self, batch: pa.RecordBatch):
        raw, offsets = text_bytes(batch.column("text"))
        self.raw = LOWER[raw]
        ends_piece = _ENDS_PIECE[raw]
        inside = ~(ends_piece | _BLANK[raw])
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside & (np.insert(~inside, 0, True)[:-1] | edge[:-1]))
        self.ends = np.flatnonzero(inside & (np.append(~inside, True)[1:] | edge[1:])) + 1
        text = self.text = np.searchsorted(offsets, self.starts, "right") - 1
        # A word is in another piece than the word before if its text is another or a piece ended between.
        mark = np.append(0, np.cumsum(ends_piece))[self.starts]
        self.new = np.append(True, (np.diff(text) != 0) | (np.diff(mark) != 0))[: len(text)]
        self.langs = batch.column("lang").to_pylist()
        seeds = RangeHasher(np.frombuffer("".join(self.langs).encode(), np.uint8))
        ends = np.cumsum([0, *(len(x.encode()) for x in self.langs)])
        self.lang_hash = seeds(ends[:-1], ends[1:])[text]
        self.hashes = RangeHasher(self.raw)(self.starts, self.ends)

    def pair_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Words followed by another in their piece, and the pair's place in the bit table."""
        first = np.flatnonzero(~self.new[1:])
        pair = mix(mix(self.lang_hash[first], self.hashes[first]), self.hashes[first + 1])
        return first, (pair >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs counted by slot: one row per block of slots, with the slots' places in it and their counts."""

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        slots, n = np.unique(np.concatenate(waiting), return_counts=True)
        blocks, first = np.unique(slots // _BLOCK_BITS, return_index=True)
        ends = pa.py_buffer((np.append(first, len(slots)) * 4).astype(np.int32).tobytes())
        numbers = [(slots % _BLOCK_BITS).astype(np.int32), n.astype(np.int32)]
        packed = [pa.Array.from_buffers(pa.binary(), len(blocks), [None, ends, pa.py_buffer(x.tobytes())]) for x in numbers]
        return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), *packed], ["block", "places", "counts"])

    waiting: list[np.ndarray] = []
    for batch in slices(batches):
        waiting.append(Pieces(batch).pair_slots()[1])
        if sum(map(len, waiting)) > PAIRS_AT_ONCE:
            yield counted(waiting)
            waiting = []
    if waiting:
        yield counted(waiting)


def _mark_frequent(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(block, np.zeros(_BLOCK_BITS, np.int64))
                total[np.frombuffer(places, np.int32)] += np.frombuffer(counts, np.int32)
        for block, total in sums.items():
            bits = np.packbits(total >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": pa.array([bits], pa.binary())})

    return run


def frequent_pairs(rows: DataFrame, least: int) -> np.ndarray:
    """A bit table that marks every pair of words that occurs ``least`` times or more in a language."""
    counted = rows.mapInArrow(_pair_counts, "block int, places binary, counts binary")
    # Each task holds the counts of its share of the blocks, 16 MB whatever the input.
    marked = counted.repartition(64, "block").mapInArrow(_mark_frequent(least), "block int, bits binary")
    table = np.zeros(((1 << PAIR_BITS) // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for block, bits in marked.collect():
        table[block] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _runs(pairs, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, at = pairs.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            p = Pieces(batch)
            n = len(p.starts)
            first, slots = p.pair_slots()
            goes_on = np.zeros(n + longest, bool)
            goes_on[first] = (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            # Length of the run that each word starts, and its hash.
            size, key, alive = np.ones(n, np.int64), mix(p.lang_hash, p.hashes), np.ones(n, bool)
            for k in range(1, longest):
                alive &= goes_on[k - 1 : n + k - 1]
                on = np.flatnonzero(alive)
                key[on] = mix(key[on], p.hashes[on + k])
                size[on] += 1
            _, firsts, counts = np.unique(key, return_index=True, return_counts=True)
            raw, starts, ends = p.raw.tobytes(), p.starts.tolist(), p.ends.tolist()
            said = [b" ".join([raw[starts[j] : ends[j]] for j in range(i, i + m)]) for i, m in zip(firsts.tolist(), size[firsts].tolist())]
            piece = np.maximum.accumulate(np.where(p.new, np.arange(n), 0))
            columns = [
                pa.array(p.langs).take(pa.array(p.text[firsts])),
                pa.array(said, pa.binary()).cast(pa.string()),
                pa.array(size[firsts].astype(np.int32)),
                pa.array(counts),
                pa.array(piece[firsts] + at),
                pa.array(firsts + at),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "f", "piece", "place"])
            at += n

    return run


def _words(phrase: str, n: str | int) -> Column:
    """The first n words of a phrase, or its last -n."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), F.expr(str(n)))


def phrase_counts(rows: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent edges with the place of their first occurrence, frequent phrases of every length, words per language."""
    pairs = rows.sparkSession.sparkContext.broadcast(frequent_pairs(rows, least))
    runs = rows.mapInArrow(_runs(pairs, longest), "lang string, phrase string, size int, f long, piece long, place long")
    counted = runs.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"), F.min("piece").alias("piece"), F.min("place").alias("place"))
    # Pieces come in order of place, so the smallest piece is the one of the first place.
    level = edges = staged(counted, "phrase_edges")
    frequent = None
    for n in range(longest, 0, -1):
        if n < longest:
            # Runs of n words or more flow together in their first n; shorter ones are passed on.
            flow = level.groupBy("lang", _words("phrase", n).alias("phrase"), F.least("size", F.lit(n)).alias("size"))
            level = staged(flow.agg(F.sum("f").alias("f")), "phrase_nodes")
        found = level.where((F.col("size") == n) & (F.col("f") >= least)).select("lang", "phrase", "size", "f")
        frequent = found if frequent is None else frequent.union(found)
    totals = level.groupBy("lang").agg(F.sum("f").alias("n"))
    return edges.where((F.col("size") == longest) & (F.col("f") >= least)), staged(frequent, "frequent_phrases"), totals


def passage_lengths(edges: DataFrame, unary: DataFrame, longest: int) -> DataFrame:
    """For each edge the number of words on its path through ``unary`` nodes."""
    inner = unary.select("lang", F.col("phrase").alias("node"), F.lit(0).alias("starts"))
    steps = edges.withColumn("node", _words("phrase", longest - 1)).join(inner.hint("merge"), ["lang", "node"], "left")
    steps = steps.select("lang", "phrase", "piece", "place", F.coalesce("starts", F.lit(1)).alias("starts"))
    path = F.sum("starts").over(Window.partitionBy("piece").orderBy("place"))
    length = F.count("*").over(Window.partitionBy("piece", "path")) + longest - 1
    return steps.withColumn("path", path).select("lang", "phrase", length.alias("passage_words"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, share: int = 80, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how exclusively their parts meet.

    A phrase occurs ``a`` >= ``least`` times.  Cut in two, its parts occur ``l`` and ``r`` times,
    and the score is 2000000 a / (l + r), rounded down, at the cut where it is lowest.  Left
    out are phrases that stand within a longer one in ``share`` % of cases.  ``n`` is the number of
    words in the language, ``passage_words`` the length of the passage that is always said whole
    around a phrase of ``longest`` words; for others it is the phrase's own.
    """
    if longest < 3:
        raise ValueError("nodes need two words at least")
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNDETERMINED)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    edges, frequent, totals = phrase_counts(rows, longest, least)

    longer = frequent.where("size > 2")
    none = F.lit(None).cast("long")
    ahead = longer.select("lang", _words("phrase", "size - 1").alias("phrase"), F.col("f").alias("leaves"), none.alias("enters"))
    behind = longer.select("lang", _words("phrase", "1 - size").alias("phrase"), none.alias("leaves"), F.col("f").alias("enters"))
    strongest = ahead.union(behind).groupBy("lang", "phrase").agg(F.max("leaves").alias("leaves"), F.max("enters").alias("enters"))
    nodes = staged(frequent.where("size > 1").join(strongest.hint("merge"), ["lang", "phrase"], "left"), "phrase_neighbours")
    unary = nodes.where((F.col("size") == longest - 1) & (F.col("leaves") == F.col("f")) & (F.col("enters") == F.col("f")))
    kept = nodes.where(100 * F.coalesce(F.greatest("leaves", "enters"), F.lit(0)) < share * F.col("f"))

    part = lambda side, count: frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)).hint("merge")
    cuts = kept.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"first": _words("phrase", "k"), "rest": _words("phrase", "k - size")})
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(38, 0)) * 2000000 div (l + r)")
    lowest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of each share of a language's phrases, then the first of those.
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    passages = passage_lengths(edges, unary, longest)
    best = best.join(totals, "lang").join(passages.hint("merge"), ["lang", "phrase"], "left")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage_words", "size").cast("long").alias("passage_words"))
