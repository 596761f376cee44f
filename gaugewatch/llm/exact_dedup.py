"""Exact deduplication: radix tries own the distinct texts.

Texts count as equal when they are the same bytes once ASCII white space is
deleted.  Each task first inserts its own rows into a compressed radix trie
(a Patricia trie), whose terminal nodes hold the number of copies and the row
that stays; so a text held by a third of all rows leaves each task once.  The
distinct texts are then dealt out by length and content hash and merged in tries
of the same kind.  A trie that outgrows its memory gives up its largest subtree:
while combining, the entries go on to the shuffle early; while merging, the trie
is given up only between two content hashes, when all copies of a text are in.

Defined results: a null text counts as empty; empty and blank texts are equal to
each other; of equal texts the longest original stays, then the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.text_arrays import WHITE_SPACE

# Bytes of distinct text a task keeps in its trie before it gives up a part.
TRIE_BYTES = 48 << 20
_BATCH_BYTES = 8 << 20


class Node:
    """``label`` leads here from the parent; ``owner`` is (length, -id, copies) if a text ends here."""

    __slots__ = ("children", "label", "owner")

    def __init__(self, label: bytes, owner: tuple | None = None):
        self.label, self.owner, self.children = label, owner, {}


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``label`` also stand in ``text`` from ``at`` on."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, len(label)
    while high - low > 1:
        half = (low + high) // 2
        if text.startswith(label[low:half], at + low):
            low = half
        else:
            high = half
    return low


class Trie:
    """A compressed radix trie of byte strings."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = child = Node(text[at:])
                self.size += len(child.label) + 200
                node, at = child, len(text)
                break
            n = _shared(child.label, text, at)
            if n < len(child.label):
                upper = Node(child.label[:n])
                child.label = child.label[n:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                self.size += 200
            node, at = child, at + n
        if node.owner is None:
            node.owner = owner
        else:
            node.owner = (*max(node.owner[:2], owner[:2]), node.owner[2] + owner[2])

    def entries(self, node: Node | None = None, above: bytes = b"") -> Iterator[tuple[bytes, tuple]]:
        stack = [(node or self.root, above)]
        while stack:
            node, above = stack.pop()
            text = above + node.label
            if node.owner is not None:
                yield text, node.owner
            stack.extend((child, text) for child in node.children.values())

    def give_up_largest(self) -> Iterator[tuple[bytes, tuple]]:
        """Remove and return the root's heaviest subtree."""
        weights = {k: sum(len(t) + 200 for t, _ in self.entries(c)) for k, c in self.root.children.items()}
        first = max(weights, key=weights.get)
        subtree = self.root.children.pop(first)
        self.size -= min(self.size, weights[first])
        return self.entries(subtree)


_DISTINCT = "content binary, n_bytes long, content_hash binary, n_chars long, owner_id long, copies long"
_OWNERS = "content_hash binary, n_bytes long, keep_id long, group_size long"


def _distinct_batches(entries: Iterator[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    names = ["content", "n_bytes", "content_hash", "n_chars", "owner_id", "copies"]
    for text, (n_chars, minus_id, copies) in entries:
        rows.append((text, len(text), hashlib.sha256(text).digest(), n_chars, -minus_id, copies))
        size += len(text)
        if size > _BATCH_BYTES or len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's own rows: one entry per distinct text."""
    trie = Trie()
    for batch in batches:
        ids, lengths = batch.column("id").to_pylist(), batch.column("n_chars").to_pylist()
        for doc_id, n_chars, text in zip(ids, lengths, batch.column("content")):
            trie.insert(text.as_py().translate(None, WHITE_SPACE), (n_chars, -doc_id, 1))
            while trie.size > TRIE_BYTES and trie.root.children:
                yield from _distinct_batches(trie.give_up_largest())
    yield from _distinct_batches(trie.entries())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries sorted by length and content hash: the owner and the copies of each text."""
    names = ["content_hash", "n_bytes", "keep_id", "group_size"]

    def owners(trie: Trie) -> Iterator[pa.RecordBatch]:
        found = [(hashlib.sha256(t).digest(), len(t), -o[1], o[2]) for t, o in trie.entries()]
        for i in range(0, len(found), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found[i : i + 10_000])], names)

    trie, last = Trie(), None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("content_hash", "n_chars", "owner_id", "copies")]
        for text, content_hash, n_chars, owner_id, copies in zip(batch.column("content"), *columns):
            if content_hash != last and trie.size > TRIE_BYTES:
                yield from owners(trie)
                trie = Trie()
            last = content_hash
            trie.insert(text.as_py(), (n_chars, -owner_id, copies))
    yield from owners(trie)


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE.decode(), "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``keep_id`` (the row that stays), ``group_size``, ``kept``, ``text_sha256``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.length(text).cast("long").alias("n_chars"), text.cast("binary").alias("content"))
    distinct = rows.mapInArrow(_combine, _DISTINCT)
    n = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    owners = (
        distinct.repartition(int(n), "n_bytes", "content_hash")
        .sortWithinPartitions("n_bytes", "content_hash")
        .mapInArrow(_merge, _OWNERS)
    )
    keys = docs.select(F.col(id_col), F.sha2(squeezed(F.col(text_col)), 256).alias("text_sha256"))
    return (
        keys.join(owners.withColumn("text_sha256", F.lower(F.hex("content_hash"))), "text_sha256")
        .select(id_col, "keep_id", "group_size", (F.col(id_col) == F.col("keep_id")).alias("kept"), "text_sha256")
    )
