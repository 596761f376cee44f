"""Documents linked by the Jaccard similarity of their word n-grams.

Similar documents are first partitioned into clusters, then compared in groups.

1. Each set of n-gram hashes is cut into parts by hash range.  Two sets above the
   threshold differ in few n-grams, so a set with more non-empty parts than that agrees
   with the other on one of them.  Documents that share a part are joined to the first
   that has it, and the components of these links are the clusters: every similar pair
   lies in one.  A set with too many empty parts is also cut by further hashes.
   Of documents with equal sets only the first takes part.
2. A cluster is read in blocks of bounded size, each pair of blocks by one task.
3. In a task, sets are sorted so that similar ones are neighbours and taken in groups.
   A token-group matrix holds each group's union of n-grams.  A set's overlap with a
   union bounds its overlap with every member, so only the groups whose bound reaches
   the threshold are opened, and only while they have members not linked with it.

Step 1 loses no pair of small sets, nor any where the differences allowed leave five
n-grams a part (thresholds of about 85 % or more).  Otherwise parts of ``_PART`` n-grams
are signed, by several hashes if need be, in such number that a pair at the threshold is
missed with a chance below one in a million.

Defined results: null, empty and blank texts have no n-grams and no links; a text with
fewer than n words has one, its whole word sequence; repeated texts are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.components import connected_components
from gaugewatch.llm.staging import staged
from gaugewatch.llm.text_arrays import mix, slices, window_hashes, words

# Text of one block of a cluster; a task holds two.
CLUSTER_BLOCK_BYTES = 2 << 20
_GROUP = 16
_PART = 8
_SMALL = 32
_MISSES = math.log(1e6)
_SETS = ["id", "n_shingles", "whole", "signatures"]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, words folded in A-Z."""
    table = words(texts, lower=True)
    runs = window_hashes(table.hashes, width)
    for first, last in zip(table.first[:-1].tolist(), table.first[1:].tolist()):
        n = last - first
        if n >= width:
            yield np.unique(runs[first : last - width + 1])
        elif n:
            yield mix(window_hashes(table.hashes[first:last], n), np.full(1, n, np.uint64))
        else:
            yield np.zeros(0, np.uint64)


@dataclass
class Parts:
    """How sets are cut into parts at a threshold of ``percent``, 80 at least."""

    percent: int

    def __post_init__(self):
        if self.percent < 80:
            raise ValueError("sets less than 80 % alike differ in too many n-grams to agree on a part")
        tops, top = [], 0
        while top < 1 << 40:
            top = (top + 1) * 100 // self.percent
            tops.append(top)
        self.tops = np.array(tops)

    def cuts(self, size_class: int) -> tuple[int, int, int]:
        """Parts to cut into and differences allowed, for pairs whose larger set is in this class.

        The third number is how many parts to sign; 0 means more non-empty ones than differences.
        """
        top = int(self.tops[size_class])
        differences = (100 - self.percent) * 2 * top // (100 + self.percent)
        parts = differences + 1 + differences // 16
        if top < _SMALL or parts * 5 <= top:
            return parts, differences, 0
        parts = top // _PART
        return parts, differences, math.ceil(_MISSES / (1 - 1 / parts) ** differences)

    def signatures(self, tokens: np.ndarray) -> np.ndarray:
        """Hashes of the set's parts; similar sets share at least one."""
        made = []
        own = int(np.searchsorted(self.tops, len(tokens)))
        for size_class in (own, own + 1):
            parts, differences, wanted = self.cuts(size_class)
            if wanted:
                signature, full = _part_hashes(tokens, parts, 0, -(-wanted // parts))
                signature, full = signature[:wanted], full[:wanted]
            else:
                level = 0
                signature, full = _part_hashes(tokens, parts, 0, 1)
                while full[-parts:].sum() <= differences:
                    level += 1
                    more = _part_hashes(tokens, parts, level, 1)
                    signature, full = np.append(signature, more[0]), np.append(full, more[1])
            label = np.arange(len(full), dtype=np.uint64) + np.uint64(size_class << 40)
            made.append(mix(signature, label)[full])
        return np.concatenate(made)


def _part_hashes(tokens: np.ndarray, parts: int, level: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of several levels the hash of each part of the set, and whether the part has tokens."""
    seen = mix(np.tile(tokens, levels), np.repeat(np.arange(level, level + levels, dtype=np.uint64), len(tokens)))
    part = ((seen >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    part += np.repeat(np.arange(levels) * parts, len(tokens))
    order = np.argsort(part, kind="stable")
    sums = np.append(np.uint64(0), np.cumsum(seen[order]))
    ends = np.cumsum(np.bincount(part, minlength=levels * parts))
    begins = np.append(0, ends[:-1])
    return sums[ends] - sums[begins], ends > begins


def _signed(percent: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Parts(percent)
        for batch in slices(batches):
            sizes, wholes, signatures = [], [], []
            for tokens in shingle_sets(batch.column("text"), width):
                sizes.append(len(tokens))
                wholes.append(int(mix(tokens, tokens).sum().view(np.int64)) if len(tokens) else None)
                signatures.append(cutter.signatures(tokens) if len(tokens) else tokens)
            ends = np.concatenate([[0], np.cumsum([len(s) for s in signatures])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signatures).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(wholes, pa.int64()), lists], _SETS)

    return run


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by signature and id: a link from each row to the first row with its signature."""
    last, holder = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, ids = batch.column("signature").to_numpy(), batch.column("id").to_numpy()
        new = np.concatenate([[last is None or signature[0] != last], signature[1:] != signature[:-1]])
        run = np.cumsum(new) - 1
        firsts = ids[new] if new[0] else np.concatenate([[holder], ids[new]])
        holders = firsts[run if new[0] else run + 1]
        last, holder = signature[-1], holders[-1]
        linked = ids != holders
        pairs = np.unique(np.stack([ids[linked], holders[linked]], axis=1), axis=0)
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def similar_links(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the index of the first set of its component, by the token-group matrix."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i]), i))
    sets = [sets[i] for i in order]
    n_groups = -(-len(sets) // _GROUP)
    # Places past the last set stand for empty sets.
    sizes = np.zeros(n_groups * _GROUP, np.int64)
    sizes[: len(sets)] = [len(s) for s in sets]
    component = np.arange(n_groups * _GROUP)
    # The matrix by columns: for each token the groups whose union has it, and which members do.
    tokens, groups, members = [], [], []
    for g in range(n_groups):
        own = sets[g * _GROUP : (g + 1) * _GROUP]
        union, place = np.unique(np.concatenate(own), return_inverse=True)
        tokens.append(union)
        groups.append(np.full(len(union), g))
        members.append(np.bincount(place, np.repeat(1 << np.arange(len(own)), [len(s) for s in own])).astype(np.uint16))
    tokens, groups, members = np.concatenate(tokens), np.concatenate(groups), np.concatenate(members)
    by_token = np.argsort(tokens, kind="stable")
    tokens, groups, members = tokens[by_token], groups[by_token], members[by_token]
    for i, mine in enumerate(sets):
        low, high = np.searchsorted(tokens, mine, "left"), np.searchsorted(tokens, mine, "right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts)
        bound = np.bincount(groups[at], minlength=n_groups)
        # Groups of later sets, and those linked with this one already, stay closed.
        apart = (component != component[i]) & (np.arange(len(component)) < i)
        opened = (100 * bound >= percent * len(mine)) & apart.reshape(n_groups, _GROUP).any(axis=1)
        if not opened.any():
            continue
        at = at[opened[groups[at]]]
        has, member = np.nonzero(members[at][:, None] >> np.arange(_GROUP, dtype=np.uint16) & 1)
        common = np.bincount(groups[at][has] * _GROUP + member, minlength=len(component))
        similar = apart & (common > 0) & (100 * common >= percent * (len(mine) + sizes - common))
        if similar.any():
            component[np.isin(component, component[similar])] = component[i]
    firsts: dict[int, int] = {}
    for k, i in enumerate(order):
        firsts[component[k]] = min(i, firsts.get(component[k], i))
    result = [0] * len(sets)
    for k, i in enumerate(order):
        result[i] = firsts[component[k]]
    return result


def _compare(percent: int, width: int):
    def run(table: pa.Table) -> pa.Table:
        ids, distinct, holders = table.column("id").to_pylist(), {}, []
        pairs = []
        for part in slices(iter(table.combine_chunks().to_batches())):
            for tokens in shingle_sets(part.column("text"), width):
                holders.append(distinct.setdefault(tokens.tobytes(), len(holders)))
        own = sorted(set(holders))
        first = similar_links([np.frombuffer(k, np.uint64) for k in distinct], percent)
        linked = {i: own[f] for i, f in zip(own, first)}
        pairs = [(ids[i], ids[linked[h]]) for i, h in enumerate(holders) if i != linked[h]]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def jaccard_components(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(rows.mapInArrow(_signed(percent, width), "id long, n_shingles long, whole long, signatures array<long>"), "set_parts")
    # Only the first document of each set is compared.
    firsts = signed.where("n_shingles > 0").groupBy("whole").agg(F.min("id").alias("id"))
    compared = staged(signed.join(firsts.hint("merge"), ["id", "whole"], "left_semi"), "distinct_sets")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = compared.select("id", F.explode("signatures").alias("signature"))
    shared = parts.repartition(n, "signature").sortWithinPartitions("signature", "id").mapInArrow(_first_holders, "a long, b long")
    clusters = connected_components(shared).withColumnRenamed("component_id", "cluster")

    # The clusters grow with the documents, so they are not to be broadcast at any size.
    members = rows.join(clusters.hint("merge"), "id")
    blocks = clusters.join(compared.select("id", "n_shingles"), "id").groupBy("cluster")
    # About eight bytes of text for each n-gram.
    blocks = blocks.agg(F.ceil(F.sum("n_shingles") * 8 / CLUSTER_BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = members.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text")
    links = tasks.groupBy("cluster", "i", "j").applyInArrow(_compare(percent, width), "a long, b long")
    components = connected_components(links)
    owners = compared.select("id", "whole").join(components.hint("merge"), "id", "left")
    owners = staged(owners.groupBy("whole").agg(F.min(F.coalesce("component_id", "id")).alias("component_id")), "set_components")
    found = signed.join(owners.hint("merge"), "whole", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
