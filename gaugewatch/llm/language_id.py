"""Language identification by fusing several kinds of evidence.

For each row the posterior over languages combines, as in Bayes' rule,

- the likelihood of the text under a byte-trigram model of each language,
- the language that its markup or record declares, which may be wrong,
- the languages usual for the address suffix, and
- a prior for the host, smoothed towards its domain's and that towards the whole
  table's; a row's own text never counts in the priors it meets.

The languages are those that at least ``min_rows`` rows declare.  Their
text models are fitted on about ``sample_rows`` rows, as many for each language as there
are, picked by a hash of the id.  Everything else, the priors included, covers all rows
and comes from grouped sums.

One more hypothesis is that the text is in none of them.  It gains as far as the models
together explain the text worse than halfway between a language they know and one they
do not.  A text of digits and signs only is in none.

Defined results: without text the other evidence decides; a text in none of the
languages, or a posterior below ``min_confidence``, gives ``und``; null host, suffix or
declaration is no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.staging import staged
from gaugewatch.llm.text_arrays import slices, text_bytes

UNDETERMINED = "und"
# Codes that name no single language.
_NO_LANGUAGE = (UNDETERMINED, "mis", "mul", "zxx", "")
_BINS = 1 << 16
# A text counts as so many independent trigrams at most, so that priors keep a say.
_EFFECTIVE_TRIGRAMS = 60
# Fewer for the hypothesis of no known language, and fewest in short texts, as names and codes also look like none.
_EFFECTIVE_UNKNOWN = 16
# Bytes for the trigrams: letters folded to lower case, every other ASCII byte a space.
_FOLD = np.array([b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint32)


def _trigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A bin for each trigram around a letter (0 for others, beside digits and across texts), and the texts' offsets."""
    raw, offsets = text_bytes(batch.column("text"))
    c = _FOLD[raw]
    # Capitals from À to Þ in UTF-8.
    c[1:] += np.uint32(32) * ((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] < 0x9F))
    digit = (raw >= 48) & (raw < 58)
    bins = np.zeros(len(c), np.int64)
    if len(c) > 2:
        code = (c[:-2] * np.uint32(961) + c[1:-1] * np.uint32(31) + c[2:]) * np.uint32(2654435761)
        bins[:-2] = np.where((c[1:-1] == 32) | digit[:-2] | digit[2:], 0, (code >> np.uint32(16)).astype(np.int64))
    for k in (1, 2):
        bins[np.maximum(offsets[1:] - k, 0)[offsets[1:] > 0]] = 0
    return bins, offsets


def _declared_languages(labels: dict[str, int], min_rows: int) -> tuple[str, ...]:
    """Languages with ``min_rows`` rows; in a small table a thousandth of its labelled rows will do."""
    return tuple(sorted(k for k, n in labels.items() if n >= min(min_rows, sum(labels.values()) / 1000)))


def _rates(counts: np.ndarray) -> np.ndarray:
    """Smoothed shares of the bins, by language; bin 0 has none."""
    rate = counts + 0.5
    rate[:, 0] = 0
    return rate / rate.sum(axis=1, keepdims=True)


def _known_from(halves: np.ndarray) -> np.ndarray:
    """For each language the mean log-likelihood under all models together that tells known from unknown."""
    counts, rates = halves.sum(axis=0), _rates(halves.sum(axis=0))
    limits = np.zeros(len(counts))
    fits = lambda seen, pool: float(seen[1:] @ np.log(pool[1:])) / max(seen.sum(), 1)
    pools = [_rates(half).mean(axis=0) for half in halves]
    for k, seen in enumerate(counts):
        others = (rates.sum(axis=0) - rates[k]) / (len(rates) - 1) if len(rates) > 1 else np.full(_BINS, 1 / _BINS)
        unknown = fits(seen, others)
        known = [fits(half[k], pool) for half, pool in zip(halves, pools[::-1]) if half[k].any()]
        limits[k] = (unknown + max(unknown, np.mean(known) if len(known) == 2 else unknown)) / 2
    return limits


def _fit(rows: DataFrame, labels: dict[str, int], languages: tuple[str, ...], sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihoods of the bins by language and, last, of all together; and the limits of ``_known_from``."""
    share = [x for k in languages for x in (F.lit(k), F.lit(1_000_000 * sample_rows // len(languages) // max(labels.get(k, 0), 1)))]
    place = F.xxhash64("id")
    picked = rows.where(F.col("declared").isin(*languages)).where(F.pmod(place, F.lit(1_000_000)) < F.element_at(F.create_map(*share), F.col("declared")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(languages), _BINS), np.int32)
        for batch in slices(batches):
            bins, offsets = _trigrams(batch)
            for i, (declared, half) in enumerate(zip(batch.column("declared").to_pylist(), batch.column("half").to_pylist())):
                counts[half, languages.index(declared)] += np.bincount(bins[offsets[i] : offsets[i + 1]], minlength=_BINS).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    halves = np.zeros((2, len(languages), _BINS))
    for row in picked.select("declared", "text", F.pmod(place, F.lit(2)).alias("half")).repartition(8).mapInArrow(count, "counts binary").collect():
        halves += np.frombuffer(row["counts"], np.int32).reshape(halves.shape)
    halves[:, :, 0] = 0
    rate = _rates(halves.sum(axis=0))
    model = np.concatenate([rate, rate.mean(axis=0, keepdims=True)])
    model[:, 0] = 1
    return np.log(model), _known_from(halves)


def _text_scores(model: np.ndarray, limits: np.ndarray):
    """Scores of each language and, last, of none of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = ["id", "declared", "host", "domain", "suffix"]
        for batch in slices(batches):
            bins, offsets = _trigrams(batch)
            within = lambda x: (sums := np.concatenate([[0], np.cumsum(x)]))[offsets[1:]] - sums[offsets[:-1]]
            used = within(bins > 0)
            weight = np.minimum(used, _EFFECTIVE_TRIGRAMS) / np.maximum(used, 1)
            scores = np.stack([within(table[bins]) * weight for table in model], axis=1)
            best = scores[:, :-1].argmax(axis=1)
            raw = text_bytes(batch.column("text"))[0]
            unlike = limits[best] * used * weight - scores[:, -1]
            wordless = (within(raw > 32) > 0) & (within(_FOLD[raw] != 32) == 0)
            long = np.maximum(used, _EFFECTIVE_TRIGRAMS) / (used + _EFFECTIVE_TRIGRAMS)
            none = np.where(wordless, _EFFECTIVE_TRIGRAMS, unlike * long * _EFFECTIVE_UNKNOWN / _EFFECTIVE_TRIGRAMS)
            scores[:, -1] = scores[np.arange(len(best)), best] + none
            scores -= scores.max(axis=1, keepdims=True)
            flat = pa.array(scores.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * len(model)), flat)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists], [*keep, "scores"])

    return run


def identify_languages(
    rows: DataFrame,
    languages: tuple[str, ...] | None = None,
    sample_rows: int = 20_000,
    declared_error: float = 0.05,
    smoothing: float = 5.0,
    min_confidence: float = 0.5,
    min_rows: int = 5,
) -> DataFrame:
    """``rows`` has id, text, declared, host, domain and suffix; returns id, language, confidence, text_language.

    ``languages`` are taken from the declarations unless given: every code of two or three
    letters that ``min_rows`` rows declare, however small their share.
    """
    declared = F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    rows = rows.select(F.col("id").cast("long").alias("id"), "text", declared.alias("declared"), "host", "domain", "suffix")
    labels = {r["declared"]: r["count"] for r in rows.where(~F.col("declared").isin(*_NO_LANGUAGE)).groupBy("declared").count().collect()}
    # A table without declarations leaves one empty model, so nothing is told apart.
    known_languages = tuple(languages or _declared_languages(labels, min_rows)) or (UNDETERMINED,)
    model, limits = _fit(rows, labels, known_languages, sample_rows)
    languages = (*known_languages, UNDETERMINED)
    n = range(len(languages))
    schema = "id long, declared string, host string, domain string, suffix string, scores array<double>"
    scored = staged(rows.mapInArrow(_text_scores(model, limits), schema), "language_scores")

    weights = [F.exp(F.col("scores")[k]) for k in n]
    whole = reduce(add, weights)
    scored = scored.withColumns({f"p{k}": weights[k] / whole for k in n})

    def sums(key: str) -> DataFrame:
        return scored.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.sum(f"p{k}").alias(f"{key}{k}") for k in n))

    total = scored.agg(F.count("*").alias("rows"), *(F.sum(f"p{k}").alias(f"all{k}") for k in n)).first()
    overall = [((total[f"all{k}"] or 0) + 1) / (total["rows"] + len(languages)) for k in n]
    # Host sums carry their domain's, so rows meet both in one join.
    domains = scored.where(F.col("host").isNotNull()).groupBy("host").agg(F.first("domain", True).alias("domain"))
    hosts = sums("host").join(domains, "host").join(sums("domain"), "domain", "left").drop("domain")
    # Written first, so that the joins can split the rows of a host or suffix that has very many.
    hosts, suffixes = staged(hosts, "host_languages"), staged(sums("suffix"), "suffix_languages")
    joined = scored.join(hosts, "host", "left").join(suffixes, "suffix", "left")

    def smoothed(key: str, above: list) -> list[Column]:
        """Shares among the other rows of the same key, drawn towards those of the level above."""
        others = [F.greatest(F.coalesce(F.col(f"{key}{k}") - F.col(f"p{k}"), F.lit(0.0)), F.lit(0.0)) for k in n]
        whole = reduce(add, others) + smoothing
        return [(others[k] + smoothing * above[k]) / whole for k in n]

    constant = [F.lit(p) for p in overall]
    prior = smoothed("host", smoothed("domain", constant))
    suffix = smoothed("suffix", constant)
    known = F.col("declared").isin(*known_languages)
    wrong = declared_error / len(known_languages)
    told = [F.when(known, F.when(F.col("declared") == languages[k], 1 - declared_error).otherwise(wrong)).otherwise(1.0) for k in n]
    logs = [F.col("scores")[k] + F.log(prior[k]) + F.log(suffix[k] / constant[k]) + F.log(told[k]) for k in n]
    fused = joined.select("id", "scores", F.array(*logs).alias("logs")).withColumn("top", F.array_max("logs"))
    name = lambda scores, top: F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, top).cast("int"))
    confidence = 1 / F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    return fused.select(
        "id",
        F.when(confidence >= min_confidence, name(F.col("logs"), F.col("top"))).otherwise(UNDETERMINED).alias("language"),
        confidence.alias("confidence"),
        name(F.col("scores"), F.array_max("scores")).alias("text_language"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Rows for ``identify_languages`` from web pages: text without markup, declared language and address parts."""
    html = F.coalesce(F.col("html"), F.lit(""))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))
    host = F.when(host != "", host)
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ").alias("text"),
        F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
