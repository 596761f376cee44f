"""Personal data in texts: fixed patterns, and identifiers found by their context.

Email addresses, IP addresses, card numbers and phone numbers are found by pattern.
These seeds then teach contexts: the words around them are lexical patterns, and a
pattern is trusted as far as the identifiers seen in it are known ones.  Patterns and
identifiers form a graph whose scores are passed back and forth for a few rounds;
patterns that end with a high score and enough different seeds mark the other
identifiers that stand in them.

All of it is DataFrame expressions.  Texts without a digit or an @ are not searched.

Defined results: a null text is empty; spans are in code points, end exclusive; a
found identifier that overlaps a seed adds nothing; each row has the spans of its own
text, also where rows share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewatch.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts where a run of its characters does or where the last match ended
# (\G), and gives nothing back, so that long runs are read once.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole chain of digits with single separators, of 14 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "phone": "+"}
_IDENTIFIER = r"(?<!\S)(?=\S{0,64}[0-9])\S{6,64}(?!\S)"
# Characters of context kept on each side.
_CONTEXT = 60


def matches(texts: DataFrame, pattern: str) -> DataFrame:
    """One row per match in ``text``: id, text_hash, start, end, value, and the text before and after it.

    Equal rows give their matches once.
    """
    between = F.split("text", pattern, -1)
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = texts.select("id", "text_hash", found.alias("found"), between.alias("between")).where(F.size("found") > 0)
    part = F.transform(
        F.sequence(F.lit(1), F.size("found")),
        lambda i: F.struct(
            i.alias("i"),
            F.element_at("found", i).alias("value"),
            F.length(F.element_at("between", i)).cast("long").alias("gap"),
            F.substring(F.element_at("between", i), -_CONTEXT, _CONTEXT).alias("before"),
            F.substring(F.element_at("between", i + 1), 1, _CONTEXT).alias("after"),
        ),
    )
    rows = rows.select("id", "text_hash", F.inline(part)).distinct()
    so_far = Window.partitionBy("id", "text_hash").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return rows.withColumn("end", end).select("id", "text_hash", (F.col("end") - F.length("value")).alias("start"), "end", "value", "before", "after")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, and its own digits added."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda s, i: s + F.element_at(F.array(*map(F.lit, (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
            F.substring(digits, -i, F.lit(1)).cast("int") + 1 + 10 * ((i + 1) % 2)),
    )
    return total % 10 == 0


def seeds(texts: DataFrame) -> DataFrame:
    """The spans found by pattern, with ``kind``."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    valid = {
        "email": F.lit(True),
        "ip": F.col("value").rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "card": _luhn(digits),
        "phone": F.length(digits).between(10, 15),
    }
    found = None
    for kind in KINDS:
        searched = texts.where(F.col("text").contains(_NEEDS[kind])) if kind in _NEEDS else texts.where(F.col("text").rlike("[0-9]"))
        rows = matches(searched, PATTERNS[kind]).where(valid[kind]).withColumn("kind", F.lit(kind))
        found = rows if found is None else found.union(rows)
    return found


def _patterns(rows: DataFrame) -> DataFrame:
    """The two words before, and the word before with the word after, as lexical patterns of each row."""
    last = lambda n: F.lower(F.regexp_extract("before", rf"((?:\S+\s+){{{n - 1}}}\S+)\s*$", 1))
    after = F.lower(F.regexp_extract("after", r"^\s*(\S+)", 1))
    both = F.array(F.concat(last(2), F.lit(" _")), F.concat(last(1), F.lit(" _ "), after))
    return rows.withColumn("pattern", F.explode(both)).where(~F.col("pattern").rlike(r"^\s*_|_\s*$") | F.col("pattern").rlike(r"\S+\s\S+ _$"))


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["text_hash"] == b["text_hash"])


def contextual(texts: DataFrame, known: DataFrame, rounds: int = 3, min_score: float = 0.6, min_seeds: int = 3) -> DataFrame:
    """Identifiers that stand where the ``known`` ones do: id, text_hash, start, end, kind."""
    others = matches(texts.where(F.col("text").rlike("[0-9]")), _IDENTIFIER)
    taken = known.select("id", "text_hash", F.col("start").alias("a"), F.col("end").alias("b"))
    others = others.join(taken, _same_text(others, taken) & (others["start"] < taken["b"]) & (taken["a"] < others["end"]), "left_anti")
    columns = ["id", "text_hash", "start", "end", "kind", "value", "before", "after"]
    rows = known.select(*columns).union(others.withColumn("kind", F.lit(None).cast("string")).select(*columns))
    edges = staged(_patterns(rows).select("id", "text_hash", "start", "end", "kind", "value", "pattern"), "identifier_contexts")
    graph = edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    taught = graph.groupBy("pattern").agg(F.count("kind").alias("seeds"), F.mode("kind", True).alias("taught")).where(F.col("seeds") >= min_seeds)
    graph = staged(graph.join(taught, "pattern"), "identifier_graph")
    score = F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)
    values = graph.groupBy("value").agg(F.max(score).alias("score"))
    for _ in range(rounds):
        patterns = graph.join(values, "value").groupBy("pattern").agg(F.avg("score").alias("trust"))
        values = graph.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max(score), F.avg("trust")).alias("score"))
    trusted = patterns.where(F.col("trust") >= min_score).join(taught, "pattern")
    found = edges.where(F.col("kind").isNull()).join(trusted, "pattern")
    return found.groupBy("id", "text_hash", "start", "end").agg(F.max_by("taught", F.struct("seeds", "taught")).alias("kind"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``seeds`` and ``spans``, arrays of (start, kind number, kind, end) in order."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    known = staged(seeds(texts), "personal_data")
    added = contextual(texts, known)
    rows = known.select("id", "text_hash", "start", "end", "kind", F.lit(True).alias("seed"))
    rows = rows.union(added.select("id", "text_hash", "start", "end", "kind", F.lit(False)))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", number.alias("number"), "kind", "end")
    per = rows.groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_list(F.when(F.col("seed"), span))).alias("seeds"), F.array_sort(F.collect_list(span)).alias("spans")
    )
    none = F.array().cast("array<struct<start:bigint,number:int,kind:string,end:bigint>>")
    keys = texts.select("id", "text_hash")
    return keys.join(per, _same_text(keys, per), "left").select(
        keys["id"].alias(id_col), F.coalesce("seeds", none).alias("seeds"), F.coalesce("spans", none).alias("spans")
    )
