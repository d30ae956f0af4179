"""Personal data in texts: fixed patterns, and identifiers learned from their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. They are the seeds of a bootstrap: one to three words before or after
a seed are a lexical pattern, and every identifier-like word (with a digit) in
the same place is an instance of it. Scores then flow over the graph of
patterns and instances: a pattern is as good as its instances, with unknown
ones counting against it, and as the share of its places in all texts that
have an identifier, so that loose words such as "the" get nowhere. An instance
is as good as its best pattern, and a seed itself once that is good enough. Unknown identifiers next to patterns of high
confidence, each with several different seeds, become spans of kind ``id``.

All work is DataFrame functions. A null text counts as empty and has no
spans. Rows that repeat a doc_id each give their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import read_table, texts
from cellarstar.llm.spans import located, matches
from cellarstar.session import materialize

# Patterns start where a run of their first characters starts, or where the match before
# ended: other places cannot match first. That keeps very long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "id"]
# An identifier-like word: six characters or more, one of them a digit.
IDENTIFIER = r"(?<![A-Za-z0-9._%+@/-])(?=[A-Za-z/_-]*+[0-9])[A-Za-z0-9][A-Za-z0-9/_-]{4,}+"
CONTEXT_CHARS = 80
# Words of a pattern at most, and signs that may stand between them and the match.
WORDS = 3
OPENING = r"[\"'`(\[{<]+$"
CLOSING = r"^[\"'`)\]}>.,;:!?]+"
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8
ROUNDS = 3


def valid() -> F.Column:
    """Whether a match of a fixed pattern is what its pattern says."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    n = F.length(digits)

    def luhn(total, i):
        d = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    card = F.when(n.between(13, 19), F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), luhn) % 10 == 0)
    part = F.forall(F.split("match", r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "").rlike(
        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(F.col("kind") == "card", F.coalesce(card, F.lit(False))).when(F.col("kind") == "ip", part)
            .when(F.col("kind") == "phone", n.between(9, 15)).otherwise(F.col("kind") == "email"))


def contexts(before: Column, after: Column) -> Column:
    """The patterns of a match: ``<`` and the words before it, ``>`` and the words after it."""
    before = F.split(F.trim(F.regexp_replace(F.lower(before), OPENING, "")), r"\s+")
    after = F.split(F.trim(F.regexp_replace(F.lower(after), CLOSING, "")), r"\s+")
    near = [F.when(F.size(w) >= n, F.concat(F.lit(side), F.array_join(F.slice(w, start, n), " ")))
            for n in range(1, WORDS + 1) for side, w, start in (("<", before, -n), (">", after, 1))]
    return F.filter(F.array(*near), lambda p: p.rlike(r"\p{L}"))


def occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """phrase and how often it stands in the texts (``places``)."""
    words = F.split(F.lower(F.trim("text")), r"\s+")
    rows = docs.select(words.alias("w")).select(F.explode(F.arrays_zip(
        *(F.slice("w", n, F.size("w")).alias(f"w{n}") for n in range(1, WORDS + 1)))).alias("w")).select("w.*")
    runs = [F.when(F.col(f"w{n}").isNotNull(), F.concat_ws(" ", *(f"w{i}" for i in range(1, n + 1)))) for n in range(1, WORDS + 1)]
    return (rows.select(F.explode(F.array(*runs)).alias("phrase")).join(phrases, "phrase", "left_semi")
            .groupBy("phrase").agg(F.count(F.lit(1)).alias("places")))


def learned(docs: DataFrame, found: DataFrame, min_seeds: int, min_confidence: float, rounds: int) -> DataFrame:
    """Patterns of high confidence (column ``pattern``) from seeds and unknown identifiers."""
    graph = materialize(found.select(F.explode("patterns").alias("pattern"), F.lower("match").alias("instance"), "kind")
                        .groupBy("pattern", "instance")
                        .agg(F.max((F.col("kind") != "id").cast("double")).alias("seed"), F.count(F.lit(1)).alias("times")), "pattern-instances")
    # Patterns with fewer instances can never have enough seeds.
    held = materialize(graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), F.sum("times").alias("times"))
                       .where(F.col("n") >= min_seeds).withColumn("phrase", F.expr("substring(pattern, 2)")), "frequent-patterns")
    places = occurrences(docs, held.select("phrase").distinct())
    share = F.col("times") / F.greatest("times", F.coalesce("places", F.lit(0)))
    held = materialize(held.join(places, "phrase", "left").select("pattern", share.alias("share")).where(F.col("share") >= min_confidence),
                       "tight-patterns")
    graph = materialize(graph.drop("times").join(held, "pattern"), "tight-instances")
    scores = graph.groupBy("instance").agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        patterns = materialize(
            graph.join(scores, "instance").groupBy("pattern")
            .agg((F.max("share") * F.sum("score") / (F.count(F.lit(1)) + 1)).alias("confidence"), F.count_if(F.col("score") >= min_confidence).alias("seeds"))
            .where(F.col("seeds") >= min_seeds), "patterns")
        scores = materialize(graph.join(patterns.select("pattern", "confidence"), "pattern", "left").groupBy("instance")
                             .agg(F.greatest(F.max("seed"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score")), "instances")
    return patterns.where(F.col("confidence") >= min_confidence).select("pattern")


def find(docs: DataFrame, min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """All spans: doc_id, row, kind, start, end, match; texts without any have one row of nulls."""
    text, has_digit = F.col("text"), F.col("text").rlike("[0-9]")
    sought = {"email": text.contains("@"), "ip": has_digit, "card": has_digit, "phone": text.contains("+")}
    arrays = [matches(F.when(sought[k], text).otherwise(""), p, k, CONTEXT_CHARS) for k, p in PATTERNS.items()]
    arrays.append(matches(F.when(has_digit, text).otherwise(""), IDENTIFIER, "id", CONTEXT_CHARS))
    found = located(texts(docs), arrays)
    found = found.withColumn("patterns", contexts(F.col("before"), F.col("after"))).drop("before", "after", "place")
    found = materialize(found.withColumn("good", F.when(F.col("kind") == "id", True).otherwise(valid())), "candidates")

    base = found.where("good AND kind <> 'id'")
    unknown = found.where("kind = 'id'").alias("u").join(
        base.select(F.col("row").alias("base_row"), F.col("start").alias("base_start"), F.col("end").alias("base_end")),
        F.expr("row = base_row AND start < base_end AND end > base_start"), "left_anti")
    unknown = materialize(unknown.select(found.columns), "unknown")
    patterns = learned(texts(docs), base.unionByName(unknown), min_seeds, min_confidence, rounds)
    known = (unknown.select("row", "start", F.explode("patterns").alias("pattern")).join(patterns, "pattern", "left_semi")
             .select("row", "start").distinct())
    spans = base.unionByName(unknown.join(known, ["row", "start"], "left_semi").select(found.columns))
    rows = found.select("doc_id", "row").distinct()
    return rows.join(spans.drop("doc_id", "patterns", "good"), "row", "left").select("doc_id", "row", "kind", "start", "end", "match")


def summary(spans: DataFrame) -> DataFrame:
    """Per document the number of spans of each fixed kind, and all spans as text."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = spans.withColumn("span", F.when(F.col("kind").isNotNull(), F.struct(
        rank.alias("rank"), "start", F.concat_ws(":", "kind", "start", "end").alias("name"))))
    listed = F.array_sort(F.collect_list("span"))
    return (spans.groupBy("doc_id", "row")
            .agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS), listed.alias("spans"))
            .select("doc_id", *(f"n_{k}" for k in PATTERNS),
                    F.sha2(F.array_join(F.filter("spans", lambda s: s["rank"] <= len(PATTERNS))["name"], ","), 256).alias("base_sha256"),
                    F.array_join("spans.name", ",").alias("spans")))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return summary(find(read_table(spark, source_dir, "documents")))
