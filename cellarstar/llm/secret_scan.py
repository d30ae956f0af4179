"""Credentials in texts, with false findings removed by a random forest.

Candidates are runs of 16 or more letters, digits and joining signs, dots
inside included, and values of four or more characters that are assigned to
the name of a credential, such as a short password. Of ``name=value`` only the
value counts. A random forest, trained on labelled findings, tells credentials
from hashes, numbers, paths and names by the candidate's length, the changes
between character classes, how much of it dictionary words cover, the path it
comes from and the words around it. Where nobody has labelled findings,
``labels_by_name`` labels the clear ones among the candidates.

All work is DataFrame functions and Spark's own forest. Null and empty texts
have no findings; a null path counts as empty. Rows that repeat a doc_id each
give their findings. Labelled findings of one class only make every candidate
that class; without any, nothing is removed.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import in_fold, read_table
from cellarstar.llm.spans import located, matches
from cellarstar.session import materialize

LONG = r"(?<![A-Za-z0-9+/_=.-])(?=[+/_=.-]*+[A-Za-z0-9])[A-Za-z0-9+/_=.-]{15,}[A-Za-z0-9+/_=-]"
# Without quotes or a sign directly before it, an assigned value needs a digit, as it may be prose.
ASSIGNED_VALUE = (r"(?<=[:=]\s{0,2}[\"'`]?)(?<=(?i:key|passw(?:or)?d|passphrase|pwd|secret|token|credentials?)[\"'`\]]{0,2}\s{0,2}[:=]{1,2}\s{0,2}[\"'`]?)"
                  r"(?:(?<=[\"'`=])|(?=[^\s\"'`<>,;0-9]*+[0-9]))[^\s\"'`<>,;]{4,}+")
CANDIDATE = f"{ASSIGNED_VALUE}|{LONG}"
# The name in a candidate that is an assignment without blanks or quotes.
NAME = r"^([A-Za-z][A-Za-z0-9_-]*+=)[^=]"
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
TREES, DEPTH = 20, 5
# Findings that train the forest at most; more are thinned by hash.
TRAIN_FINDINGS = 20_000

# Words of the documents that the dictionary holds at most, the most frequent first.
DICTIONARY_WORDS = 1000
# Words that names, paths and placeholders are made of, whatever the documents say.
NAME_PARTS = ("access admin alpha api app auth backup base beta build cache client cloud code common config core data default demo "
              "device dummy email event example file group host image index item latest local login main master message model name "
              "null number object order package page password path private profile project public queue report resource sample schema "
              "secret server service session source static status storage string system table temp test token update upload user "
              "value version window xxxx your").split()
CREDENTIAL_WORDS = "api.?key|auth|bearer|credential|passw|private|pwd|secret|token"
HARMLESS_WORDS = "build|card|checksum|commit|digest|hash|md5|number|order|revision|sha|uuid|version"
TEST_PATHS = "test|example|sample|fixture|mock|doc"

# What a value follows: a name that holds one of the words, perhaps quoted, a sign of assignment and perhaps a quote.
ASSIGNED = r"[\w.-]*[\\\"'`\]]*\s*[:=]+>?\s*[\\\"'`]*$"
CREDENTIAL_NAME = r"(api[_\s-]?key|access[_-]?key|private[_-]?key|auth(?!or)|bearer|credential|passw|passphrase|pwd|secret|token)"
HARMLESS_NAME = r"(^|[^a-z])(checksum|commit|digest|hash|md5|revision|sha[0-9]*|uuid|(card|order)[\s_-]*(id|no\.?|nr\.?|number))"
NAMED = r"[\\\"'`]*\s*[:=#]*\s*[\\\"'`]*$"


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent plain words of four to twenty letters in all texts, and parts of names; longest first.

    A word counts once per document and has to stand in two at least, so a credential in one text never gets in.
    """
    said = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"(?<!\S)([a-z]{4,20})(?=[.,;:!?]?(?:\s|$))"), 1))).alias("word"))
    found = said.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(words).collect()
    return sorted({r["word"] for r in found} | set(NAME_PARTS), key=lambda w: (-len(w), w))


def features(match: Column, before: Column, after: Column, path: Column, words: list[str]) -> dict[str, Column]:
    n = F.greatest(F.length(match), F.lit(1))

    def share(pattern):
        return F.regexp_count(match, F.lit(pattern)) / n

    around = F.lower(F.concat_ws(" ", before, after))
    return {
        "length": F.least(n, F.lit(512)).cast("double"),
        "changes": share(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "signs": share("[^A-Za-z0-9]"),
        "repeats": share(r"(.)(?=\1)"), "vowels": share("(?i)[aeiou]"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(match), "|".join(words), "")) / n,
        "assigned": before.rlike("[=:][\\s\"']*$").cast("double"),
        "credential_words": around.rlike(CREDENTIAL_WORDS).cast("double"),
        "harmless_words": around.rlike(HARMLESS_WORDS).cast("double"),
        "test_path": F.lower(path).rlike(TEST_PATHS).cast("double"),
    }


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("match", "before", "after", "path")]
    made = features(*text, words)
    return VectorAssembler(inputCols=[f"f_{k}" for k in made], outputCol="features").transform(
        found.withColumns({f"f_{k}": v for k, v in made.items()})).drop(*(f"f_{k}" for k in made))


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """doc_id, path, start, end, match, before and after of every candidate."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.col(path).cast("string").alias("path")).alias("doc_id"), text.alias("text"))
    found = located(rows.where(F.col("text").rlike(CANDIDATE)), [matches(F.col("text"), CANDIDATE, "candidate", CONTEXT_CHARS)])
    name = F.when(F.col("before").rlike("[:=]\\s*[\"'`]?$"), "").otherwise(F.regexp_extract("match", NAME, 1))
    return found.select(F.col("doc_id.id").alias("doc_id"), "doc_id.path", (F.col("start") + F.length(name)).alias("start"), "end",
                        F.substring("match", F.length(name) + 1, F.length("match")).alias("match"),
                        F.right(F.concat("before", name), F.lit(CONTEXT_CHARS)).alias("before"), "after")


def labels_by_name() -> Column:
    """1 for a candidate assigned to a credential's name, 0 for a clearly harmless one, else null.

    Harmless are hashes, commits, card and order numbers by their names, bare numbers, web
    addresses, and plain words that nothing assigns and no word around calls a credential.
    """
    before, match = F.lower("before"), F.col("match")
    credential, harmless = before.rlike(CREDENTIAL_NAME + ASSIGNED), before.rlike(HARMLESS_NAME + NAMED)
    number = match.rlike("^[0-9]+([.-][0-9]+)*$")
    address = match.rlike("^(//|www\\.)") | before.rlike("@$")
    word = match.rlike("^[A-Z]?[a-z]+([._/-]+[A-Z]?[a-z]+)*$") & ~before.rlike(f"[:=]\\s*[\"'`]?$|{CREDENTIAL_WORDS}")
    return F.when(credential & ~before.rlike("(hash|digest|checksum)" + ASSIGNED), 1).when(
        ~credential & (harmless | number | address | word), 0)


def find(docs: DataFrame, labelled: DataFrame, path: str = "source", min_score: float = MIN_SCORE) -> DataFrame:
    """Findings that the forest takes for credentials: doc_id, start, end, preview and score.

    ``labelled`` has match, before, after, path and label (1 for a credential, 0 for a false finding).
    """
    labelled = labelled.where("label IN (0, 1) AND match IS NOT NULL").select(
        "match", "before", "after", "path", F.col("label").cast("double").alias("label"))
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    found = candidates(docs, path)
    if len(counts) == 2:
        words = dictionary(docs)
        share = min(1.0, TRAIN_FINDINGS / sum(counts.values()))
        rarer = min(counts, key=counts.get)
        kept = (F.col("label") == rarer) & F.lit(counts[rarer] <= TRAIN_FINDINGS // 2) | (
            F.pmod(F.xxhash64("match"), F.lit(1 << 30)) < share * (1 << 30))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11).fit(with_features(labelled.where(kept), words))
        found = forest.transform(with_features(found, words)).withColumn("score", vector_to_array("probability")[1])
    else:
        found = found.withColumn("score", F.lit(float(next(iter(counts), 1.0))))
    return found.where(F.col("score") >= min_score).select(
        "doc_id", "start", "end", F.concat(F.left("match", F.lit(4)), F.lit("...")).alias("preview"), "score")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in all documents; the forest learns from the documents' own clear candidates.

    A fifth of the documents trains nothing, so that findings there can be judged.
    """
    docs = read_table(spark, source_dir, "documents")
    labelled = candidates(docs).where(~in_fold(5, 0)).withColumn("label", labels_by_name()).where("label IS NOT NULL")
    return find(docs, materialize(labelled, "labelled-findings"))
