"""Scores texts by a bigram language model with Katz backoff over all words.

A word pair seen in training has its Good-Turing discounted count over that of its
context, the word before. What the discounts free goes to the words never seen after
the context, in proportion to their single counts. Each context frees a tenth of an
occurrence more, so that every one leaves room, and the probabilities of all words
and of one unknown word after any context sum to exactly 1.

Pairs of two frequent words are counted in one table that every task holds. All other
pairs travel to the owner of their rarer word: tasks send what their documents hold,
and owners return sums per document and, per context, the numbers that its backoff
weight needs. Those weights form a table of all contexts, which is joined to the
unseen pairs. As pairs of frequent words never travel, no owner has a hot key. An owner
keeps what it got as packed arrays and works through them a range of words at a time.
Words are known by 63-bit hashes.

Tokens are words in lower case (A-Z) and one end per text, which is also the
context of the first word. A null text counts as empty and has the end alone. Rows
that share a doc_id, or have none, are parts of one document: their numbers add up.
Without training documents all words are equally unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import blocks, in_fold, read_table, texts
from cellarstar.session import materialize

CLASSES = 2048
# The frequent words are chosen on about so many training documents; all counts are over all of them.
VOCABULARY_DOCS = 4000
END, OTHER = 0, 1
MAX_DISCOUNTED = 5
ADDED = 0.1
TOKENS_PER_OWNER = 2 << 20
CHARS_AT_ONCE = 4_000_000
# An owner works on so many of its pairs at a time. Where to cut is found from every so manyth.
PAIRS_AT_ONCE = 1 << 18
KEYS_SAMPLED = 16
SENT_AT_ONCE = 16

# What owners return: sums of a document, sums of a context, pairs never seen, and totals.
DOCUMENT, CONTEXT, UNSEEN, TOTAL = range(4)
# How many pairs have been seen once, twice and so on; the last one only serves the discounts.
TIMES = [f"seen_{r}" for r in range(1, MAX_DISCOUNTED + 2)]
ANSWER = "kind int, doc_id long, context long, known double, logs double, pair_logs double, mass double, " + ", ".join(f"{c} double" for c in TIMES)


class Numbers(dict):
    """Numbers of words: those of frequent words are given, the others are hashes."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh64_intdigest(word) >> 1
        return number


def tokens(text: str) -> list[bytes]:
    """The words and the end, which is the empty word."""
    return [*text.encode().lower().split(), b""]


def frequent_words(training: DataFrame, classes: int) -> dict[bytes, int]:
    """Numbers from 2 for the most frequent words of a sample of the training documents, and that of the end."""
    share = min(1.0, VOCABULARY_DOCS / max(1, training.count()))
    some = training.where(F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text)[:-1])
        top = seen.most_common(8 * classes)
        yield pd.DataFrame({"word": [w for w, _ in top], "n": [n for _, n in top]})

    top = (some.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(classes - 2).collect())
    return {b"": END} | {bytes(r.word): i for i, r in enumerate(top, 2)}


def numbered(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]):
    """doc_id, training flag, number of tokens, words and contexts, of some texts at a time."""
    for batch in batches:
        size = np.cumsum(batch["text"].str.len()) // CHARS_AT_ONCE
        for _, rows in batch.groupby(size.to_numpy(), sort=False):
            # Text by text, as lists of words take far more room than their numbers.
            numbers = Numbers(vocabulary).__getitem__
            found = [np.fromiter(map(numbers, tokens(t)), np.int64) for t in rows["text"]]
            lengths, words = np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found)
            del found, numbers
            yield rows["doc_id"], rows["training"].to_numpy(), lengths, words, np.concatenate(([END], words[:-1]))


def pair_counts(docs: DataFrame, vocabulary: dict[bytes, int], classes: int) -> np.ndarray:
    """How often each frequent word follows each other one in training; all other words are OTHER."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(classes * classes, np.int64)
        for _, _, _, words, contexts in numbered(batches, vocabulary):
            own, before = (np.where(x < classes, x, OTHER) for x in (words, contexts))
            total += np.bincount(before * classes + own, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "n": total[pair]})

    counts = materialize(docs.where("training").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "frequent-pairs")
    found = np.zeros(classes * classes, np.int64)
    table = counts.toArrow()  # at most one row per pair of frequent words
    found[table["pair"].to_numpy()] = table["n"].to_numpy()
    return found.reshape(classes, classes)


def discounts(n: np.ndarray) -> np.ndarray:
    """Good-Turing factors for pairs seen 1 to MAX_DISCOUNTED times; ``n`` has the number of pairs seen 1, 2, ... times.

    Where these numbers give no factor between 0 and 1, half an occurrence is taken off.
    """
    r = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED] / n[0]
        factor = ((r + 1) * n[1:] / (r * n[:-1]) - rest) / (1 - rest)
    return np.where(np.isfinite(factor) & (factor > 0) & (factor < 1), factor, 1 - 0.5 / r)


class Sent:
    """The pairs of one owner in some documents: sorted by their word, with the documents that hold them."""

    def __init__(self, row):
        self.key = np.repeat(np.frombuffer(row.keys, np.int64), np.frombuffer(row.partners, np.uint32))
        self.partner = np.frombuffer(row.partner, np.int64)
        self.n, self.learned, self.slots = (np.frombuffer(x, np.uint32) for x in (row.n, row.learned, row.slots))
        self.ends = np.concatenate(([0], np.cumsum(self.n, dtype=np.int64)))  # where the slots of each pair start
        self.no_id = np.array([pd.isna(d) for d in row.docs])
        self.docs = np.array([0 if missing else int(d) for d, missing in zip(row.docs, self.no_id)], np.int64)
        self.sums = np.zeros((len(self.docs), 3 + len(TIMES)))


def exchanged(docs: DataFrame, vocabulary: dict[bytes, int], counts: np.ndarray, owners: int) -> DataFrame:
    """What the owners of the other pairs return, in the columns of ANSWER."""
    classes = len(counts)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_id, training, lengths, words, contexts in numbered(batches, vocabulary):
            at = np.flatnonzero((words >= classes) | (contexts >= classes))
            row, words, contexts = np.repeat(np.arange(len(lengths)), lengths)[at], words[at], contexts[at]
            key = np.where(words >= classes, words, contexts)
            partner = np.where(words >= classes, contexts, ~words)  # negative: it follows the key
            order = np.lexsort((partner, key))
            row, key, partner = row[order], key[order], partner[order]
            cuts = np.searchsorted((key >> 31) * owners >> 32, np.arange(owners + 1))
            for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    first = np.flatnonzero(np.concatenate(([True], (np.diff(key[a:b]) != 0) | (np.diff(partner[a:b]) != 0))))
                    keys, partners = np.unique(key[a:b][first], return_counts=True)
                    used, slot = np.unique(row[a:b], return_inverse=True)
                    yield pd.DataFrame({
                        "owner": [owner], "keys": [keys.tobytes()], "partners": [partners.astype(np.uint32).tobytes()],
                        "partner": [partner[a:b][first].tobytes()], "n": [np.diff(first, append=b - a).astype(np.uint32).tobytes()],
                        "learned": [np.add.reduceat(training[row[a:b]], first, dtype=np.uint32).tobytes()],
                        "docs": [doc_id.iloc[used].astype("Int64").tolist()], "slots": [slot.astype(np.uint32).tobytes()]})

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in answers([Sent(row) for batch in batches for row in batch.itertuples(index=False)]):
            yield part.reindex(columns=[c.split()[0] for c in ANSWER.split(", ")])

    def answers(sent: list[Sent]) -> Iterator[pd.DataFrame]:
        """What an owner has got, a range of its words at a time; sums of documents come last."""
        some = np.sort(np.concatenate([s.key[::KEYS_SAMPLED] for s in sent]))
        ranges = blocks(sum(len(s.key) for s in sent), PAIRS_AT_ONCE)
        bounds = np.unique(some[np.arange(1, ranges) * len(some) // ranges])
        cuts = [np.concatenate(([0], np.searchsorted(s.key, bounds), [len(s.key)])) for s in sent]
        for r in range(len(bounds) + 1):
            yield from answers_in_range([(s, slice(*c[r:r + 2])) for s, c in zip(sent, cuts)])
        for start in range(0, len(sent), SENT_AT_ONCE):
            group = sent[start:start + SENT_AT_ONCE]
            sums = np.concatenate([s.sums for s in group])
            yield pd.DataFrame({"kind": DOCUMENT, "doc_id": pd.arrays.IntegerArray(np.concatenate([s.docs for s in group]), np.concatenate([s.no_id for s in group])),
                                **dict(zip(("known", "logs", "pair_logs", *TIMES), sums.T))})

    def answers_in_range(parts: list[tuple[Sent, slice]]) -> Iterator[pd.DataFrame]:
        key, partner, learned = (np.concatenate([getattr(s, c)[part] for s, part in parts]) for c in ("key", "partner", "learned"))
        if not len(key):
            return
        names, key = np.unique(key, return_inverse=True)
        follows = partner < 0
        single = np.bincount(key, np.where(follows, 0, learned), len(names))[key]
        single[follows] = counts[~partner[follows]]
        context = np.where(follows, names[key], partner)
        mixed = partner * np.int64(0x1E3779B97F4A7C15) + key * np.int64(0x42B2AE3D27D4EB4F)
        _, first, pair = np.unique(mixed, return_index=True, return_inverse=True)
        count = np.bincount(pair, learned)
        seen = count[pair]

        first, times = first[count > 0], count[count > 0].astype(np.int64)
        contexts, at = np.unique(context[first], return_inverse=True)
        yield pd.DataFrame({"kind": [TOTAL], "known": [float(len(np.unique(key[first][~follows[first]])))]})
        yield pd.DataFrame({"kind": CONTEXT, "context": contexts, "mass": np.bincount(at, single[first] + ADDED, len(contexts)),
                            **{c: np.bincount(at, times == r, len(contexts)) for r, c in enumerate(TIMES, 1)}})
        one_logs, word = np.log10(single + ADDED), ~follows
        values = np.stack([word & (single > 0), word * one_logs, np.where(seen > 0, np.log10(np.maximum(seen, 1)), one_logs)])
        done, new_docs, new_contexts = 0, [], []
        for s, part in parts:
            here = slice(done, done := done + part.stop - part.start)
            slots, many = s.slots[s.ends[part.start]:s.ends[part.stop]], s.n[part]
            for i, value in enumerate(values):
                s.sums[:, i] += np.bincount(slots, np.repeat(value[here], many), len(s.docs))
            group = np.repeat(np.minimum(seen[here], len(TIMES)).astype(np.int64), many)
            s.sums[:, len(values):] += np.bincount(slots * np.int64(len(TIMES) + 1) + group, minlength=len(s.docs) * (len(TIMES) + 1)).reshape(len(s.docs), -1)[:, 1:]
            new = slots[group == 0]
            new_docs.append((s.docs[new], s.no_id[new]))
            new_contexts.append(np.repeat(context[here], many)[group == 0])
        yield pd.DataFrame({"kind": UNSEEN, "doc_id": pd.arrays.IntegerArray(*map(np.concatenate, zip(*new_docs))), "context": np.concatenate(new_contexts)})

    sent = docs.mapInPandas(send, "owner int, keys binary, partners binary, partner binary, n binary, learned binary, docs array<long>, slots binary")
    return sent.groupBy("owner").applyInPandas(answer, ANSWER)


def frequent_contexts(pairs: np.ndarray) -> pd.DataFrame:
    """The sums of every frequent context over its pairs of frequent words."""
    own = pairs.copy()
    own[OTHER] = own[:, OTHER] = 0
    return pd.DataFrame({"context": np.arange(len(own)), "mass": (own > 0) @ (pairs.sum(axis=0) + ADDED),
                         **{c: (own == r).sum(axis=1).astype(float) for r, c in enumerate(TIMES, 1)}})


def score(docs: DataFrame, training: Column, classes: int = CLASSES) -> DataFrame:
    """Per document doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` is a condition on doc_id. ``base_score`` is that of single words with
    0.1 added to every count; both scores are sums of log10 probabilities.
    """
    spark = docs.sparkSession
    rows = texts(docs).withColumn("training", training)
    vocabulary = frequent_words(rows.where("training"), classes)
    pairs = pair_counts(rows, vocabulary, classes)
    counts = pairs.sum(axis=0)
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    answers = materialize(exchanged(rows, vocabulary, counts, blocks(size // 8, TOKENS_PER_OWNER)), "other-pairs")

    sums = ["mass", *TIMES]
    contexts = answers.where(F.col("kind") == CONTEXT).select("context", *sums).unionByName(spark.createDataFrame(frequent_contexts(pairs)))
    contexts = materialize(contexts.groupBy("context").agg(*(F.sum(c).alias(c) for c in sums)), "contexts")
    other_words = answers.where(F.col("kind") == TOTAL).agg(F.sum("known")).first()[0] or 0
    n = int(counts.sum())
    whole = n + ADDED * (int((np.delete(counts, OTHER) > 0).sum() + other_words) + 1)
    factor = discounts(np.array(contexts.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in TIMES)).first(), float))
    freed = sum((F.col(c) * float(r * (1 - d)) for r, (c, d) in enumerate(zip(TIMES, factor), 1)), F.lit(ADDED))
    weights = contexts.select("context", F.log10(freed / (whole - F.col("mass"))).alias("weight"))
    common = weights.where(F.col("context") < classes)
    weight = np.zeros(classes)
    for r in common.collect():  # one row per frequent word
        weight[r.context] = r.weight

    own = np.log10(np.maximum(pairs, 1) * np.concatenate(([1.0], factor, [1.0]))[np.minimum(pairs, MAX_DISCOUNTED + 1)])
    table = np.where(pairs > 0, own, np.log10(counts + ADDED) + weight[:, None])
    table[OTHER] = table[:, OTHER] = 0
    model = spark.sparkContext.broadcast((vocabulary, counts, table))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, counts, table = model.value
        single = np.log10(counts + ADDED)
        single[OTHER] = 0
        for doc_id, _, lengths, words, contexts in numbered(batches, vocabulary):
            starts = np.cumsum(lengths) - lengths
            words, contexts = (np.where(x < classes, x, OTHER) for x in (words, contexts))
            yield pd.DataFrame({"doc_id": doc_id.astype("Int64"), "n_tokens": lengths, "logs": np.add.reduceat(single[words], starts),
                                "known": np.add.reduceat((words != OTHER) & (counts[words] > 0), starts, dtype=float),
                                "pair_logs": np.add.reduceat(table[contexts, words], starts)})

    discounted = sum((F.col(c) * float(np.log10(d)) for c, d in zip(TIMES, factor)), F.col("pair_logs"))
    unseen = answers.where(F.col("kind") == UNSEEN).select("doc_id", F.col("context").alias("after"))
    is_common = F.col("after") < classes
    backed_off = (unseen.where(is_common).join(F.broadcast(common), F.col("after") == F.col("context"))
                  .unionByName(unseen.where(~is_common).join(weights.where(F.col("context") >= classes), F.col("after") == F.col("context"), "left")))
    no_tokens, nothing = F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0)
    parts = (rows.mapInPandas(scan, "doc_id long, n_tokens long, logs double, known double, pair_logs double")
             .unionByName(answers.where(F.col("kind") == DOCUMENT).select("doc_id", no_tokens, "logs", "known", discounted.alias("pair_logs")))
             .unionByName(backed_off.select("doc_id", no_tokens, nothing.alias("logs"), nothing.alias("known"),
                                            F.coalesce("weight", F.lit(float(np.log10(ADDED / whole)))).alias("pair_logs"))))
    # Every token but the last end is the context of one token, and that end stands before the first.
    return parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("known").cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.sum("logs") - F.sum("n_tokens") * float(np.log10(whole))).alias("base_score"),
        (F.sum("pair_logs") - F.sum("logs")).alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; fold 0 of 10 is held out of training."""
    scored = score(read_table(spark, source_dir, "documents"), ~in_fold(10, 0))
    return scored.select("doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
