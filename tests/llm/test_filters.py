"""Language identification, decontamination and the pipeline on small rows."""

import random

import numpy as np
import pytest

import corpus_pipeline
from cellarstar.llm import decontamination, language_id

# Invented words of two made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ück", "enz", "ert"]}


def invented(lang, words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [(i, invented("aa" if i % 2 else "bb", 5 + i % 90, i), "aa" if i % 2 else "bb", 0) for i in range(300)]
    rows += [(1000, None, "aa", 1), (1001, "", None, 1), (1002, "12 34 !", "bb", 1), (None, invented("aa", 30, 1), None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3)


def test_held_out_languages(mixed):
    network = language_id.train(language_id.labelled_rows(mixed))
    got = {r.doc_id: r for r in language_id.predict(mixed, network).collect()}
    assert np.mean([got[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(300)]) > 0.97
    assert all(tuple(got[i]) == (i, "und", 0.0) for i in (1000, 1001, 1002))
    assert got[None].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())


def test_no_labels(spark, mixed):
    bare = mixed.withColumn("lang", mixed["lang"].substr(9, 1)).where("doc_id = 1001")
    assert language_id.train(language_id.labelled_rows(bare)) is None
    assert [r.lang_pred for r in language_id.predict(mixed, None).distinct().collect()][0] == "und"


def test_thousands_of_languages(spark):
    rows = [(i, f"{invented('aa', 4, i)} w{i % 2000}", f"l{i % 2000:04}") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(frame)
    assert network.labels == [f"l{i:04}" for i in range(2000)]
    got = language_id.predict(frame.limit(300), network).collect()
    assert len(got) == 300 and all(r.lang_pred in network.labels and 0 <= r.score <= 1 for r in got)


def test_repeated_rows_and_an_empty_table(spark, mixed):
    network = language_id.train(language_id.labelled_rows(mixed))
    got = language_id.predict(mixed.unionByName(mixed), network).groupBy("doc_id", "lang_pred", "score").count().collect()
    assert {r["count"] for r in got} == {2}
    assert language_id.train(language_id.labelled_rows(mixed.limit(0))) is None
    assert language_id.predict(mixed.limit(0), network).count() == 0


def slow_align(passage, item):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, w in enumerate(item, 1):
        for j, v in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if w == v else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / (2 * len(item))


def test_alignment_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(60):
        a, b = (rng.choices("abcde", k=rng.randint(1, 25)) for _ in range(2))
        assert decontamination.align(a, b) == slow_align(a, b)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    item = invented("aa", 40, 7).split()
    edited = item[:9] + ["new"] + item[10:20] + item[22:33] + ["more"] + item[33:]
    filler = [invented("bb", 200, i) for i in range(30)]
    rows = [(i, f) for i, f in enumerate(filler)]
    rows += [(100, filler[0] + " " + " ".join(item).upper() + ". " + filler[1]), (101, " ".join(edited)), (101, " ".join(edited)),
             (102, " ".join(item[:8])), (103, None), (104, ""), (None, " ".join(item)), (105, " ".join(["x"] * 40_000 + item))]
    rows += [(200 + i, f"{i} " + " ".join(item)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    tests = spark.createDataFrame([(1, " ".join(item), 0), (2, None, 0), (3, "", 0), (4, "Two words", 0), (None, invented("aa", 9, 5), 0)],
                                  "item_id long, text string, n int")
    for per_pass in (1_000_000, 30):
        got = {(r.doc_id, r.item_id): r.score for r in
               decontamination.contaminated(docs, tests, words_per_pass=per_pass).collect()}
        assert set(got) == {(i, 1) for i in [100, 101, None, 105, *range(200, 260)]}
        assert got[100, 1] == 1.0 and 0.7 < got[101, 1] < 1


def edited(item, rng, every):
    """The item with about every n-th word changed, left out or followed by another one."""
    out = []
    for i, w in enumerate(item):
        kind = rng.choice("cmaa") if rng.random() < 1 / every else ""
        out += {"c": [f"new{i}"], "m": [], "a": [w, f"more{i}"], "": [w]}[kind]
    return out


@pytest.mark.parametrize("per_pass,at_once", [(1_000_000, 20_000), (60, 20_000), (1_000_000, 3)])
def test_search_equals_aligning_every_item_with_every_document(spark, monkeypatch, per_pass, at_once):
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(4)
    common = ["of", "the", "and", "in"]
    # Item 3 stands there twice with different texts.
    items = [(min(i, 22) if i != 20 else 3, [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(60)}" for _ in range(n)])
             for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 16, 20, 25, 30, 40, 40, 40, 40, 50, 60])]
    docs = []
    for i in range(150):
        filler = [[rng.choice(common) if rng.random() < 0.4 else f"v{rng.randrange(60)}" for _ in range(rng.randrange(60))] for _ in range(2)]
        docs.append((i, filler[0] + edited(rng.choice(items)[1], rng, rng.choice([2, 3, 4, 5, 9])) + filler[1]))
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            score = decontamination.align(text, item)
            if score >= 0.5 and score * len(item) >= min(len(item), 5) - 1e-9:
                expected[doc_id, item_id] = max(score, expected.get((doc_id, item_id), 0))
    got = decontamination.contaminated(spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string").repartition(3),
                                       spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string"),
                                       words_per_pass=per_pass).collect()
    assert len(got) == len(expected) > 150
    assert {(r.doc_id, r.item_id): r.score for r in got} == expected


@pytest.mark.parametrize("every,score", [(3, 0.5125), (4, 0.625), (5, 0.7)])
def test_copies_with_every_few_words_changed_are_found(spark, every, score):
    item = [f"w{i}" for i in range(40)]
    text = " ".join(f"new{i}" if i % every == every - 1 else w for i, w in enumerate(item))
    got = decontamination.contaminated(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [r.score for r in got] == [pytest.approx(score, abs=0.02)]


def test_many_edited_copies_are_found_beside_one_exact_text(spark):
    item = invented("aa", 39, 3).split()
    edited = [f"new{i}" if i in (7, 15, 23, 31) else w for i, w in enumerate(item)]
    rows = [(0, " ".join(item))] + [(i, f"{i} " + " ".join(edited)) for i in range(1, 31)]
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, j) for i in range(31) for j in (1, 2)}


def test_a_long_item_with_long_insertions_is_scored_as_one(spark):
    item, added = invented("aa", 200, 4).split(), invented("bb", 130, 5).split()
    text = " ".join(item[:67] + added[:65] + item[67:134] + added[65:] + item[134:])
    got = decontamination.contaminated(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [r.score for r in got] == [0.675]


def test_empty_sides(spark, mixed):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(mixed, none).count() == 0
    assert decontamination.contaminated(mixed.limit(0), none).count() == 0


def test_pipeline_drops_copies_leaks_and_unreadable_texts(spark, scratch):
    texts = {i: invented("aa" if i % 2 else "bb", 120, i) for i in range(40)}
    leak = invented("aa", 50, 99)
    near = texts[3] + " " + texts[3].split()[0]
    rows = [*texts.items(), (50, texts[1]), (51, near), (52, texts[5] + " " + leak), (53, None), (54, "!!")]
    docs = spark.createDataFrame([(i, t, ("aa" if i % 2 else "bb"), "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(texts) <= set(got) and not {50, 52, 53, 54} & set(got)
    assert all(len(r.ids) == 4 * r.n_tokens for r in got.values())


def test_texts_in_no_learned_language_go(spark, monkeypatch):
    rows = [(i, invented("aa" if i % 2 else "bb", 60, i), "aa" if i % 2 else "bb") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, "ж", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert set(range(200)) <= kept
    # No text can be surer than certain.
    monkeypatch.setattr(corpus_pipeline, "MIN_LANGUAGE_LEAD", 1.01)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 0
