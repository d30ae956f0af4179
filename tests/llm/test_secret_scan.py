"""Held-out accuracy on made-up credentials and look-alikes."""

import random

from cellarstar.llm import secret_scan

rng = random.Random(8)


def finding(i):
    """An invented credential for odd i, an invented look-alike for even i."""
    if i % 2:
        return "".join(rng.choices("abcdefghkmnpqrstuvwxyzABCDEFGHKLMNPQR0123456789", k=rng.randint(20, 44))) + "7", "api_key = '", "'"
    return rng.choice([f"user-profile-service-{i}-latest", f"{rng.randrange(10 ** 17, 10 ** 18)}", f"static/image/index-{i}/page"]), "see file ", " there"


def test_look_alikes_go_and_credentials_stay(spark):
    labelled = spark.createDataFrame([(*finding(i), None, i % 2) for i in range(400)],
                                     "match string, before string, after string, path string, label int")
    rows = [finding(i) for i in range(200)]
    docs = [(i, f"é {b}{m}{a}", "src", 0.5) for i, (m, b, a) in enumerate(rows)]
    docs += [(900, None, None, 0.1), (901, "", "x", 0.1), (902, "a" * 50_000 + " " + "1" * 50_000, "x", 0.1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, score double").repartition(3)
    got = {r.doc_id: r for r in secret_scan.find(frame, labelled).collect()}
    hits = sum((i in got) == (i % 2 == 1) for i in range(200))
    assert hits >= 196 and not {900, 901} & set(got)
    one = got[next(i for i in got if i < 200)]
    assert docs[one.doc_id][1][one.start:one.end] == rows[one.doc_id][0]
    assert {r.score for r in secret_scan.find(frame, labelled.where("label = 1")).collect()} == {1.0}
    assert secret_scan.find(frame, labelled.where("label = 0")).count() == 0
    assert secret_scan.find(frame.limit(0), labelled).count() == 0
    assert secret_scan.find(frame, labelled.limit(0)).count() >= 200


def test_every_form_of_credential_is_a_candidate(spark):
    # All values are made up for the test.
    texts = {1: ("see qwmznxbvtrplkjhgfdsqwxyz there.", "qwmznxbvtrplkjhgfdsqwxyz"), 2: ("use eyJh.eyJzdWIi.c2ln-X1 now.", "eyJh.eyJzdWIi.c2ln-X1"),
             3: ("password: hunter2", "hunter2"), 4: ("PWD='p!x$' ok", "p!x$"), 5: ("db_password=letmein", "letmein"),
             6: ('{"secret": "a=b c"}', None), 7: ("the secret: people like it", None), 8: ("token=ab12cd34ef56ab78", "ab12cd34ef56ab78"),
             9: ("." * 40_000, None), 10: ("a." * 40_000 + "b", "a." * 40_000 + "b"), 11: ("---------------------", None),
             12: ('"api_key" : "Zx9-Q"', "Zx9-Q")}
    docs = spark.createDataFrame([(i, t, None) for i, (t, _) in texts.items()], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secret_scan.candidates(docs.unionByName(docs)).where("match IS NOT NULL").collect()}
    assert {i: r.match for i, r in got.items()} == {i: m for i, (_, m) in texts.items() if m}
    assert all(texts[i][0][r.start:r.end] == r.match for i, r in got.items())


def test_documents_label_their_own_candidates(spark, scratch):
    # Invented credentials under several names, and hashes, addresses and long words beside them.
    def text(i):
        value = "".join(rng.choices("abcdefghkmnpqrstuvwxyzABCDEFGHKLMNPQR0123456789", k=24)) + "7"
        return (f"password = '{value}' end", f"commit {rng.randrange(16 ** 40):040x} fixed", "a counterrevolutionary thing",
                f"secret: {value} end", "http://www.example.org/some/long/page")[i % 5]

    docs = spark.createDataFrame([(i, text(i), "src") for i in range(500)] + [(None, None, None)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id for r in secret_scan.document_secrets(spark, scratch).collect()}
    secrets = {i for i in range(500) if i % 5 in (0, 3)}
    assert len(got & secrets) >= 198 and len(got - secrets) <= 5


def test_dictionary_comes_from_the_documents(spark):
    # Made-up texts; the word in capitals, the one with a digit and the one in a single text stay out.
    texts = ["marble stairs, marble SHOUTING w0rds", "old stairs. marble", "only oncehere", None, "", "stairs marble"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert set(secret_scan.dictionary(docs)) - set(secret_scan.NAME_PARTS) == {"marble", "stairs"}
    assert set(secret_scan.dictionary(docs, 1)) - set(secret_scan.NAME_PARTS) == {"marble"}
    assert secret_scan.dictionary(docs.limit(0)) == sorted(secret_scan.NAME_PARTS, key=lambda w: (-len(w), w))
