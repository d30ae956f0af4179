"""Spans against a plain reading of the rules; all identifiers are made up."""

import hashlib
import random
import re

from cellarstar.llm import personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(
            d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in RULES.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def test_fixed_kinds_equal_the_rules(spark):
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "é 10.0.0.255", "1.2.3.4.5.6.7.8", "999.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567",
             "+1 2", " ", "  ", "@", "-", ".", "+", "0", "🙂", "5500005555555559", "me@a.b_c@d.ef", "word", "00010.1.1.1"]
    texts = [None, "", "1" * 60_000, "a" * 60_000, "1 2 " * 9_000, "+1" + "-" * 5000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(250)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, kind string").repartition(4)
    got = {r.doc_id: r for r in personal_data.summary(personal_data.find(docs)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = expected(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert got[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (text or "")[:80]
        assert tuple(got[i])[1:5] == tuple(sum(k == s[0] for s in spans) for k in RULES)
        assert got[i].spans.startswith(joined)


def test_context_of_seeds_reveals_unseen_identifiers(spark):
    rows = [(i, f"Please contact me under {i}user@mail{i}.example or later.") for i in range(9)]
    rows += [(20, "Please contact me under AB-77123 or later."), (21, "the best of all A3800 machines"), (21, "the best of all A3800 machines")]
    got = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).where("kind = 'id'").collect()
    assert [(r.doc_id, r.match) for r in got] == [(20, "AB-77123")]


def test_short_contexts_on_both_sides_count_and_loose_words_do_not(spark):
    rows = [(i, f"w{'abcdefghijkl'[i]} q{'abcdefghijkl'[i]} Phone: user{i}@mail.example z{'abcdefghijkl'[i]}") for i in range(12)]
    rows += [(20 + i, f"{'abcdefghijkl'[i]}x the user{i}@post.example reachable {'abcdefghijkl'[i]}y") for i in range(12)]
    rows += [(40, "other words Phone: AB-77123 end"), (41, "some CD-88123 reachable now"), (42, "all the EF-99123 things"), (43, "the cat and the dog " * 9)]
    got = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).where("kind = 'id'").collect()
    assert {(r.doc_id, r.match) for r in got} == {(40, "AB-77123"), (41, "CD-88123")}


def test_discovered_identifiers_are_seeds_for_further_contexts(spark):
    rows = [(i, f"Contact: user{i}@mail.example") for i in range(100)]
    rows += [(200 + i, f"Contact: KD-{7000 + i}") for i in range(20)] + [(300 + i, f"Customer: KD-{7000 + i}") for i in range(20)]
    rows += [(400, "Customer: KD-9999")]
    got = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).where("kind = 'id'").collect()
    assert {r.doc_id for r in got} == {*range(200, 220), *range(300, 320), 400}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.summary(personal_data.find(none)).count() == 0
