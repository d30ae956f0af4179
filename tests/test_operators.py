import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellarstar.operators.combine import group_total, union_distinct_tagged
from cellarstar.operators.dimensional import add_unknown_member, calendar_days, closing_snapshot
from cellarstar.operators.keys import assign_keys
from cellarstar.operators.lookup import bounded_broadcast, enrich, first_per_key, lookup_key
from cellarstar.operators.quality import (
    check_constraints, duplicate_keys, orphan_audit, pattern_violations, reconcile_keys,
)
from cellarstar.operators.ranks import rows_below
from cellarstar.operators.rules import band_case, band_join, best_rule, best_rule_bucketed, best_rule_searched
from cellarstar.operators.temporal import interval_join, validity_intervals
from cellarstar.session import materialize

T = dt.datetime


def history_and_facts(spark, seed=7, products=6, facts=400):
    rnd = random.Random(seed)
    hist = []
    for p in range(products):
        for _ in range(rnd.randint(0, 4)):
            hist.append((p, T(2000 + rnd.randint(0, 5), rnd.randint(1, 12), 1), float(rnd.randint(1, 9))))
    hist.append((1, None, 3.0))  # a version with no start never matches
    rows = [(i, rnd.randint(-1, products), None if rnd.random() < 0.1 else
             T(1999 + rnd.randint(0, 8), rnd.randint(1, 12), rnd.randint(1, 28)))
            for i in range(facts)]
    h = spark.createDataFrame(hist, "k int, start timestamp_ntz, v double")
    f = spark.createDataFrame(rows, "id int, k int, ts timestamp_ntz")
    per = h.groupBy("k", "start").agg(F.max("v").alias("v"))
    return validity_intervals(per, "k", "start"), f, hist, rows


def brute_force(hist, rows, undated_open=True):
    """Latest version starting at or before ts (undated: latest version)."""
    by_key = {}
    for k, start, v in hist:
        if start is not None:
            by_key.setdefault(k, {})
            by_key[k][start] = max(v, by_key[k].get(start, v))
    out = {}
    for i, k, ts in rows:
        versions = sorted(by_key.get(k, {}).items())
        if ts is None:
            out[i] = versions[-1][1] if versions and undated_open else None
        else:
            cands = [v for s, v in versions if s <= ts]
            out[i] = cands[-1] if cands else None
    return out


def test_interval_join_strategies_match_brute_force(spark):
    iv, facts, hist, rows = history_and_facts(spark)
    expected = brute_force(hist, rows)
    for strategy in ("broadcast", "bucketed"):
        got = interval_join(facts, iv, "k", "ts", ["v"], strategy=strategy)
        assert got.count() == len(rows)  # never multiplies rows
        assert {r["id"]: r["v"] for r in got.collect()} == expected, strategy


@pytest.mark.parametrize("strategy", ["broadcast", "bucketed"])
def test_a_row_joins_every_overlapping_period_that_holds_it(spark, strategy):
    start = dt.datetime(2001, 1, 15)
    periods = [(i % 2, start + dt.timedelta(days=9 * i), start + dt.timedelta(days=9 * i + 70 * (i % 4)), i) for i in range(12)]
    rows = [(i % 3, start + dt.timedelta(days=5 * i - 20), i) for i in range(60)] + [(1, None, 60)]
    got = interval_join(spark.createDataFrame(rows, "k int, ts timestamp_ntz, i int"),
                        spark.createDataFrame(periods, "k int, valid_from timestamp_ntz, valid_to timestamp_ntz, v int"),
                        "k", "ts", ["v"], undated="none", strategy=strategy, how="inner")
    expected = [(i, v) for k, ts, i in rows for p, a, b, v in periods if k == p and ts is not None and a <= ts < b]
    assert sorted((r.i, r.v) for r in got.collect()) == sorted(expected)


def test_interval_join_undated_none(spark):
    iv, facts, hist, rows = history_and_facts(spark, seed=3)
    expected = brute_force(hist, rows, undated_open=False)
    got = interval_join(facts, iv, "k", "ts", ["v"], undated="none", strategy="bucketed")
    assert {r["id"]: r["v"] for r in got.collect()} == expected


def test_validity_intervals_do_not_overlap(spark):
    iv, *_ = history_and_facts(spark, seed=11, products=20)
    rows = [r for r in iv.collect() if r["start" if "start" in iv.columns else "valid_from"]]
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append((r["valid_from"], r["valid_to"]))
    for spans in by_key.values():
        spans.sort()
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to == b_from
        assert spans[-1][1] is None


def test_assign_keys_range_on_sampled_bounds(spark):
    """Enough rows that range bounds come from sampling, with many ties."""
    df = spark.range(60000).select((F.col("id") % 977).alias("a"), (F.col("id") % 13).alias("b"))
    keyed = assign_keys(df.repartition(6), ["a", "b"], "key", 1, method="range", partitions=7)
    stats = keyed.agg(F.count(F.lit(1)), F.count_distinct("key"), F.min("key"), F.max("key")).first()
    assert tuple(stats) == (60000, 60000, 1, 60000)
    w = Window.orderBy("key")
    ordered = keyed.withColumn("prev_a", F.lag("a").over(w)).withColumn("prev_b", F.lag("b").over(w))
    assert ordered.where("prev_a > a OR (prev_a = a AND prev_b > b)").count() == 0


def test_assign_keys_in_ranges_of_a_stored_column(spark, scratch, monkeypatch):
    """Rows are neither sampled nor written in between; a value too frequent for one range is numbered the general way."""
    from cellarstar.operators import keys
    written = []
    monkeypatch.setattr(keys, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    monkeypatch.setattr(keys, "single_task_limit", lambda _: 1000)
    a = F.when(F.col("id") % 50 != 0, F.hash("id").cast("long") * 1_000_003)
    even = spark.range(5000).select(a.alias("a"), (F.col("id") % 13).alias("b"))
    hot = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("a"), (F.col("id") % 13).alias("b"))
    for name, df, copies in (("even", even, 0), ("hot", hot, 1)):
        df.write.parquet(f"{scratch}/{name}")
        stored = spark.read.parquet(f"{scratch}/{name}")
        got = assign_keys(stored, ["a", "b"], "key", 4, method="range", partitions=7, leading=stored.select("a"))
        expected = assign_keys(stored, ["a", "b"], "key", 4, method="window")
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        assert len(written) == copies


def test_assign_keys_dense_and_partition_independent(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["a", "b", None]), rnd.randint(0, 30)) for _ in range(300)]
    df = spark.createDataFrame(data, "s string, n int")
    window = assign_keys(df, ["s", "n"], "key", 10, method="window")
    ranged = assign_keys(df.repartition(7), ["s", "n"], "key", 10, method="range", partitions=5)
    w = sorted(tuple(r) for r in window.collect())
    r = sorted(tuple(r) for r in ranged.collect())
    assert w == r
    assert sorted(x[0] for x in w) == list(range(10, 310))
    expected_order = sorted(data, key=lambda t: ((t[0] is not None, t[0] or ""), t[1]))
    assert [(s, n) for _, s, n in sorted(w)] == expected_order


def test_group_total_matches_window(spark):
    rows = [(1, 2.0), (1, None), (2, 5.0), (None, 1.0), (None, 2.0), (3, None)]
    df = spark.createDataFrame(rows, "b int, g double")
    got = sorted((tuple(r) for r in group_total(df, ["b"], "g", "t").collect()),
                 key=lambda t: (t[0] is None, t[0] or 0, t[1] is None, t[1] or 0))
    w = df.withColumn("t", F.sum("g").over(Window.partitionBy("b")))
    exp = sorted((tuple(r) for r in w.collect()),
                 key=lambda t: (t[0] is None, t[0] or 0, t[1] is None, t[1] or 0))
    assert got == exp


def test_first_per_key_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "z"), (1, "b", "y"), (1, "a", None), (2, None, "q")],
                               "k int, t string, n string")
    got = {r["k"]: r["n"] for r in first_per_key(df, ["k"], [("t", False)], ["n"]).collect()}
    assert got == {1: None, 2: "q"}


def rules_frame(spark):
    rules = [(1, T(2005, 1, 1), T(2005, 12, 31), 50.0, 10),
             (2, T(2005, 1, 1), None, 100.0, 5),
             (3, T(2005, 1, 1), None, 100.0, None),
             (4, T(2006, 1, 1), T(2005, 1, 1), 10.0, 30)]
    return spark.createDataFrame(rules, "id long, f timestamp_ntz, u timestamp_ntz, thr double, "
                                        "pct smallint")


def test_few_rules_are_compiled(spark, monkeypatch):
    """A short list becomes a CASE chain, with the same choice as filtering an array."""
    from cellarstar.operators import rules
    facts = spark.range(300).select((F.col("id") - 1).alias("amt")).withColumn("amt", F.when(F.col("amt") >= 0, F.col("amt")))
    order = [F.col("thr").desc(), F.col("pct").desc_nulls_last(), F.col("id").desc()]
    found = []
    for limit in (rules.RULE_CASE_LIMIT, 0):
        monkeypatch.setattr(rules, "RULE_CASE_LIMIT", limit)
        out = facts.withColumn("w", best_rule(rules_frame(spark), order, lambda r: F.col("amt") >= r["thr"]))
        assert ("lambdafunction" in out._jdf.queryExecution().optimizedPlan().toString()) == (limit == 0)
        found.append(sorted(map(str, out.collect())))
    assert found[0] == found[1]


def test_best_rule_literal_and_bucketed_agree(spark):
    rules = rules_frame(spark)
    facts = spark.createDataFrame(
        [(T(2005, 7, 1), 60.0), (T(2006, 1, 1), 100.0), (T(2005, 12, 31, 10), 60.0),
         (T(2005, 8, 1), 120.0), (None, 500.0), (T(2004, 1, 1), 500.0)],
        "ts timestamp_ntz, amt double")
    order = [F.col("thr").desc(), F.col("pct").desc_nulls_last(), F.col("id").desc()]

    def pred(r):
        return ((r["f"] <= F.col("ts")) & (r["u"].isNull() | (F.col("ts") <= r["u"]))
                & (F.col("amt") >= r["thr"]))

    literal = facts.withColumn("w", best_rule(rules, order, pred)["id"])
    lit = {(r["ts"], r["amt"]): r["w"] for r in literal.collect()}
    assert lit == {(T(2005, 7, 1), 60.0): 1, (T(2006, 1, 1), 100.0): 2,
                   (T(2005, 12, 31, 10), 60.0): None, (T(2005, 8, 1), 120.0): 2,
                   (None, 500.0): None, (T(2004, 1, 1), 500.0): None}
    spread = rules.withColumn("_o1", -F.col("thr")).withColumn("_o2", F.col("pct").cast("int"))

    def cond(left, right):
        return ((right["f"] <= left["ts"]) & (right["u"].isNull() | (left["ts"] <= right["u"]))
                & (left["amt"] >= right["thr"]))

    won = best_rule_bucketed(facts, ["ts", "amt"], "ts", spread, "f", "u", cond,
                             [("_o1", False), ("_o2", True), ("id", True)], ["id"])
    buck = {(r["ts"], r["amt"]): r["id"] for r in won.collect()}
    assert buck == {k: v for k, v in lit.items() if v is not None}


def test_searched_rules_equal_trying_all(spark):
    rng = random.Random(4)
    start = T(2001, 1, 1)

    def moment():
        return start + dt.timedelta(days=rng.randrange(900), microseconds=rng.randrange(3))

    rules = [(i, None if i % 97 == 0 else moment(), None if i % 5 == 0 else moment(), float(rng.randrange(400)), rng.choice([None, 5, 10]))
             for i in range(10_001)]
    facts = [(i, None if i == 0 else rng.choice(rules)[1 + i % 2], None if i == 1 else float(rng.randrange(-1, 401))) for i in range(300)]
    got = best_rule_searched(
        spark.createDataFrame(facts, "i int, ts timestamp_ntz, amt double"), "ts", "amt",
        spark.createDataFrame(rules, "id long, f timestamp_ntz, u timestamp_ntz, thr double, pct smallint"), "f", "u", "thr",
        [F.col("thr").desc(), F.col("pct").desc_nulls_last(), F.col("id").desc()], ["id", "pct"])

    def best(ts, amount):
        fit = [r for r in rules if None not in (ts, amount, r[1]) and r[1] <= ts and (r[2] is None or ts <= r[2]) and amount >= r[3]]
        return max(fit, key=lambda r: (r[3], r[4] or -1, r[0]))[0] if fit else None

    assert {r.i: r.id for r in got.collect()} == {i: best(ts, amount) for i, ts, amount in facts}


@pytest.mark.parametrize("limit", ["2000000", "300"])
def test_long_band_tables_equal_trying_all(spark, limit):
    rng = random.Random(5)
    bands = [(i, lo, lo + rng.randrange(-3, 40), f"b{i}") for i in range(3_000) for lo in [rng.randrange(90_000)]] + [(-1, None, 5, "x")]
    values = [(rng.randrange(-50, 90_100),) for _ in range(2_000)] + [(7,)] * 50 + [(None,)]
    spark.conf.set("spark.cellarstar.broadcastMaxRows", limit)
    try:
        got = band_join(spark.createDataFrame(values, "v long"), "v", spark.createDataFrame(bands, "k long, lo long, hi long, name string"),
                        "lo", "hi", ["k", "name"]).collect()
    finally:
        spark.conf.unset("spark.cellarstar.broadcastMaxRows")
    held = sorted(((lo, hi, k) for k, lo, hi, _ in bands if lo is not None))

    def first(v):
        return None if v is None else next((k for lo, hi, k in held if lo <= v <= hi), None)

    assert sorted(((r.v, r.k, r.name) for r in got), key=str) == sorted(((v, first(v), None if first(v) is None else f"b{first(v)}") for v, in values), key=str)


def test_three_million_bands(spark):
    bands = spark.range(3_000_000).selectExpr("id * 10 AS lo", "id * 10 + 8 AS hi", "id AS k")
    values = spark.range(0, 30_000_050, 997).toDF("v")
    wrong = band_join(values, "v", bands, "lo", "hi", ["k"]).where("NOT k <=> IF(v % 10 = 9 OR v >= 30000000, NULL, v div 10)")
    assert wrong.count() == 0


def test_band_case(spark):
    bands = spark.createDataFrame([(1, 0, 12), (2, 13, 19), (5, 66, 66), (6, 67, 120)],
                                  "key int, lo int, hi int")
    df = spark.createDataFrame([(v,) for v in (12, 13, 66, 67, 120, -1, 121, None)], "a int")
    got = [r[0] for r in df.select(band_case(F.col("a"), bands, "lo", "hi", "key")).collect()]
    assert got == [1, 2, 5, 6, 6, None, None, None]


def test_bounded_broadcast_respects_limit(spark):
    df = spark.range(10)
    assert bounded_broadcast(df, max_rows=10)[1] is True
    assert bounded_broadcast(df, max_rows=9)[1] is False
    assert bounded_broadcast(df, max_rows=100, known_rows=5)[1] is True


def test_lookup_key_default_and_enrich_duplicates(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    dim = spark.createDataFrame([(1, 10)], "c int, k long")
    got = sorted(r["k"] for r in lookup_key(facts, dim, "c", "k", default=-1).collect())
    assert got == [-1, -1, 10]
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "c int, a string")
    try:
        enrich(facts, dup, "c", ["a"]).collect()
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert enrich(facts, dup, "c", ["a"], on_duplicate="expand").count() == 4
    assert enrich(facts, dup, "c", ["a"], on_duplicate="first").count() == 3


def test_union_distinct_tagged_collapses_within_source_only(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([(1, "x")], "id int, v string")
    assert union_distinct_tagged({"A": a, "B": b}, "src").count() == 2


def test_quality_checks_find_planted_defects(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    fact = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    report = check_constraints({"dim": dim, "fact": fact}, {"dim": "k"},
                               [("fact", "k", "dim", "k")])
    got = sorted(((r["check_kind"], r["value"] or "", r["rows"]) for r in report.collect()))
    assert got == [("foreign_key", "3", 1), ("primary_key", "", 1), ("primary_key", "1", 2)]
    assert duplicate_keys(dim, ["k"], report_null=True).count() == 2
    assert [r["k"] for r in orphan_audit(fact, dim, "k").collect()] in ([3, None], [None, 3])
    rec = reconcile_keys(fact, dim, "k").first()
    assert tuple(rec) == (2, 2, 1, 1)
    names = spark.createDataFrame([("Doe, J",), ("Doe J2",), (None,)], "n string")
    issues = pattern_violations(names, "n", {"no_comma": ~F.col("n").contains(","),
                                             "has_digit": F.col("n").rlike("[0-9]")}, ["n"])
    assert sorted(r["issue"] for r in issues.collect()) == ["has_digit", "no_comma"]


def test_unknown_member_calendar_and_snapshot(spark):
    dim = spark.createDataFrame([(10, "a")], "k long, v string")
    assert add_unknown_member(dim, {"k": -1, "v": "?"}).count() == 2
    years = spark.createDataFrame([(2004,)], "year int")
    hol = spark.createDataFrame([(dt.date(2004, 12, 25),), (None,)], "d date")
    cal = calendar_days(years, "year", hol)
    assert cal.count() == 366
    xmas = cal.where("date_key = date'2004-12-25'").first()
    assert (xmas["is_holiday"], xmas["day_name"], xmas["month_name"], xmas["half"]) == (
        True, "Saturday", "December", 2)
    readings = spark.createDataFrame([(1, 5, 100, 7), (1, 5, 100, 9), (1, 4, 999, 1)],
                                     "p int, day int, clock int, q int")
    snap = closing_snapshot(readings, ["p"], [("day", True), ("clock", True), ("q", True)], "q",
                            "closing", count_as="n").first()
    assert (snap["closing"], snap["n"]) == (9, 3)


def test_shape_operators(spark):
    from cellarstar.operators.shape import apply_discount, conform, drop_null_keys, fill_defaults
    df = spark.createDataFrame([(7.9, "07/01/2000", None), (None, "12/31/1999", 15)],
                               "EMPLOYEE_ID double, HIRED string, PCT smallint")
    out = conform(df, "employee_id int, hire_date date, note string",
                  {"employee_id": "EMPLOYEE_ID", "hire_date": "HIRED"},
                  {"hire_date": "MM/dd/yyyy"})
    assert [tuple(r) for r in out.collect()] == [(7, dt.date(2000, 7, 1), None),
                                                 (None, dt.date(1999, 12, 31), None)]
    assert drop_null_keys(df, ["EMPLOYEE_ID"]).count() == 1
    filled = fill_defaults(df, {"PCT": 0, "EMPLOYEE_ID": -1.0})
    assert sorted(r["PCT"] for r in filled.collect()) == [0, 15]
    disc = apply_discount(df.withColumn("amt", F.lit(200.0)), "amt", "PCT").collect()
    assert sorted((r["discount_rate"], r["net"]) for r in disc) == [(0.0, 200.0), (0.15, 170.0)]


def test_asof_join_and_key_lookup(spark):
    from cellarstar.operators.temporal import all_versions_join, asof_join, asof_key_lookup
    hist = spark.createDataFrame([(1, T(2005, 1, 1), 2.0, 10), (1, T(2006, 1, 1), 2.5, 11),
                                  (1, T(2006, 1, 1), 3.0, 13), (2, T(2005, 6, 1), 4.0, 12)],
                                 "p int, start timestamp_ntz, price double, key long")
    facts = spark.createDataFrame([(1, T(2005, 7, 1)), (1, T(2006, 2, 1)), (1, None),
                                   (2, T(2005, 2, 1)), (3, T(2005, 2, 1))],
                                  "p int, ts timestamp_ntz")
    got = asof_join(facts, hist, "p", "ts", "start", ["price", "key"],
                    order=[("price", True), ("key", False)])
    rows = sorted(((r["p"], r["ts"] is None, r["price"]) for r in got.collect()),
                  key=lambda t: (t[0], t[1], t[2] or 0))
    assert rows == [(1, False, 2.0), (1, False, 3.0), (1, True, 3.0), (2, False, None),
                    (3, False, None)]
    keys = asof_key_lookup(facts, hist, "p", "ts", "start", "key", order=[("price", True)])
    assert sorted((r["key"] or 0) for r in keys.collect()) == [0, 0, 0, 10, 13]
    assert all_versions_join(facts, hist, "p").count() == 3 * 3 + 1 + 1


def test_band_join_and_star_query(spark):
    from cellarstar.operators.star import star_query
    bands = spark.createDataFrame([(1, 0, 12, "kid"), (2, 13, 19, "teen")],
                                  "key int, lo int, hi int, label string")
    people = spark.createDataFrame([(5,), (13,), (40,), (None,)], "age int")
    got = sorted((r["age"] or -1, r["key"], r["label"]) for r in
                 band_join(people, "age", bands, "lo", "hi", ["key", "label"]).collect())
    assert got == [(-1, None, None), (5, 1, "kid"), (13, 2, "teen"), (40, None, None)]
    fact = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0), (3, 2.0)], "k int, amt double")
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "k int, grp string")
    out = star_query(fact, {"k": (dim, ["grp"])}, ["grp"],
                     {"amount": ("sum", "amt"), "lines": ("count", "amt")})
    assert sorted(tuple(r) for r in out.collect()) == [("a", 16.0, 3), ("b", 2.0, 1)]


def test_sql_functions(spark):
    from cellarstar.functions.sql import register_sql_functions
    register_sql_functions(spark)
    row = spark.sql("SELECT keep_date_chars('1x2/0 3/19a80') a, normalize_zip(' 4032') b, "
                    "elapsed_years(date'2001-01-01', date'2005-01-01') c").first()
    assert tuple(row) == ("12/03/1980", "00000", 4)


def test_profiling_operators(spark):
    from cellarstar.operators.quality import (
        conformance_count, distinct_values, lookup_rows, preview, sort_rows, value_counts,
        value_range,
    )
    df = spark.createDataFrame([("b", " 12345"), (None, "1234"), ("a", None), ("b", "x2345")],
                               "s string, z string")
    assert tuple(value_range(df, ["s"]).first()) == ("a", "b")
    assert sorted((r["s"] or "") for r in distinct_values(df, "s").collect()) == ["", "a", "b"]
    c = conformance_count(df, "z", F.trim("z").rlike(r"^[0-9]{5}\z")).first()
    assert (c["non_null"], c["passed"]) == (3, 1)
    assert [r["s"] for r in sort_rows(df, ["s"]).collect()] == [None, "a", "b", "b"]
    assert [r["s"] for r in preview(df, 2, ["s"]).collect()] == [None, "a"]
    assert lookup_rows(df, "s", "b").count() == 2
    assert [tuple(r) for r in value_counts(df, "s").collect()] == [(None, 1), ("a", 1), ("b", 2)]


def test_rows_below_counts_strictly_smaller_values(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(40), round(rng.gauss(0, 1), 1)) for i in range(500)]
    got = rows_below(spark.createDataFrame(rows, "i int, a int, b double"), ["a", "b"]).collect()
    assert sorted((r.i, r.a_below, r.b_below) for r in got) == [
        (i, sum(x[1] < a for x in rows), sum(x[2] < b for x in rows)) for i, a, b in rows]


def test_key_checks_do_not_copy_rows_for_every_column(spark):
    fact = spark.createDataFrame([(1, 1, 5), (2, 1, None), (2, 9, 6)], "k int, a int, b int")
    dim = spark.createDataFrame([(1,), (5,)], "k int")
    report = check_constraints({"fact": fact, "dim": dim}, {"fact": "k", "dim": "k"}, [("fact", "a", "dim", "k"), ("fact", "b", "dim", "k")])
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in report.collect()) == [
        ("foreign_key", "fact", "a", "9", 1), ("foreign_key", "fact", "b", "6", 1), ("primary_key", "fact", "k", "2", 2)]
