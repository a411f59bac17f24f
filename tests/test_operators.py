"""Hand-worked cases and brute-force checks of the operators on small rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from creditlens.functions import row_mean, row_std, row_sum_zero_missing, smoothed_ratio
from creditlens.operators import metrics, statistics
from creditlens.operators.encoding import align_columns, fill_zero, label_encode, pooled_vocabulary
from creditlens.operators.join import ColumnClashError, KeyMismatchError, attach_by_key, left_enrich
from creditlens.operators.links import audit_links
from creditlens.operators.ordering import running_totals
from creditlens.operators.rollup import bureau_rollup, installment_rollup, pos_cash_rollup
from creditlens.operators.sampling import (
    StratificationError,
    balanced_weights,
    positive_weight,
    stratified_folds,
    stratified_split,
)
from creditlens.operators.statistics import (
    describe_column,
    exact_quantiles,
    fit_approx_medians,
    fit_medians,
    fit_standard_scale,
)
from creditlens.plans.features import application_features
from creditlens.sources.checkpoint import read_checkpoint
from creditlens.sources.downcast import narrowed_types, profile_table


def test_smoothed_ratio_edge_cases(spark):
    df = spark.createDataFrame([(100.0, 99.0), (100.0, 0.0), (100.0, -1.0), (0.0, -1.0),
                                (-5.0, -1.0), (100.0, None), (None, 3.0)], "a double, b double")
    got = [r[0] for r in df.select(smoothed_ratio("a", "b")).collect()]
    assert got[:4] == [1.0, 100.0, math.inf, None]
    assert got[4] == -math.inf and got[5] is None and got[6] is None


def test_row_statistics_skip_missing(spark):
    df = spark.createDataFrame([(0.2, 0.4, 0.6), (0.2, None, None), (None, None, None),
                                (0.5, 0.5, None)], "a double, b double, c double")
    rows = df.select(row_mean(["a", "b", "c"]).alias("m"), row_std(["a", "b", "c"]).alias("s"),
                     row_sum_zero_missing(["a", "b", "c"], "double").alias("t")).collect()
    assert rows[0]["m"] == pytest.approx(0.4) and rows[0]["s"] == pytest.approx(0.2)
    assert rows[1]["m"] == pytest.approx(0.2) and rows[1]["s"] is None
    assert rows[2]["m"] is None and rows[2]["s"] is None and rows[2]["t"] == 0.0
    assert rows[3]["s"] == 0.0


def test_application_features_hand_worked(spark):
    # Made-up applicants for the test.
    df = spark.createDataFrame(
        [(1, 365243, -14610, 100.0, 99.0, 10.0, 1.0, 0.2, 0.4, 0.6, 1, None, 1),
         (2, -1461, -14610, 100.0, -1.0, None, None, None, None, None, None, None, None)],
        "SK_ID_CURR long, DAYS_EMPLOYED long, DAYS_BIRTH long, AMT_CREDIT double, "
        "AMT_INCOME_TOTAL double, AMT_ANNUITY double, CNT_FAM_MEMBERS double, "
        "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, FLAG_DOCUMENT_2 long, "
        "FLAG_DOCUMENT_3 long, OLD_FLAG_DOC long")
    r = {row["SK_ID_CURR"]: row for row in application_features(df).collect()}
    assert r[1]["DAYS_EMPLOYED"] is None and r[1]["DAYS_EMPLOYED_ANOM"] == 1
    assert r[2]["DAYS_EMPLOYED"] == -1461 and r[2]["DAYS_EMPLOYED_ANOM"] == 0
    assert r[1]["AGE_YEARS"] == pytest.approx(40.0) and r[2]["EMPLOYED_YEARS"] == pytest.approx(4.0)
    assert r[1]["EMPLOYED_YEARS"] is None
    assert r[1]["CREDIT_INCOME_RATIO"] == 1.0 and r[2]["CREDIT_INCOME_RATIO"] == math.inf
    assert r[1]["EXT_SOURCE_MEAN"] == pytest.approx(0.4) and r[1]["EXT_SOURCE_STD"] == pytest.approx(0.2)
    assert r[1]["DOC_COUNT"] == 2 and r[2]["DOC_COUNT"] == 0
    assert df.columns == application_features(df).columns[:len(df.columns)]


def test_bureau_rollup_hand_worked(spark):
    b = spark.createDataFrame([(1, "Active", -100, None), (1, None, -300, None),
                               (None, "Active", -5, 10.0), (2, "active", -7, 4.0),
                               (2, "Active ", -7, 4.0)],
                              "SK_ID_CURR long, CREDIT_ACTIVE string, DAYS_CREDIT long, "
                              "AMT_CREDIT_SUM double")
    r = {row["SK_ID_CURR"]: row for row in bureau_rollup(b).collect()}
    assert set(r) == {1, 2}
    assert r[1]["BUREAU_DAYS_CREDIT_MEAN"] == -200.0 and r[1]["BUREAU_DAYS_CREDIT_MAX"] == -100
    assert r[1]["BUREAU_AMT_CREDIT_SUM_MEAN"] is None and r[1]["BUREAU_AMT_CREDIT_SUM_SUM"] == 0.0
    assert r[1]["BUREAU_ACTIVE_MEAN"] == 0.5 and r[2]["BUREAU_ACTIVE_MEAN"] == 0.0
    assert r[2]["BUREAU_AMT_CREDIT_SUM_SUM"] == 8.0


def test_installment_and_pos_rollups_hand_worked(spark):
    i = spark.createDataFrame([(1, -8.0, -10.0, 50.0, 99.0), (1, None, -40.0, None, 99.0)],
                              "SK_ID_CURR long, DAYS_ENTRY_PAYMENT double, DAYS_INSTALMENT double, "
                              "AMT_PAYMENT double, AMT_INSTALMENT double")
    r = installment_rollup(i).first()
    assert (r[1], r[2], r[3], r[4]) == (2.0, 2.0, 0.5, 50.0)
    p = spark.createDataFrame([(1, 0), (1, 6), (1, None)], "SK_ID_CURR long, SK_DPD long")
    r = pos_cash_rollup(p).first()
    assert r["POS_SK_DPD_MEAN"] == 3.0 and r["POS_DPD_FLAG_MEAN"] == pytest.approx(1 / 3)


def test_vocabulary_codes_follow_code_points(spark):
    train = spark.createDataFrame([("b",), ("Z",), (None,)], "C string")
    test = spark.createDataFrame([("a",)], "C string")
    vocab = pooled_vocabulary([train, test], ["C"])
    codes = {r["VALUE"]: r["CODE"] for r in vocab.collect()}
    assert codes == {"None": 0, "Z": 1, "a": 2, "b": 3}
    enc = label_encode(train.unionByName(test), vocab, ["C"])
    assert [r["C"] for r in enc.collect()] == [3, 1, 0, 2]
    unseen = label_encode(spark.createDataFrame([("zzz",)], "C string"), vocab, ["C"])
    assert unseen.first()["C"] == 4


def test_label_encode_join_path_matches_literal_path(spark):
    train = spark.createDataFrame([(str(i % 7),) for i in range(30)] + [(None,)], "C string")
    vocab = pooled_vocabulary([train], ["C"])
    a = [r["C"] for r in label_encode(train, vocab, ["C"]).collect()]
    b = [r["C"] for r in label_encode(train, vocab, ["C"], literal_rows=0).orderBy("C").collect()]
    assert sorted(a) == b


def test_align_and_fill(spark):
    df = spark.createDataFrame([(1, None, 5)], "c long, a double, x long")
    out = align_columns(df, ["a", "b"])
    assert out.columns == ["a", "b"] and out.first()["b"] == 0
    filled = fill_zero(spark.createDataFrame([(None, float("inf"))], "a double, b double"), ["a", "b"])
    assert filled.first()["a"] == 0.0 and filled.first()["b"] == math.inf


def test_left_enrich_keeps_rows_and_rejects_clashes(spark):
    base = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    t = spark.createDataFrame([(1, 5.0)], "SK_ID_CURR long, X double")
    out = left_enrich(base, [("t", t)])
    assert sorted((r[0], r[1]) for r in out.collect()) == [(1, 5.0), (2, None)]
    with pytest.raises(ColumnClashError):
        left_enrich(base, [("t", t), ("u", t)])


def test_attach_by_key_fails_on_mismatch(spark):
    base = spark.createDataFrame([(1, 0), (2, 1)], "SK_ID_CURR long, TARGET int")
    good = spark.createDataFrame([(2, 0.9), (1, 0.1)], "SK_ID_CURR long, SCORE double")
    out = {r[0]: (r[1], r[2]) for r in attach_by_key(base, good).collect()}
    assert out == {1: (0, 0.1), 2: (1, 0.9)}
    for bad in ([(1, 0.1)], [(1, 0.1), (2, 0.2), (2, 0.3)], [(1, 0.1), (2, 0.2), (3, 0.3)],
                [(1, 0.1), (2, 0.2), (None, 0.3)]):
        with pytest.raises(KeyMismatchError):
            attach_by_key(base, spark.createDataFrame(bad, "SK_ID_CURR long, SCORE double"))


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_pairwise_count(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.random() < 0.2, round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame([(int(y), s) for y, s in rows], "TARGET int, SCORE double")
    expected = _brute_auc([int(y) for y, _ in rows], [s for _, s in rows])
    assert metrics.roc_auc(df).first()["AUC"] == pytest.approx(expected, abs=1e-12)
    approx = metrics.approx_roc_auc(df, n_bins=50).first()["AUC_APPROX"]
    assert abs(approx - expected) <= 0.002


def test_auc_hand_worked_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "TARGET int, SCORE double")
    assert metrics.roc_auc(df).first()["AUC"] == 0.875
    one = spark.createDataFrame([(0, 0.1), (0, 0.4)], "TARGET int, SCORE double")
    assert metrics.roc_auc(one).first()["AUC"] is None


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(g, float(v), rnd.randint(0, 9)) for g in ("a", "b") for v in rnd.sample(range(5000), 700)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r["g"], r["v"]): r["w_before"] for r in
           running_totals(df, ["g"], "v", ["w"], n_buckets=16).collect()}
    for g in ("a", "b"):
        acc = 0
        for _, v, w in sorted(x for x in rows if x[0] == g):
            assert got[(g, v)] == acc
            acc += w


def test_roc_curve_drops_collinear_points(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.7), (0, 0.6), (1, 0.5)],
                               "TARGET int, SCORE double")
    pts = [(r["POINT"], r["THRESHOLD"], r["FPR"], r["TPR"])
           for r in metrics.roc_curve(df).orderBy("POINT").collect()]
    assert pts[0] == (0, math.inf, 0.0, 0.0)
    assert [p[1] for p in pts[1:]] == [0.9, 0.8, 0.6, 0.5]
    assert pts[-1][2:] == (1.0, 1.0)


def test_roc_curve_equals_a_walk_over_all_scores(spark):
    """Two series with ties, equal steps that go on over bucket borders, and one of a single class."""
    rnd = random.Random(4)
    rows = [("many", rnd.randint(0, 1), rnd.randint(0, 3000) / 3000) for _ in range(6000)]
    rows += [("steps", i % 2, i // 2 / 1000) for i in range(2000)] + [("one", 1, 0.5), ("one", 1, 0.25)]
    scored = spark.createDataFrame(rows, "MODEL string, TARGET int, SCORE double")
    got = {}
    for r in metrics.roc_curve(scored, ["MODEL"]).orderBy("MODEL", "POINT").collect():
        got.setdefault(r.MODEL, []).append((r.POINT, r.THRESHOLD, r.FPR, r.TPR))
    for model in ("many", "steps", "one"):
        steps = {}
        for m, y, s in rows:
            if m == model:
                steps.setdefault(s, [0, 0])[y] += 1
        ordered = sorted(steps.items(), reverse=True)
        neg, pos = (sum(step[y] for _, step in ordered) for y in (0, 1))
        expected, fp, tp = [(0, math.inf, 0.0 if neg else None, 0.0)], 0, 0
        for i, (s, step) in enumerate(ordered):
            fp, tp = fp + step[0], tp + step[1]
            if i in (0, len(ordered) - 1) or step != ordered[i + 1][1]:
                expected.append((len(expected), s, fp / neg if neg else None, tp / pos))
        assert got[model] == expected


def test_f1_sweep_thresholds_and_report(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "TARGET int, SCORE double")
    sweep = metrics.f1_sweep(df).orderBy("T_INDEX").collect()
    assert len(sweep) == 50 and sweep[0]["THRESHOLD"] == 0.1 and sweep[-1]["THRESHOLD"] == 0.9
    assert sweep[0]["F1"] == pytest.approx(0.8)
    best = metrics.best_threshold(metrics.f1_sweep(df)).first()
    assert best["T_INDEX"] == 0 and best["BEST_THRESHOLD"] == 0.1
    pred = df.withColumn("PREDICTED", metrics.apply_threshold(F.col("SCORE"), 0.5))
    rep = {r["LABEL"]: r for r in metrics.classification_report(pred).collect()}
    assert rep["No Default"]["PRECISION"] == pytest.approx(2 / 3) and rep["Default"]["RECALL"] == 0.5
    assert rep["accuracy"]["F1"] == 0.75 and rep["accuracy"]["PRECISION"] is None


def test_histogram_bins_and_constant_series(spark):
    df = spark.createDataFrame([("x", 0.0), ("x", 0.5), ("x", 1.0), ("c", 2.0), ("c", 2.0)],
                               "SERIES string, SCORE double")
    rows = metrics.score_histogram(df).collect()
    x = {r["BIN"]: r["ROW_COUNT"] for r in rows if r["SERIES"] == "x" and r["ROW_COUNT"]}
    assert x == {0: 1, 30: 1, 59: 1}
    c = [r for r in rows if r["SERIES"] == "c"]
    assert len(c) == 60 and sum(r["ROW_COUNT"] for r in c) == 2
    assert min(r["BIN_LOW"] for r in c) == 1.5 and max(r["BIN_HIGH"] for r in c) == 2.5


def test_exact_and_approximate_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert fit_medians(df, ["x"]).first()["MEDIAN"] == 2.5
    d = describe_column(df, "x").first()
    assert (d["P25"], d["P50"], d["P75"]) == (1.75, 2.5, 4.75)
    assert d["STD"] == pytest.approx(4.082483, abs=1e-6)
    s = fit_standard_scale(df.na.drop(), ["x"]).first()
    assert s["MEAN"] == 4.0 and s["SCALE"] == pytest.approx(3.535534, abs=1e-6)
    const = fit_standard_scale(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"]).first()
    assert const["SCALE"] == 1.0
    rnd = random.Random(9)
    vals = [float(rnd.randint(0, 300)) for _ in range(3001)]
    big = spark.createDataFrame([(v,) for v in vals], "x double")
    approx = fit_approx_medians(big, ["x"]).first()
    ranks = sorted(vals)
    lo = ranks.index(approx["MEDIAN_APPROX"]) + 1
    hi = len(ranks) - ranks[::-1].index(approx["MEDIAN_APPROX"])
    assert lo - 3.001 <= len(vals) / 2 <= hi + 3.001


def test_exact_quantiles_match_numpy_style_interpolation(spark):
    rnd = random.Random(11)
    vals = [rnd.gauss(0, 1) for _ in range(777)] + [0.5] * 50
    long = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = {r["PROB"]: r["QUANTILE"] for r in exact_quantiles(long, "g", "v", [0.1, 0.5, 0.9]).collect()}
    s = sorted(vals)
    for q, v in got.items():
        h = q * (len(s) - 1)
        lo = math.floor(h)
        expected = s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])
        assert v == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("moved", [0.0, 5.0])
def test_exact_quantiles_order_only_what_the_sketch_brackets(spark, monkeypatch, moved):
    """Also right where the brackets miss the ranks, here as the test moves them away."""
    rnd = random.Random(12)
    groups = {"wide": [rnd.gauss(0, 1) for _ in range(5000)], "tied": [float(rnd.randint(0, 3)) for _ in range(5000)],
              "few": [3.0, -math.inf, 1.0, 7.0, 4.0]}
    long = spark.createDataFrame([(g, v) for g, own in groups.items() for v in own], "g string, v double")
    brackets, inside, sizes = statistics._rank_brackets, statistics._inside_counts, []
    monkeypatch.setattr(statistics, "_rank_brackets", lambda *args: brackets(*args).withColumns(
        {c: F.col(c) + moved for c in ("__low", "__high")}))
    monkeypatch.setattr(statistics, "_inside_counts", lambda *args: sizes.append(inside(*args)) or sizes[-1])
    got = {(r.g, r.PROB): r.QUANTILE for r in exact_quantiles(long, "g", "v", [0.0, 0.25, 0.5, 1.0], 200).collect()}
    assert len(got) == 12 and len(sizes) == (2 if moved else 1)
    for (g, q), value in got.items():
        own = sorted(groups[g])
        h = q * (len(own) - 1)
        low, high = own[math.floor(h)], own[math.ceil(h)]
        assert value == (low if h == math.floor(h) else pytest.approx(low + (h - math.floor(h)) * (high - low)))
    if not moved:
        assert sizes[0].where("g = 'wide'").count() < 4 * 5000 * 0.05


def test_stratification_guarantees_and_independence_of_order(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1000, 1737)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    split = stratified_split(df)
    n_hold = split.where("IN_HOLDOUT").count()
    assert n_hold == math.ceil(0.2 * len(rows))
    for c in (0, 1):
        n_c = sum(1 for _, y in rows if y == c)
        h_c = split.where(f"IN_HOLDOUT AND TARGET = {c}").count()
        assert abs(h_c - 0.2 * n_c) <= 1
    shuffled = spark.createDataFrame(list(reversed(rows)), "SK_ID_CURR long, TARGET int").repartition(7)
    again = {r[0]: r[2] for r in stratified_split(shuffled).collect()}
    assert again == {r[0]: r[2] for r in split.collect()}
    folds = stratified_folds(df).groupBy("TARGET", "FOLD").count().collect()
    for c in (0, 1):
        counts = [r["count"] for r in folds if r["TARGET"] == c]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    other = {r[0]: r[2] for r in stratified_split(df, seed=7).collect()}
    assert other != {r[0]: r[2] for r in split.collect()}
    tiny = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0)],
                                 "SK_ID_CURR long, TARGET int")
    with pytest.raises(StratificationError):
        stratified_folds(tiny)


def test_weights_hand_worked(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "SK_ID_CURR long, TARGET int")
    w = {r["TARGET"]: r["WEIGHT"] for r in balanced_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}
    assert positive_weight(df).first()["POSITIVE_WEIGHT"] == 4.0


def test_narrowing_rules(spark):
    df = spark.createDataFrame(
        [(0, 0, -128, 0, 1.5, None, 1.5), (126, 127, 0, 32767, None, None, float("inf"))],
        "a long, b long, c long, d long, e double, f double, g double")
    types = {k: v.simpleString() for k, v in narrowed_types(profile_table(df)).items()}
    assert types == {"a": "tinyint", "b": "smallint", "c": "smallint", "d": "int",
                     "e": "float", "f": "double", "g": "double"}


def test_vocabulary_of_values_that_begin_alike_spreads_over_ranges(spark):
    rows = spark.range(100_000).select(F.format_string("CUST%06d", F.col("id")).alias("NAME"))
    codes = pooled_vocabulary([rows], ["NAME"], ranges=16)
    assert codes.where(F.col("CODE") != F.substring("VALUE", 5, 6).cast("int")).isEmpty()
    assert codes.count() == 100_000
    largest = (rows.repartitionByRange(16, "NAME").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
    assert largest < 20_000


def test_approximate_auc_keeps_its_bound_with_a_heavy_score(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(20_000):
        label = int(rng.random() < 0.1)
        score = 0.5 if rng.random() < 0.3 else rng.gauss(0.5 + 0.1 * label, 0.1)
        rows.append((score, label))
    df = spark.createDataFrame(rows, "SCORE double, TARGET int")
    exact = metrics.roc_auc(df).first()["AUC"]
    assert abs(metrics.approx_roc_auc(df).first()["AUC_APPROX"] - exact) <= 0.0015


def test_rows_without_a_partner_are_counted_and_set_aside(spark, tmp_path):
    known = {"a": spark.createDataFrame([(1,), (2,)], "a long"), "b": spark.createDataFrame([(7,)], "b long")}
    rows = spark.createDataFrame([(1, 7, "x"), (3, 7, "y"), (3, 7, "y"), (None, 8, "z"), (2, None, "w")],
                                 "a long, b long, note string")
    report = audit_links({"t": rows}, {"t": ["a", "b"]}, known, str(tmp_path))
    assert {tuple(r) for r in report.collect()} == {("t", "a", 5, 1, 2, 1), ("t", "b", 5, 1, 1, 1)}
    aside = read_checkpoint(spark, str(tmp_path), "t")
    assert sorted((r.note, r.FAILED_KEYS) for r in aside.collect()) == [
        ("w", ["b"]), ("y", ["a"]), ("y", ["a"]), ("z", ["a", "b"])]
