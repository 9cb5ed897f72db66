import math

import numpy as np
from pyspark.sql import functions as F

from levelwatch.operators import metrics as M
from levelwatch.operators.labeling import split_cuts
from levelwatch.operators.profiles import profile_rows
from levelwatch.operators.quantiles import approx_percentiles, exact_percentiles, order_statistics


def test_split_sizes(spark):
    for n, expected in [(20, (14, 3, 3)), (90, (62, 14, 14)), (1, (0, 0, 1))]:
        df = spark.createDataFrame([(i * 3,) for i in range(n)], "_b long")
        cuts = split_cuts(df)
        labels = [r.s for r in df.select(cuts.label(F.col("_b")).alias("s")).collect()]
        assert (labels.count("train"), labels.count("valid"), labels.count("test")) == expected
        order = {"train": 0, "valid": 1, "test": 2}
        assert [order[x] for x in labels] == sorted(order[x] for x in labels)


def test_quantiles_are_exact_on_any_partitioning(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    _, qs = exact_percentiles(df, "x", [0.01, 0.10, 0.50, 0.90, 0.99])[None]
    assert np.allclose(qs, [1.03, 1.3, 2.5, 7.9, 9.79])
    rnd = np.random.default_rng(3)
    values = np.concatenate([rnd.normal(size=3000), np.full(2000, 0.25), rnd.integers(0, 5, 1000) * 1.0])
    big = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.01, 0.1, 0.5, 0.9, 0.99]
    _, found = exact_percentiles(big, "x", probs)[None]
    _, elsewhere = exact_percentiles(big.repartition(7), "x", probs)[None]
    assert np.allclose(found, np.quantile(values, probs), rtol=1e-14)
    assert found == elsewhere  # to the last bit, however the rows are dealt out
    srt = np.sort(values)
    assert all(order_statistics(big, "x", [k])[0] == srt[k] for k in (0, 17, 2999, 4500, len(values) - 1))


def test_approx_percentiles_rank_error(spark):
    values = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for row in approx_percentiles(df, "x", [0.01, 0.5, 0.9]).collect():
        below = sum(v < row.value for v in values)
        at_or_below = sum(v <= row.value for v in values)
        assert below <= (row.p + 0.001) * 10_000 and at_or_below >= (row.p - 0.001) * 10_000
        assert row["count"] == 10_000


def test_profile(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0)], "g string, x double")
    rows = {r.name: r for r in profile_rows(df, "x", "g", "all").collect()}
    a = rows["a"]
    assert (a["count"], a["min"], a["max"], a.mean) == (4, 1.0, 10.0, 4.0)
    assert math.isclose(a.std, 4.082483, rel_tol=1e-6) and math.isclose(a.p90, 7.9)
    assert rows["b"].std is None and rows["b"].p50 == 5.0 and rows["all"]["count"] == 5


def _scored(spark, labels, scores, preds=None):
    preds = preds if preds is not None else [int(s >= 0.5) for s in scores]
    return spark.createDataFrame(list(zip(labels, scores, preds)), "target int, score double, predicted_label int")


def test_metrics_golden(spark):
    df = _scored(spark, [0, 0, 0, 0, 1, 1, 1], [.1, .2, .5, .7, .5, .9, .3])
    cm = M.confusion_matrix(df).first()
    assert tuple(cm) == (2, 2, 1, 2)
    bm = M.binary_metrics(M.confusion_matrix(df)).first()
    assert math.isclose(bm.accuracy, 4 / 7) and math.isclose(bm.precision, 1 / 2)
    assert math.isclose(bm.recall, 2 / 3) and math.isclose(bm.f1_score, 4 / 7)
    assert math.isclose(bm.false_alarm_rate, 1 / 2) and math.isclose(bm.miss_rate, 1 / 3)
    assert math.isclose(M.roc_auc(df).first().roc_auc, 17 / 24)
    report = {r.label: r for r in M.per_class_report(df).collect()}
    assert math.isclose(report["macro avg"].precision, 7 / 12)
    assert math.isclose(report["weighted avg"].precision, 25 / 42)
    assert report["accuracy"].precision is None and report["accuracy"].support == 7


def test_metrics_single_class(spark):
    df = _scored(spark, [0, 0, 0], [0.1, 0.2, 0.3])
    assert tuple(M.confusion_matrix(df).first()) == (3, 0, 0, 0)
    bm = M.binary_metrics(M.confusion_matrix(df)).first()
    assert (bm.precision, bm.recall, bm.f1_score, bm.miss_rate) == (0.0, 0.0, 0.0, None)
    assert M.roc_auc(df).first().roc_auc is None
    assert [r.label for r in M.per_class_report(df).collect()] == ["0", "accuracy", "macro avg", "weighted avg"]


def test_auc_matches_pair_count(spark):
    rnd = np.random.default_rng(5)
    labels = rnd.integers(0, 2, 600).tolist()
    scores = (rnd.integers(0, 40, 600) / 40).tolist()  # many ties
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    got = M.roc_auc(_scored(spark, labels, scores)).first().roc_auc
    assert math.isclose(got, brute, rel_tol=1e-12)


def test_evidence_report_nested(spark):
    df = _scored(spark, [0, 0, 0, 0, 1, 1, 1], [.1, .2, .5, .7, .5, .9, .3])
    row = M.evidence_report(df, "persistence", "level", 30, 2.5).first()
    assert row.test_rows == 7 and row.confusion_matrix.true_positive == 2
    assert [r.label for r in row.classification_report] == ["0", "1", "accuracy", "macro avg", "weighted avg"]
