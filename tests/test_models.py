import numpy as np
import pytest
from pyspark.sql import functions as F
from levelwatch.operators import models as M
from levelwatch.operators.metrics import roc_auc
from levelwatch.operators.quantiles import exact_medians
from levelwatch.schema import FEATURE_COLUMNS

FEATURES = ["level_signal", "level_lag_1", "hour"]


def _logistic_newton(x, y, iters=50):
    """Minimise 0.5 |w|^2 + sum log(1 + exp(-s (w.x + b))) by Newton's method (b unpenalised)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (p - y) + reg @ theta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


@pytest.fixture(scope="module")
def learnable(spark):
    # Made-up stations for the test: a daily sine wave with a phase per station and seeded noise.
    rnd = np.random.default_rng(42)
    rows = []
    for s in range(4):
        for k in range(400):
            level = np.sin(2 * np.pi * k / 288 + s) + rnd.normal(0, 0.05)
            lag = np.sin(2 * np.pi * (k - 1) / 288 + s)
            future = np.sin(2 * np.pi * (k + 6) / 288 + s)
            rows.append((f"st{s}", float(level), float(lag), k % 24, int(future >= 0.5), "train" if k < 300 else "test"))
    return spark.createDataFrame(rows, "station_id string, level_signal double, level_lag_1 double, hour int, "
                                       "target int, split string")


def test_logistic_matches_newton_solve(spark, learnable):
    train = learnable.where("split = 'train'")
    medians = {f: 0.0 for f in FEATURES}
    model = M.fit_logistic(train, medians, FEATURES)
    got = np.array([c for _, c in M.logistic_coefficients(model, FEATURES)])
    pdf = train.select(*FEATURES, "target").toPandas()
    want = _logistic_newton(pdf[FEATURES].to_numpy(float), pdf["target"].to_numpy(float))
    assert np.max(np.abs(got - want)) <= 1e-4 * np.max(np.abs(want))


def test_forest_beats_chance_and_round_trips(spark, learnable, tmp_path):
    train = learnable.where("split = 'train'")
    test = learnable.where("split = 'test'")
    medians = {f: 0.0 for f in FEATURES}
    model = M.fit_forest(train, medians, FEATURES)
    bundle = M.ModelBundle(model, {"feature_columns": FEATURES, "best_model_name": "random_forest"})
    scored = bundle.score(test, "score")
    assert roc_auc(scored).first().roc_auc > 0.9
    bundle.save(str(tmp_path / "bundle"))
    loaded = M.ModelBundle.load(spark.newSession(), str(tmp_path / "bundle"))
    both = loaded.score(scored, "again")
    assert loaded.meta == bundle.meta
    assert both.where(F.col("score") != F.col("again")).count() == 0


def test_single_class_is_an_error(spark, learnable):
    with pytest.raises(M.SingleClassError):
        M.fit_logistic(learnable.withColumn("target", F.lit(0)), {f: 0.0 for f in FEATURES}, FEATURES)


def test_medians_exact_and_zero_for_empty(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "a double, b double")
    medians = M.train_medians(df, ["a", "b"])
    assert medians == {"a": (2.5, 4), "b": (0.0, 0)}


def test_medians_with_repeats_and_nulls(spark):
    rnd = np.random.default_rng(5)  # made-up values
    values = np.stack([rnd.normal(size=2001), rnd.integers(0, 2, 2001), rnd.integers(0, 9, 2001) ** 3], axis=1)
    rows = [(*map(float, v), None if k % 3 else float(v[0])) for k, v in enumerate(values)]
    for n in (2001, 2000, 2, 1):
        df = spark.createDataFrame(rows[:n], "a double, b double, c double, d double")
        got, want = exact_medians(df, df.columns, accuracy=100), df.toPandas()
        assert {c: got[c][0] for c in got} == want.count().to_dict()
        assert {c: got[c][1] for c in got} == pytest.approx(want.median().to_dict(), rel=1e-14)


def test_logistic_needs_few_passes_for_related_features(spark, learnable):
    train = learnable.where("split = 'train'").withColumn("mean", (F.col("level_signal") + F.col("level_lag_1")) / 2 * 1000)
    features = [*FEATURES, "mean"]
    spark.sparkContext.setJobGroup("related", "fit")
    M.fit_logistic(train, dict.fromkeys(features, 0.0), features)
    spark.sparkContext.setJobGroup("other", "other tests")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("related")) < 25


def test_imputer_fills_only_nulls(spark):
    df = spark.createDataFrame([(None, 1.0), (5.0, None)], "a double, b double")
    out = M.imputer({"a": 2.5, "b": -1.0}, ["a", "b"]).transform(df).collect()
    assert [(r._imp_a, r._imp_b) for r in out] == [(2.5, 1.0), (5.0, -1.0)]
    assert len(FEATURE_COLUMNS) == 19
