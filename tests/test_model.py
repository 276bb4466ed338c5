"""The trip-total model: metrics, held-out accuracy, storage and explanation."""

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators import explain, model
from meterflow.schema import FEATURES, LABEL, PREDICTION


def test_metric_formulas(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (6.0, 5.0)], f"{LABEL} double, {PREDICTION} double")
    m = model.regression_metrics(scored).first()
    assert m.mae == pytest.approx(1.0)
    assert m.mse == pytest.approx(1.5)
    assert m.rmse == pytest.approx(1.224745, abs=1e-6)
    assert m.r2 == pytest.approx(0.571429, abs=1e-6)
    assert m.explained_variance == pytest.approx(0.642857, abs=1e-6)


@pytest.fixture(scope="module")
def trained(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    features = jobs.ml_features(spark, root, as_of="2025-06-30")
    directory = tempfile.mkdtemp(prefix="model-")
    fitted = model.train_model(spark, features, directory, model.GbtSettings(max_iter=10, max_depth=4))
    return features, fitted, directory


def test_holdout_accuracy(spark, trained):
    features, fitted, _ = trained
    train, holdout = model.split(features)
    m = model.evaluate(fitted, features).first()
    assert m.r2 >= 0.9
    mean = train.agg(F.avg(LABEL)).first()[0]
    baseline = holdout.agg(F.avg(F.abs(F.col(LABEL) - F.lit(mean)))).first()[0]
    assert m.mae < baseline
    assert m.mae <= m.rmse and m.explained_variance >= m.r2 - 1e-12


def test_large_tables_are_learned_from_larger_partitions(spark, monkeypatch):
    monkeypatch.setattr(model, "PARTITION_ROWS", 10)
    for rows, partitions in ((0, 1), (95, 10), (240, 24), (900, 24), (1990, 50)):
        spread = model.spread_rows(spark.range(rows))
        assert spread.rdd.getNumPartitions() == partitions
        assert sorted(r.id for r in spread.collect()) == list(range(rows))


def test_split_is_stable_and_label_free(spark, trained):
    features, _, _ = trained
    a = model.split(features)[1].count()
    relabelled = features.withColumn(LABEL, F.col(LABEL) + 1000)
    assert model.split(relabelled)[1].count() == a
    assert 0.1 < a / features.count() < 0.3


def test_null_features_are_scored(spark, trained):
    _, fitted, _ = trained
    row = spark.createDataFrame([tuple([None] * len(FEATURES)) + (10.0,)],
                                ", ".join(f"{c} double" for c in FEATURES) + f", {LABEL} double")
    p = model.predict(fitted, row).first()[PREDICTION]
    assert p is not None and math.isfinite(p)


def test_saved_model_predicts_the_same(spark, trained):
    features, fitted, directory = trained
    loaded = model.load_model(spark, directory)
    a = model.predict(fitted, features).select(PREDICTION).collect()
    b = model.predict(loaded, features).select(PREDICTION).collect()
    assert a == b


def test_contributions_add_up_to_prediction(spark, trained):
    features, fitted, directory = trained
    path = model.latest_model_path(spark, directory)
    sample = features.orderBy(F.xxhash64(*FEATURES)).limit(200)
    phi = explain.shap_values(spark, fitted, path, sample).toPandas()
    preds = model.predict(fitted, sample).toPandas()[PREDICTION].to_numpy()
    total = phi[[f"phi_{c}" for c in FEATURES]].sum(axis=1).to_numpy() + phi["base_value"].to_numpy()
    np.testing.assert_allclose(total, preds, rtol=1e-9, atol=1e-8)


def _brute_force_shapley(tree, x, n_features):
    """Shapley values of one tree by enumerating every feature subset; the
    value of a subset follows known features and weights unknown splits by
    their training cover."""
    nodes = tree

    def value(node, known):
        pred, cover, left, right, feat, thr = nodes[node]
        if left is None or left < 0:
            return pred
        if feat in known:
            return value(left if x[feat] <= thr else right, known)
        lc, rc = nodes[left][1], nodes[right][1]
        return (lc * value(left, known) + rc * value(right, known)) / cover

    phi = np.zeros(n_features)
    others = list(range(n_features))
    for i in range(n_features):
        rest = [j for j in others if j != i]
        for size in range(len(rest) + 1):
            w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
            for subset in itertools.combinations(rest, size):
                s = set(subset)
                phi[i] += w * (value(0, s | {i}) - value(0, s))
    return phi


def test_tree_tables_match_brute_force(spark, trained):
    features, fitted, directory = trained
    path = model.latest_model_path(spark, directory)
    weights, trees = explain.read_trees(spark, path)
    first = {0: trees[0]}
    tables = explain.build_tables([weights[0]], first)
    contributions = explain.make_contributions()
    rng = np.random.default_rng(3)
    xs = rng.uniform(0, 60, size=(5, len(FEATURES)))
    fast = contributions(tables, xs)
    for row, got in zip(xs, fast):
        # Only features used by the tree matter; enumerate them alone.
        used = sorted({n[4] for n in trees[0].values() if n[2] is not None and n[2] >= 0})
        sub = {k: (v[0], v[1], v[2], v[3], used.index(v[4]) if v[4] in used else v[4], v[5])
               for k, v in trees[0].items()}
        brute = _brute_force_shapley(sub, row[used], len(used)) * weights[0]
        np.testing.assert_allclose(got[used], brute, rtol=1e-9, atol=1e-9)
        unused = [i for i in range(len(FEATURES)) if i not in used]
        assert np.all(got[unused] == 0)


def test_global_explanation(spark, trained):
    features, fitted, directory = trained
    path = model.latest_model_path(spark, directory)
    rows = explain.global_explain(spark, fitted, path, features).collect()
    assert sorted(r.feature for r in rows) == sorted(FEATURES)
    values = [r.attribution for r in rows]
    assert values == sorted(values, reverse=True) and min(values) >= 0


def test_extreme_trips_do_not_spoil_the_model(spark, data_root):
    """The largest tables hold trips of tens of thousands of miles with fares
    in the thousands; held-out accuracy must not collapse around them."""
    features = jobs.ml_features(spark, os.path.join(data_root, "sf0.1"), as_of="2025-06-30")
    train, _ = model.split(features)
    assert train.agg(F.max(LABEL)).first()[0] > 1000
    fitted = model.fit(train)
    assert model.evaluate(fitted, features).first().r2 >= 0.9


AS_OF = "2025-06-30"


def test_scoring_jobs(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = jobs.ml_dataset(spark, root, as_of=AS_OF)
    scored = jobs.predict_trip_totals(spark, root, as_of=AS_OF)
    n, total, fares = rows.agg(F.count("*"), F.sum(LABEL), F.sum("fare_amount")).first()
    assert scored.columns == [*rows.columns, PREDICTION]
    assert scored.where(F.col(PREDICTION).isNotNull()).count() == n
    assert model.regression_metrics(scored).first().r2 >= 0.9

    errors = jobs.prediction_errors(spark, root, as_of=AS_OF).collect()
    assert len(errors) == min(100, n)
    assert [r.absolute_error for r in errors] == sorted((r.absolute_error for r in errors), reverse=True)
    assert all(abs(abs(r.actual_total - r.predicted_total) - r.absolute_error) <= 0.0051 for r in errors)
    totals = {r[0] for r in rows.select(LABEL).collect()}
    assert all(r.actual_total in totals for r in errors)

    mae = model.regression_metrics(scored).first().mae
    by_hour = jobs.model_error_by_hour(spark, root, as_of=AS_OF).collect()
    assert sum(r.total_trips for r in by_hour) == n
    assert sum(r.total_trips * r.mae for r in by_hour) / n == pytest.approx(mae)
    by_borough = jobs.model_error_by_borough(spark, root, as_of=AS_OF).collect()
    assert sum(r.total_trips for r in by_borough) >= n

    pending = jobs.score_landing_trips(spark, root, as_of=AS_OF)
    assert pending.join(jobs.loaded_files(spark, root), "source_file").count() == 0
    assert pending.count() > 0 and pending.where(F.col(PREDICTION).isNull()).count() == 0

    priced = jobs.simulate_fare_change(spark, root, as_of=AS_OF).agg(F.sum("predicted_revenue"), F.sum("simulated_revenue")).first()
    assert priced[0] == pytest.approx(total, rel=0.1)
    assert 0.03 * fares <= priced[1] - priced[0] <= 0.3 * fares
    same = jobs.simulate_fare_change(spark, root, as_of=AS_OF, change_pct=0.0)
    assert same.where("predicted_revenue <> simulated_revenue").count() == 0
