"""Classifiers on a planted signal, persistence, and side balancing laws."""

import random

import pytest
from pyspark.sql import functions as F

from ringledger.operators import classifiers as C
from ringledger.operators import modeling as M


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        x = [rng.gauss(0, 1) for _ in range(6)]
        label = 1.0 if x[0] + 0.5 * x[1] + rng.gauss(0, 0.5) > 0 else 0.0
        rows.append((i, x, label))
    df = spark.createDataFrame(rows, "i long, features array<double>, label double")
    return df.where("i < 450").cache(), df.where("i >= 450").cache()


@pytest.mark.parametrize("family", ["logistic", "random_forest", "adaboost", "kernel", "mlp"])
def test_family_beats_majority_and_reloads(spark, planted, family, tmp_path):
    train, test = planted
    params = dict(C.DEFAULTS[family])
    if family == "adaboost":
        params["stages"] = 10
    model = C.fit(family, params, train)
    scored = model.score(test)
    acc = C.accuracy(scored)
    majority = max(test.where("label = 1.0").count(), test.where("label = 0.0").count()) / test.count()
    assert acc > majority
    probs = [r["prob_side1"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    C.save_model(model, str(tmp_path / family))
    again = C.load_model(str(tmp_path / family)).score(test)
    assert [round(r["prob_side1"], 9) for r in again.orderBy("i").collect()] == [
        round(r["prob_side1"], 9) for r in scored.orderBy("i").collect()]


def test_optional_family_reported_unavailable(planted):
    import importlib.util
    if importlib.util.find_spec("xgboost") is not None:
        pytest.skip("xgboost installed")
    with pytest.raises(C.FamilyUnavailable):
        C.fit("regularized_boosting", C.DEFAULTS["regularized_boosting"], planted[0])


def test_balance_swaps_are_an_involution(spark):
    rows = [(f"u{i}", i, "2010-01-01", "A", "B", "A", "Orthodox", None, 1, 0, [1.0, 2.0], [3.0, None],
             [-2.0, None]) for i in range(400)]
    df = spark.createDataFrame(rows, "bout_url string, seq long, event_date string, fighter_1 string, "
                                     "fighter_2 string, winner string, fighter1_stance string, fighter2_stance string, "
                                     "fighter1_is_debut int, fighter2_is_debut int, fighter1_features array<double>, "
                                     "fighter2_features array<double>, differentials array<double>") \
        .withColumn("event_date", F.to_date("event_date"))
    once = M.balance_sides(df)
    mean = once.agg(F.avg("label")).first()[0]
    assert 0.4 < mean < 0.6
    swapped = once.where("swapped").first()
    assert swapped["fighter_1"] == "B" and swapped["differentials"] == [2.0, None]
    assert swapped["label"] == 0.0
    twice = M.balance_sides(once.drop("swapped", "label").withColumn("winner", F.col("winner")))
    back = {r["bout_url"]: r for r in twice.collect()}
    orig = {r["bout_url"]: r for r in df.collect()}
    assert all(back[k]["fighter_1"] == orig[k]["fighter_1"] and back[k]["differentials"] == orig[k]["differentials"]
               for k in back)


@pytest.mark.parametrize("family, grid", [
    ("adaboost", [{"stages": n, "rate": rate} for n in (3, 7) for rate in (0.5, 1.0)]),
    ("gradient_boosting", [{"stages": n, "depth": 2, "rate": 0.1} for n in (2, 5)]),
])
def test_shorter_boosted_models_are_part_of_the_longest(planted, monkeypatch, family, grid):
    train, test = planted
    probabilities = lambda model: [r["prob_side1"] for r in model.score(test).orderBy("i").collect()]
    alone = [probabilities(C.fit(family, setting, train)) for setting in grid]
    fit, fits = C.fit, []
    monkeypatch.setattr(C, "fit", lambda *args: fits.append(args) or fit(*args))
    models = list(C.fit_grid(family, grid, train))
    assert [m.params for m in models] == grid
    for model, expected in zip(models, alone):
        assert probabilities(model) == pytest.approx(expected, abs=1e-9)
    assert len(fits) == len(grid) // 2


def test_boosted_stumps_find_the_best_split_and_reweight(spark):
    # one input tells 9 of 10 rows apart, the other only the rest; the third never changes
    rows = [([float(i), float(i % 10 == 3), 1.0], float((i >= 50) != (i % 10 == 3))) for i in range(100)]
    train = spark.createDataFrame(rows, "features array<double>, label double")
    model = C.fit("adaboost", {"stages": 2, "rate": 1.0}, train)
    (j, threshold, left, right, alpha), second = model.stumps
    assert (j, left, right) == (0, 0.0, 1.0) and 46 <= threshold <= 52
    assert alpha == pytest.approx(2.2, abs=0.4) and second[:1] != (2,)
    same = spark.createDataFrame([([1.0], 1.0)] * 3, "features array<double>, label double")
    assert C.accuracy(C.fit("adaboost", {"stages": 5, "rate": 1.0}, same).score(same)) == 1.0
