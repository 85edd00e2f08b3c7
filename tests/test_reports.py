"""Dated reports, searches over a caller's classifier and yearly replays (made-up rows)."""

import datetime as dt
import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.plans import models
from ringledger.sources.tables import RAW_BOUT_TEXT, read_first_available


def test_texts_survive_an_export(spark, tmp_path):
    texts = [" edge ", "a \"quoted\" b", "comma, here", "back\\slash\\", "two\nlines", "car\rriage\r\nreturn", "\"", "\\\"", "\t", ""]
    export = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, referee string")
    path = str(tmp_path / "export")
    export.write.options(header=True, escape='"', quoteAll=True, emptyValue="", ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False).csv(path)
    rows = read_first_available(spark, "raw_bouts", [("csv", path)]).orderBy("seq").collect()
    assert [r["referee"] for r in rows] == texts
    assert {r[c] for r in rows for c in RAW_BOUT_TEXT if c != "referee"} == {""}


def test_any_classifier_can_be_searched(spark):
    rng = random.Random(5)
    rows = [(i, [rng.random(), rng.random()]) for i in range(400)]
    train = spark.createDataFrame(rows, "row_index long, features array<double>").withColumn(
        "label", ((F.col("features")[0] > 0.5) != (F.col("features")[1] > 0.3)).cast("double"))
    found, model = models.search_classifier(
        train, lambda s: DecisionTreeClassifier(maxDepth=s["depth"], seed=1), [{"depth": 0}, {"depth": 4}, {"depth": 4}])
    assert [r["chosen"] for r in found] == [False, True, False] and found[1]["mean_accuracy"] > 0.85
    assert model.score(train).where("prediction = label").count() > 340


def test_years_are_predicted_from_earlier_bouts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        edge = rng.gauss(0, 1)
        rows.append((dt.date(2019 + i % 4, 5, 1), 155, 3, "Men", "Orthodox", "Switch", 0, 0, [edge] + [0.0] * (len(spec.FEATURES) - 1),
                     float(edge + rng.gauss(0, 0.3) > 0)))
    labelled = spark.createDataFrame(rows, "event_date date, weight_class int, number_of_rounds int, division string, fighter1_stance string, "
                                           "fighter2_stance string, fighter1_is_debut int, fighter2_is_debut int, differentials array<double>, label double")
    found = sorted(map(tuple, models.backtest(labelled, 2019).collect()))
    assert {y: sum(r[2] for r in found if r[0] == y) for y in (2019, 2020, 2021, 2022)} == {2019: 0, 2020: 150, 2021: 150, 2022: 150}
    assert all(b <= mean <= b + 0.1 and accuracy == pytest.approx(right / n, abs=1e-4) for _, b, n, right, mean, accuracy in found)
    assert sum(r[3] for r in found) > 380
    earlier = sorted(map(tuple, models.backtest(labelled.where("event_date < '2022-01-01'"), 2019).collect()))
    assert [r[:4] for r in found if r[0] < 2022] == [r[:4] for r in earlier]
