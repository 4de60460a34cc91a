"""The tree fit: what it learns, and that its Spark jobs don't grow with the trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from capsight.config import DEFAULTS
from capsight.operators.boosting import fit_trees
from tests.test_growth import _jobs

COLUMNS = ["size", "kind", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    """The label rises with ``size`` and jumps for one ``kind``; ``noise`` says nothing."""
    draw = np.random.default_rng(3)
    size, kind, noise = draw.random(3000) * 10, draw.integers(0, 4, 3000), draw.random(3000)
    rows = zip(size.tolist(), kind.tolist(), noise.tolist(), (4 * size + 30 * (kind == 2)).tolist())
    return spark.createDataFrame([*rows], "size double, kind int, noise double, label double").localCheckpoint()


def test_more_trees_take_no_more_jobs(spark, table):
    few, many = (_jobs(spark, f"{trees} trees", lambda: fit_trees(
        table, COLUMNS, "label", 3000, replace(DEFAULTS, trees=trees))) for trees in (2, 40))
    assert many == few


def test_trees_learn_the_label(table):
    model = fit_trees(table, COLUMNS, "label", 3000, replace(DEFAULTS, trees=60))
    rows = model.predicted(table, COLUMNS).collect()
    label, found = (np.array([r[c] for r in rows]) for c in ("label", "prediction"))
    assert 1 - ((label - found) ** 2).mean() / label.var() > 0.99
    shares = model.importances()
    assert shares.sum() == pytest.approx(1) and shares[2] < 0.01 < 0.3 < min(shares[:2])


def test_trees_are_the_same_however_many_tasks_fit_them(table):
    whole = replace(DEFAULTS, trees=15, subsample=1.0)
    one, three = (fit_trees(table, COLUMNS, "label", 3000, replace(whole, rows_per_fit_partition=n))
                  for n in (3000, 1000))
    for row in table.limit(200).collect():
        columns = [np.array([float(row[c])]) for c in COLUMNS]
        assert one.estimates(columns)[0] == pytest.approx(three.estimates(columns)[0])


def test_every_leaf_holds_enough_rows(spark):
    rows = spark.createDataFrame([(float(i), 1000.0 if i < 5 else 0.0) for i in range(100)], "x double, label double")
    model = fit_trees(rows, ["x"], "label", 100, replace(DEFAULTS, trees=1, subsample=1.0))
    found = model.estimates([np.arange(100.0)])
    assert min(np.unique(found, return_counts=True)[1]) >= DEFAULTS.min_leaf
    assert found.sum() == pytest.approx(5000)


def test_missing_values_and_equal_labels(spark):
    rows = spark.createDataFrame([(None if i % 2 else 1.0, None, 7.0) for i in range(100)],
                                 "x double, empty double, label double")
    model = fit_trees(rows, ["x", "empty"], "label", 100, replace(DEFAULTS, trees=3))
    assert {round(r.prediction, 9) for r in model.predicted(rows, ["x", "empty"]).collect()} == {7.0}
    assert model.importances().sum() == 0
