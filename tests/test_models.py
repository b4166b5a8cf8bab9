"""Invariants of the trained models (no constant oracles): held-out accuracy
floors, one prediction per row, probabilities, coefficients and centres."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.plans import bank, flowers, samples, visits


def test_click_model_laws(spark, mid_dir):
    test = visits.click_model(spark, mid_dir).cache()
    n = test.count()
    assert n >= 200
    assert test.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0
    acc = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert test.select("visit_id").distinct().count() == n
    split = visits.click_training_rows(visits.model_visits(visits.visits(spark, mid_dir)))
    assert split.filter(F.col("split") == "test").count() == n


def test_click_coefficients_reproduce_probabilities(spark, small_dir):
    coef = {r["term"]: r["weight"] for r in
            visits.click_model_coefficients(spark, small_dir).collect()}
    assert set(coef) == set(visits.MODEL_FEATURES) | {"intercept"}
    scored = visits.visit_click_scoring(spark, small_dir)
    feats = visits.visit_features_assemble(spark, small_dir)
    for r in scored.join(feats, "visit_id").limit(50).collect():
        z = coef["intercept"] + sum(coef[t] * x for t, x in zip(visits.MODEL_FEATURES, r["features"]))
        p = 1.0 / (1.0 + math.exp(-z))
        assert math.isclose(p, r["probability"], rel_tol=1e-9, abs_tol=1e-12)


def test_scoring_covers_every_visit(spark, odd_dir):
    scored = visits.visit_click_scoring(spark, odd_dir)
    distinct = visits.visits(spark, odd_dir).select("visit_id").distinct().count()
    assert scored.count() == distinct == scored.select("visit_id").distinct().count()
    assert scored.filter(F.col("probability").isNull()).count() > 0
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_compare_classifiers_laws(spark, mid_dir):
    rows = bank.compare_classifiers(spark, mid_dir).collect()
    assert {r["model"] for r in rows} == {"linear_svc", "decision_tree", "perceptron"}
    assert len({r["test_rows"] for r in rows}) == 1
    test = bank.model_rows(bank.contacts(spark, mid_dir)).filter(F.col("split") == "test")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    for r in rows:
        assert r["accuracy"] >= majority - 0.02
        assert abs(r["error"] - (1 - r["accuracy"])) < 1e-12


def test_tree_rules_depth(spark, small_dir):
    rules = [r["text"] for r in bank.bank_tree_rules(spark, small_dir).collect()]
    # a condition is indented by one space more than the one above it, from two on
    levels = [len(t) - len(t.lstrip(" ")) - 1 for t in rules[1:] if "If" in t]
    assert f"depth={max(levels)}," in rules[0] and max(levels) <= 5


def test_species_perceptron_predicts_known_species(spark, mid_dir):
    out = flowers.species_perceptron(spark, mid_dir).cache()
    known = {r[0] for r in flowers.samples(spark, mid_dir).select("species").distinct().collect()}
    assert {r[0] for r in out.select("predicted_species").distinct().collect()} <= known
    acc = out.agg(F.avg((F.col("species") == F.col("predicted_species")).cast("double"))).first()[0]
    assert acc >= 0.8


@pytest.mark.parametrize("query,floor", [
    (samples.sample_tree_holdout, 0.85), (samples.sample_forest_holdout, 0.85),
    (samples.sample_perceptron_holdout, 0.8), (samples.sample_one_vs_rest_holdout, 0.8)])
def test_holdout_laws(spark, mid_dir, query, floor):
    r = query(spark, mid_dir).first()
    valid = samples.sample_lines_parse(spark, mid_dir)
    dataset = "binary" if query in (samples.sample_tree_holdout, samples.sample_forest_holdout) \
        else "multiclass"
    assert r["train_rows"] + r["test_rows"] == valid.filter(F.col("dataset") == dataset).count()
    assert abs(r["test_error"] - (1 - r["accuracy"])) < 1e-12
    assert r["accuracy"] >= floor or r["test_rows"] < 200


def test_svc_fit_laws(spark, mid_dir):
    w = {r["term"]: r["weight"] for r in samples.sample_svc_fit(spark, mid_dir).collect()}
    assert len(w) == 693
    rows = samples.sample_lines_parse(spark, mid_dir).filter(F.col("dataset") == "binary").collect()
    correct = 0
    for r in rows:
        z = w["intercept"] + sum(w[f"f{i + 1}"] * x for i, x in enumerate(r["features"]) if x)
        correct += (1.0 if z > 0 else 0.0) == r["label"]
    assert correct / len(rows) >= 0.85
    for i in range(692):
        if all(r["features"][i] == 0.0 for r in rows):
            assert w[f"f{i + 1}"] == 0.0


def test_sample_tree_rules_and_click_accuracy(spark, small_dir):
    rules = samples.sample_tree_rules(spark, small_dir).collect()
    assert rules and "DecisionTreeClassificationModel" in rules[0]["text"]
    acc = visits.click_model_accuracy(spark, small_dir).first()
    assert acc["test_rows"] > 0 and abs(acc["accuracy"] + acc["error_rate"] - 1.0) < 1e-12


def test_tree_holdout_decodes_a_label_seen_only_in_test_rows(spark):
    from tablewright.operators.features import keyed_unit
    from tablewright.plans.samples import holdout_predictions
    # made-up binary lines; ids chosen so that label 7 occurs only on test rows
    ids = spark.range(0, 400).select(F.col("id").alias("line_id"),
                                     keyed_unit("line_id", 1234).alias("u")).collect()
    test_ids = [r["line_id"] for r in ids if r["u"] >= 0.7][:3]
    rows = []
    for r in ids:
        i = r["line_id"]
        label = 7 if i in test_ids else i % 2
        rows.append((i, "binary", f"{label} {1 + i % 2}:{i % 5 + 1}"))
    raw = spark.createDataFrame(rows, "line_id bigint, dataset string, line string")
    scored, cached, _ = holdout_predictions(raw, "tree")
    out = scored.collect()
    cached.unpersist()
    assert len(out) == sum(1 for r in ids if r["u"] >= 0.7)
    assert all(r["prediction"] in (0.0, 1.0, 7.0) for r in out)


def test_forest_rules_form_trees_that_predict(spark, mid_dir):
    nodes = {(r["tree"], r["node"]): r for r in samples.sample_forest_rules(spark, mid_dir).collect()}
    children = [((t, child), r["depth"]) for (t, _), r in nodes.items() if r["feature"]
                for child in (r["left"], r["right"])]
    assert sorted(c for c, _ in children) == sorted(k for k in nodes if k[1])
    assert all(nodes[c]["depth"] == depth + 1 for c, depth in children)
    assert {t for t, _ in nodes} == set(range(10)) and max(r["depth"] for r in nodes.values()) <= 4

    def vote(tree, x):
        node = nodes[tree, 0]
        while node["feature"]:
            node = nodes[tree, node["left" if x[node["feature"] - 1] <= node["threshold"] else "right"]]
        return node["prediction"]

    lines = samples.sample_lines_parse(spark, mid_dir).filter("dataset = 'binary'").collect()
    right = sum((sum(vote(t, r["features"]) for t in range(10)) > 5) == (r["label"] == 1) for r in lines)
    assert right >= 0.85 * len(lines)
