"""Clustering and the classifier, checked by brute force or by their defining
properties: all-pairs one-edit links with union-find, nearest centres and
means, held-out accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import canonical_company
from tablewright.operators import clustering
from tablewright.plans import jobs


def one_edit_apart(a: str, b: str) -> bool:
    """Exactly one insertion, deletion or substitution turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    i = 0
    while i < len(short) and short[i] == long_[i]:
        i += 1
    return short[i:] == long_[i + 1:]


def brute_force_clusters(pairs: list[tuple[str, str | None]], min_length: int = 8) -> dict[str, str]:
    """Union-find over all pairs of (raw value, folded form)."""
    parent = {raw: raw for raw, _ in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for i, (ra, fa) in enumerate(pairs):
        for rb, fb in pairs[i + 1:]:
            if fa is None or fb is None:
                continue
            if fa == fb or (len(fa) >= min_length and len(fb) >= min_length and one_edit_apart(fa, fb)):
                union(ra, rb)
    return {raw: find(raw) for raw, _ in pairs}


def test_one_edit_check():
    assert one_edit_apart("gazette", "gazete") and one_edit_apart("abc", "abd") and one_edit_apart("ab", "xab")
    assert not one_edit_apart("abc", "abc") and not one_edit_apart("abc", "bca") and not one_edit_apart("a", "abc")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survey_variant_clusters_match_brute_force(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["company"]: r["cluster"] for r in jobs.company_variant_clusters(spark, tables).collect()}
    survey = spark.read.parquet(f"{tables}/survey_responses.parquet")
    pairs = [(r["company"], r["form"]) for r in
             survey.filter(F.col("company").isNotNull())
             .select("company", canonical_company("company").alias("form")).distinct().collect()]
    assert got == brute_force_clusters(pairs)


def test_kmeans_centres_are_means_of_nearest_points(spark, data_root):
    tables = f"{data_root}/sf0.01"
    feats = ["petal_length", "petal_width", "sepal_length", "sepal_width"]
    points = [tuple(r) for r in jobs.csv_scan(spark, tables).select(*feats).dropna().collect()]
    clusters = {r["cluster"]: r for r in jobs.flower_kmeans(spark, tables).collect()}
    assert sorted(clusters) == [0, 1, 2]
    centres = {k: [r[f"c_{f}"] for f in feats] for k, r in clusters.items()}
    members: dict[int, list[tuple]] = {k: [] for k in centres}
    for p in points:
        d = {k: sum((x - c) ** 2 for x, c in zip(p, centre)) for k, centre in centres.items()}
        best = min(d.values())
        nearest = [k for k, v in d.items() if math.isclose(v, best, rel_tol=1e-9, abs_tol=1e-12)]
        assert len(nearest) == 1, "a tie between centres"
        members[nearest[0]].append(p)
    assert sum(r["size"] for r in clusters.values()) == len(points)
    for k, ps in members.items():
        assert len(ps) == clusters[k]["size"] > 0
        for i, f in enumerate(feats):
            assert centres[k][i] == pytest.approx(sum(p[i] for p in ps) / len(ps), rel=1e-9)


def test_species_classifier_held_out_accuracy(spark, data_root):
    rows = jobs.species_classifier(spark, f"{data_root}/sf0.01").collect()
    species = {"Iris-setosa", "Iris-versicolor", "Iris-virginica"}
    assert {r["predicted"] for r in rows} <= species and {r["species"] for r in rows} <= species
    assert all(r["held_out"] == (r["line_no"] % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert held and sum(r["predicted"] == r["species"] for r in held) >= 0.9 * len(held)


def test_classifier_trains_only_on_rows_not_held_out(spark):
    from tablewright.operators.classifier import train_and_predict

    # Made-up two-class data; the held-out rows carry a third label that no
    # training row has, so a model that saw them could predict it.
    train = [(float(x), float(x % 7), "low" if x < 50 else "high", False) for x in range(100)]
    held = [(float(x) + 0.5, 1.0, "ghost", True) for x in range(0, 100, 10)]
    df = spark.createDataFrame(train + held, "a double, b double, label string, hold boolean")
    out = train_and_predict(df, ["a", "b"], "label", F.col("hold")).collect()
    assert len(out) == 110
    assert {r["predicted"] for r in out} <= {"low", "high"}
    assert all(r["predicted"] == ("low" if r["a"] < 50 else "high") for r in out if r["held_out"])


def test_kmeans_fills_every_cluster_or_refuses(spark):
    points = spark.createDataFrame([(float(x),) for x in [0] * 50 + [1, 2, 3]], "x double")
    centres, assigned = clustering.kmeans_stable(points, ["x"], k=4)
    assert sorted(c[0] for c in centres) == [0.0, 1.0, 2.0, 3.0]
    with pytest.raises(ValueError, match="distinct"):
        clustering.kmeans_stable(points.filter("x < 2"), ["x"], k=3)
