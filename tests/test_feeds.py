"""The flower feed table, check history and snapshot versions: stored state over several runs."""

from __future__ import annotations

import pytest
from tablewright.plans import jobs
from tablewright.plans.flowers import load_feed, remaining_species_check
from tablewright.sources.feeds import FeedTable
from tablewright.sources.snapshots import SnapshotVersionNotFound, list_snapshot_versions, read_snapshot_version

GOOD = "5.1,3.5,1.4,0.2,Iris-virginica"


def delivery(spark, *lines):
    """Made-up delivered lines: (file_name, line_no, line)."""
    return spark.createDataFrame(list(lines), "file_name string, line_no long, line string")


def test_lines_that_break_the_schema_are_set_aside_with_reasons(spark, workdir):
    bad = {
        2: ("petal_length,petal_width,sepal_length,sepal_width,species",
            ["petal_length is no number", "petal_width is no number", "sepal_length is no number", "sepal_width is no number", "species is unknown"]),
        3: ("5.1,3.5,1.4,0.2,Iris-virginica,", ["5 fields expected, found 6"]),
        4: ("5.1,NA,1.4,0.2", ["5 fields expected, found 4", "petal_width is no number", "species is missing"]),
        5: ("5.1,3.5,1.4,0.2,iris-virginica", ["species is unknown"]),
    }
    lines = delivery(spark, ("a", 1, GOOD), *[("a", n, text) for n, (text, _) in bad.items()], ("a", 6, ""),
                     ("a", 7, '5.1,3.5,1.4,0.2,"Iris-setosa"'), ("b", 1, GOOD))
    feed = load_feed(lines, f"{workdir}/feed")
    flower = (5.1, 3.5, 1.4, 0.2)
    assert sorted(map(tuple, feed.loaded().collect())) == [
        ("a", 1, *flower, "Iris-virginica"), ("a", 7, *flower, "Iris-setosa"), ("b", 1, *flower, "Iris-virginica")]
    assert {r["line_no"]: (r["line"], r["reasons"]) for r in feed.quarantined().collect()} == bad


def test_loading_again_changes_nothing_and_a_mended_line_leaves_quarantine(spark, workdir):
    first = delivery(spark, ("a", 1, GOOD), ("a", 1, GOOD), ("a", 2, "x"), ("a", 3, "y"))
    feed = load_feed(first, f"{workdir}/feed")
    before = feed.log.records()
    load_feed(first, f"{workdir}/feed")
    assert feed.log.records() == before and (feed.loaded().count(), feed.quarantined().count()) == (1, 2)
    # Line 2 is mended, line 3 has another fault, line 1 was loaded and stays as it is, and a file is new.
    load_feed(delivery(spark, ("a", 1, "z"), ("a", 2, GOOD), ("a", 3, "yy"), ("b", 1, GOOD)), f"{workdir}/feed")
    assert sorted((r["file_name"], r["line_no"]) for r in feed.loaded().collect()) == [("a", 1), ("a", 2), ("b", 1)]
    assert [(r["line_no"], r["line"]) for r in feed.quarantined().collect()] == [(3, "yy")]


def test_lines_are_split_once_for_both_tables(spark, workdir, monkeypatch):
    plans, load = [], FeedTable.load

    def planned(self, sound, faulty):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in (sound, faulty))
        return load(self, sound, faulty)

    monkeypatch.setattr(FeedTable, "load", planned)
    load_feed(delivery(spark, ("a", 1, GOOD), ("a", 2, "x")), f"{workdir}/feed")
    assert len(plans) == 2 and not any("regexp_extract_all" in plan for plan in plans)


def test_odd_keys_and_lines_are_loaded_like_others(spark, workdir):
    """Null lines and an empty delivery give nothing; null keys count as one key, in each table on its own."""
    lines = delivery(spark, (None, 1, GOOD), (None, 1, GOOD), ("a", None, "x"), ("a", None, "x"), ("a", 3, None), ("a", 4, GOOD), ("a", 4, "y"))
    feed = load_feed(lines, f"{workdir}/feed")
    assert sorted((r["file_name"] or "", r["line_no"]) for r in feed.loaded().collect()) == [("", 1), ("a", 4)]
    assert [(r["file_name"], r["line_no"], r["line"]) for r in feed.quarantined().collect()] == [("a", None, "x")]
    assert feed.log.records()[0]["info"] == '{"loaded": 2, "quarantine": 2}'
    none = load_feed(lines.limit(0), f"{workdir}/empty")
    assert none.loaded().isEmpty() and none.quarantined().isEmpty()


def test_a_stopped_load_is_never_read(spark, workdir):
    feed = load_feed(delivery(spark, ("a", 1, GOOD)), f"{workdir}/feed")
    feed.loaded().write.parquet(f"{workdir}/feed/_loads/00000002-stopped/loaded")
    assert feed.loaded().count() == 1


def test_check_runs_are_stored_beside_the_earlier_ones(spark, data_root, workdir):
    tables, folder = f"{data_root}/sf0.001", f"{workdir}/runs"
    run = lambda when: {(r["check_id"], r["run_at"].isoformat()): tuple(r) for r in
                        jobs.check_results_history(spark, tables, folder, when).collect()}
    first = run("2026-05-01 00:00:00")
    assert run("2026-05-01 00:00:00") == first
    second = run("2026-05-08 00:00:00")
    added = {key for key in second if key not in first}
    assert first.items() <= second.items() and {when for _, when in added} == {"2026-05-08T00:00:00"}
    # The second run sees the first: same tables, same ratio, no drop.
    assert all(second[key][6:] == (first[key[0], "2026-05-01T00:00:00"][6],) * 2 + (False,) for key in added if second[key][3])


def test_snapshot_versions_are_listed_and_read_by_number(spark, data_root, workdir):
    tables, place = f"{data_root}/sf0.001", f"{workdir}/versions"
    got = jobs.snapshot_versions(spark, tables, place)
    listed = list_snapshot_versions(spark, place)
    assert [v["version"] for v in listed] == [1, 2]
    for v in listed:
        mine = got.filter(got["version"] == v["version"])
        assert {r["version_rows"] for r in mine.collect()} == {v["rows"]} and mine.count() == v["rows"]
    stored = spark.read.parquet(f"{tables}/responses_snapshot.parquet")
    assert read_snapshot_version(spark, place, 1).exceptAll(stored).isEmpty() and stored.count() == listed[0]["rows"]
    with pytest.raises(SnapshotVersionNotFound):
        read_snapshot_version(spark, place, 3)
