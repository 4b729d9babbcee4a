"""The pipeline's stages, one by one and together, on invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# The last four columns clash with names used inside the stages.
SCHEMA = "doc_id long, source string, lang string, text string, n_chars long, score string, _id string, _own string, _words string"


def invented(letters: str, seed: int, n: int) -> list[str]:
    """Made-up words over some letters; no real text."""
    r = random.Random(seed)
    return ["".join(r.choice(letters) for _ in range(r.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    speech = {"xa": invented("abcdefghijklm", 1, 400), "xb": invented("nopqrstuvwyze", 2, 400)}
    r = random.Random(3)
    texts = [(lang, [r.choice(speech[lang]) for _ in range(150)]) for lang in ("xa", "xb") for _ in range(40)]
    passage = [r.choice(speech["xa"]) for _ in range(60)]
    rows = [(i, "ab"[i % 2], lang, " ".join(t)) for i, (lang, t) in enumerate(texts)]
    rows += [(100, "a", "xa", " ".join(texts[0][1][:-1] + ["new"])), (101, "a", "xa", rows[1][3]), rows[2],
             (102, "b", "xa", " ".join(texts[3][1][:70] + passage + texts[4][1][:70])), (103, "b", "xa", " ".join(texts[5][1][50:] + passage)),
             (104, "a", None, " ".join(invented("абвгдежзийклмнопрстуфхцчшщ", 4, 300))), (105, None, "xa", speech["xa"][0]),
             (106, "a", "xa", None), (107, "b", None, ""), (108, "b", "xb", "12 34 !!")]
    return spark.createDataFrame([(*row, len(row[3] or ""), "s", "i", "o", "w") for row in rows], SCHEMA)


def test_stages_decide_as_they_say(spark, documents):
    stages = dict(corpus_pipeline.STAGES)
    known = stages["languages"](spark, documents, "")
    assert known.columns == documents.columns
    ids = {r["doc_id"] for r in known.collect()}
    assert ids == {*range(80), 100, 101, 102, 103, 105}
    single = stages["near_copies"](spark, known, "")
    assert single.columns == documents.columns
    assert sorted(r["doc_id"] for r in single.collect()) == sorted(ids - {100, 101})
    cut = {r["doc_id"]: r for r in stages["repeated_passages"](spark, single, "").collect()}
    whole = {r["doc_id"]: r["text"] for r in single.collect()}
    assert set(cut) == set(whole) and all(r["n_chars"] == len(r["text"]) and tuple(r)[-4:] == ("s", "i", "o", "w") for r in cut.values())
    # 102 repeats parts of 3 and 4, and its passage stays; 103 loses that passage and what it has from 5.
    assert {i for i in whole if cut[i]["text"] != whole[i]} == {102, 103}
    assert len(cut[102]["text"].split()) == 60 and cut[103]["text"] == ""
    mixed = stages["source_mix"](spark, single, "")
    assert mixed.columns == documents.columns and {r["doc_id"] for r in mixed.collect()} <= set(whole)


def test_run_packs_what_the_stages_keep(spark, documents, workdir):
    documents.write.parquet(f"{workdir}/documents.parquet")
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert packed and {r["doc_id"] for r in packed} <= {*range(80), 102, 103, 105}
    used: dict = {}
    for r in packed:
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["length"]
    assert max(used.values()) <= 1024


def test_run_on_an_empty_table(spark, documents, workdir):
    documents.limit(0).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).isEmpty()
