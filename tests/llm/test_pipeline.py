"""The stages from documents to packed sequences, on made-up documents with odd columns."""

from __future__ import annotations

import pytest

import corpus_pipeline as P
from clusterlens.llm import language_id

# Columns whose names operators use for columns of their own.
CLASHING = ("hex", "known", "hits", "score", "row_key", "lang_pred", "secrets", "others", "key", "version")
QUOTE = " ".join(f"quote{i}" for i in range(20))
STORY = "the river ran past the old mill and nobody in the village knew why it had ever been built there " * 3
LIED = "der Fluss lief an der alten Mühle vorbei und niemand im Dorf wusste warum sie dort gebaut worden war " * 3
# Made-up texts; the credentials open nothing.
TEXTS = [
    (1, STORY, "en"),
    (1, STORY, "en"),
    (2, STORY, None),
    (3, LIED, "de"),
    (4, "so said " + QUOTE, "en"),
    (5, "the login is password = hunter2hunter2 and the rest of this text is about the village by the river", "en"),
    (6, None, "en"),
    (7, "", None),
    (8, "12 34 !!", "de"),
    (None, "a text without an id about a mill that was built in the old village near the river", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    columns = ", ".join(f"{c} string" for c in CLASHING)
    rows = [(*row, len(row[1] or ""), *(f"{c} {i}" for c in CLASHING)) for i, row in enumerate(TEXTS)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, n_chars bigint, {columns}").repartition(3)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, QUOTE), (2, None)], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


@pytest.fixture()
def quick_training(monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 60)


STAGES = [(name, stage) for name, stage in P.STAGES if stage is not P.packed]


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[n for n, _ in STAGES])
def test_stages_keep_all_columns(spark, docs, folder, quick_training, name, stage):
    kept = stage(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    rows = {tuple(r) for r in docs.drop("text", "n_chars").collect()}
    found = kept.collect()
    assert found and {tuple(r) for r in kept.drop("text", "n_chars").collect()} <= rows
    assert stage(spark, docs.limit(0), folder).collect() == []
    ids = sorted(r["doc_id"] or 0 for r in found)
    if name == "language":
        assert not {6, 7, 8} & set(ids) and {1, 3} <= set(ids)
    if name == "near duplicates":
        assert ids.count(1) == 1 and 2 not in ids and {0, 3, 4, 5} <= set(ids)
    if name == "decontamination":
        assert 4 not in ids and len(ids) == len(TEXTS) - 1
    if name == "secrets":
        text = {r["doc_id"]: r["text"] for r in found}
        assert len(found) == len(TEXTS) and "hunter2" not in text[5] and text[1] == STORY and text[6] is None
        assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found)


def test_all_stages(spark, folder, quick_training):
    rows = P.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == {1, 3, 5, None} and len(rows) == 4
    assert all(r["length"] == len(r["ids"]) for r in rows) and len({r["sequence_id"] for r in rows}) == 1
