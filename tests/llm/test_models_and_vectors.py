"""Language identification, vector search and shard placement on made-up data."""

from __future__ import annotations

import numpy as np
import pytest

from clusterlens.llm import language_id, nearest_vectors, sharding

#: Made-up syllables of two languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "öt", "ein"]}


def text(language: str, draw) -> str:
    return " ".join("".join(draw.choice(SYLLABLES[language], 3)) for _ in range(30))


def test_languages_of_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 60)
    draw = np.random.default_rng(3)
    rows = [(i, text(name, draw), name, 0) for i, name in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa", 0), (901, "", "aa", 0), (902, "12 !", "bb", 0), (903, text("bb", draw) * 300, None, 0)]
    df = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score int")
    model = language_id.train(df.where("doc_id < 80"))
    found = {r["doc_id"]: r for r in language_id.with_language(df, model).collect()}
    assert np.mean([found[i]["lang_pred"] == name for i, _, name, _ in rows[80:]]) >= 0.95
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert found[903]["lang_pred"] == "bb" and all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language_id.train(df.limit(0))
    assert {r["lang_pred"] for r in language_id.with_language(df, nothing).collect()} == {"und"}
    assert language_id.with_language(df.limit(0), model).count() == 0


def test_gradients_match_finite_differences(monkeypatch):
    draw = np.random.default_rng(4)
    size, classes = 3, 2
    shapes = {k + n: s for k in "fb" for n, s in (("table", (256, 3 * size)), ("recur", (size, 3 * size)))}
    w = {k: draw.normal(0, 0.5, s).astype(np.float32) for k, s in (shapes | {"out": (2 * size, classes), "bias": (classes,)}).items()}
    x, y = draw.integers(97, 100, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    _, grads = language_id.step(w, x, y)
    for name in ("frecur", "brecur", "ftable", "out"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        losses = []
        for move in (0.01, -0.01):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += move
            losses.append(language_id.step(moved, x, y)[0])
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(grads[name][at], rel=0.05)


@pytest.mark.parametrize("leaf", [4, 256])
def test_largest_products(spark, monkeypatch, leaf):
    monkeypatch.setattr(nearest_vectors, "QUERIES", 7)
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(0, 1, (100, 5)), 3, axis=0).astype(np.float32)  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1010, [1.0, None, 1.0, 1.0, 1.0], 0), (1020, [float("nan")] * 5, 0), (1030, [float("inf")] * 5, 0), (1040, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, rank int").repartition(3)
    scaled, want = np.floor(vectors.astype(float) * 256), []
    for i in range(0, len(rows), 10):
        order = sorted((-int(s), j) for j, s in enumerate(scaled @ scaled[i]) if j != i)[:5]
        want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(order)]
    found = nearest_vectors.top_products(df, "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == want
    assert nearest_vectors.top_products(df.limit(0), "vec_id % 10 = 0").count() == 0


def test_repeated_rows_take_no_neighbour_away(spark):
    draw = np.random.default_rng(9)
    vectors = np.floor(draw.normal(0, 50, (60, 4)))
    vectors[0] *= 100  # its largest product is with itself
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    top = lambda rows: sorted(tuple(r) for r in nearest_vectors.top_products(rows, "vec_id % 6 = 0", scale=1).collect())
    want = []
    for i in range(0, 60, 6):
        order = sorted((-int(s), j) for j, s in enumerate(vectors @ vectors[i]) if j != i)[:5]
        want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(order)]
    assert top(df) == want
    assert top(df.union(df.where("vec_id % 6 = 0")).repartition(3)) == want
    assert top(df.union(df).union(df).repartition(5)) == want


def test_tree_skips_far_boxes():
    draw = np.random.default_rng(8)
    vectors = np.concatenate([draw.normal(c, 0.1, (2000, 3)) for c in (-5, 5)])
    tree = nearest_vectors.Tree(np.arange(4000), vectors)
    seen = []
    tree.vectors = type("Rows", (), {"__getitem__": lambda _, rows: seen.append(rows) or vectors[np.argsort(tree.ids)][tree.ids[rows]]})()
    tree.search(-1, np.ones(3), (np.empty(0), np.empty(0, np.int64)), 5, -np.inf)
    assert len(seen) < len([n for n in tree.nodes if not n[2]]) / 2


def test_shares_and_moves_of_shards(spark):
    names = [f"s{i}" for i in range(20)]
    owners = np.array(sharding.slot_owners(names, 2003))
    assert np.ptp(np.bincount(owners)) <= 1
    fewer = np.array(sharding.slot_owners(names[:-1], 2003))
    assert np.mean(owners[owners < 19] != fewer[owners < 19]) < 0.15
    df = spark.createDataFrame([(i, "x") for i in range(500)] + [(None, "y"), (None, "z"), (3, "w")], "doc_id bigint, shard string")
    placed = sharding.with_shard(df, names, slots=2003)
    assert placed.count() == 503 and placed.columns == ["doc_id", "slot", "shard"]
    assert placed.select("doc_id", "shard").distinct().count() == 501
    assert placed.filter(~placed.shard.isin(names)).count() == 0
    assert sharding.with_shard(df.limit(0), names).count() == 0
    with pytest.raises(ValueError):
        sharding.slot_owners(["a", "a"])
