"""Language of each text, by a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards, gives language probabilities at
every byte, and a document's probabilities are their mean.  It is small enough
to be trained in NumPy, by backpropagation through time, on a bounded sample.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.llm.columns import with_text_columns

UNKNOWN = "und"
#: Sampled documents of each language, and characters of the excerpt taken from each.
SAMPLE, EXCERPT = 500, 1024
#: Width of the hidden state, bytes read in one go, and sequences that run side by side.
HIDDEN, WINDOW, ABREAST = 8, 128, 4096
STEPS, BATCH, RATE = 300, 192, 0.02
#: Maps upper-case ASCII letters to lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def states(table: np.ndarray, recur: np.ndarray, x: np.ndarray, trace: list | None = None):
    """The state after each byte of sequences side by side (x: time by sequence)."""
    size = recur.shape[0]
    h = np.zeros((x.shape[1], size), np.float32)
    for bytes_now in x:
        given, own = table[bytes_now], h @ recur
        gates = sigmoid(given[:, : 2 * size] + own[:, : 2 * size])
        keep, reset, own = gates[:, :size], gates[:, size:], own[:, 2 * size :]
        new = np.tanh(given[:, 2 * size :] + reset * own)
        if trace is not None:
            trace.append((h, keep, reset, own, new))
        h = new + keep * (h - new)
        yield h


def gradients(recur: np.ndarray, x: np.ndarray, trace: list, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the recurrent weights, back through time."""
    given, into = [], np.zeros_like(recur)
    after = np.zeros_like(out[0])
    for (h, keep, reset, own, new), error in zip(reversed(trace), out[::-1]):
        error = error + after
        d_new = error * (1 - keep) * (1 - new * new)
        d_keep = error * (h - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        back = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        into += h.T @ back
        after = error * keep + back @ recur.T
        given.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
    table = np.zeros((256, recur.shape[1]), np.float32)
    np.add.at(table, x[::-1].ravel(), np.concatenate(given))
    return table, into


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    x /= x.sum(axis=-1, keepdims=True)
    return x


def step(w: Weights, x: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Loss of a batch (each position is labelled), and its gradients."""
    ways = {"f": x, "b": x[::-1]}
    traces = {k: [] for k in ways}
    h = {k: np.stack(list(states(w[k + "table"], w[k + "recur"], v, traces[k]))) for k, v in ways.items()}
    both = np.concatenate([h["f"], h["b"][::-1]], axis=2)
    p = softmax(both @ w["out"] + w["bias"])
    real = (x > 0)[..., None] / max(1, np.count_nonzero(x))
    each = np.arange(x.shape[1])
    loss = -float((np.log(p[:, each, labels] + 1e-9) * real[..., 0]).sum())
    p[:, each, labels] -= 1
    error = (p * real).astype(np.float32)
    grads = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1))}
    down = error @ w["out"].T
    size = w["frecur"].shape[0]
    for k, d in (("f", down[..., :size]), ("b", down[::-1, :, size:])):
        grads[k + "table"], grads[k + "recur"] = gradients(w[k + "recur"], ways[k], traces[k], d)
    return loss, grads


def windows(text: bytes) -> np.ndarray:
    """The text in rows of WINDOW bytes, the last one filled up with zeros."""
    out = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    out[: len(text)] = np.frombuffer(text.translate(LOWER), np.uint8)
    return out.reshape(-1, WINDOW)


def fit(texts: list[bytes], labels: list[int], classes: int, seed: int = 7) -> Weights:
    """Weights trained with Adam on windows of the texts."""
    draw = np.random.default_rng(seed)
    rows = [windows(t) for t in texts]
    y = np.repeat(labels, [len(r) for r in rows])
    x = np.concatenate(rows)
    start = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
    w = {k + n: start(*s) for k in "fb" for n, s in (("table", (256, 3 * HIDDEN)), ("recur", (HIDDEN, 3 * HIDDEN)))}
    w |= {"out": start(2 * HIDDEN, classes), "bias": np.zeros(classes, np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for i in range(1, STEPS + 1):
        rows = draw.integers(0, len(x), BATCH)
        _, grads = step(w, x[rows].T, y[rows])
        rate = RATE * (1 - i / (STEPS + 1))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = w[k] - rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-6)
    return {k: v.astype(np.float32) for k, v in w.items()}


def pooled(w: Weights, texts: list[bytes]) -> np.ndarray:
    """Each text's mean probabilities over all of its bytes."""
    rows = [windows(t) for t in texts]
    x = np.concatenate(rows)
    size, sums = w["frecur"].shape[0], np.empty((len(x), len(w["bias"])), np.float32)
    for i in range(0, len(x), ABREAST):
        part = np.ascontiguousarray(x[i : i + ABREAST].T)
        ahead = [h @ w["out"][:size] for h in states(w["ftable"], w["frecur"], part)]
        total = np.zeros((part.shape[1], len(w["bias"])), np.float32)
        for t, h in zip(range(WINDOW - 1, -1, -1), states(w["btable"], w["brecur"], part[::-1])):
            p = ahead[t] + h @ w["out"][size:]
            p += w["bias"]
            np.exp(p, out=p)
            p *= ((part[t] > 0) / p.sum(axis=1))[:, None]
            total += p
        sums[i : i + ABREAST] = total
    out = np.add.reduceat(sums, np.cumsum([0, *(len(r) for r in rows[:-1])]), axis=0, dtype=np.float64)
    return out / np.maximum(1e-12, out.sum(axis=1, keepdims=True))


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode("utf-8", "replace"))))


class LanguageModel:
    """Language names and the weights that tell them apart."""

    def __init__(self, languages: list[str], weights: Weights | None):
        self.languages, self.weights = languages, weights

    def label(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """Language and pooled probability of each text."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if self.languages and has_letter(t)]
        if known:
            p = pooled(self.weights, [texts[i] for i in known])
            for i, best, score in zip(known, p.argmax(axis=1), p.max(axis=1)):
                names[i], scores[i] = self.languages[best], min(1.0, float(score))
        return names, scores


def train(df: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit a model on an excerpt from at most SAMPLE documents of each language.

    Rows without text or language are left out.  The sample and the excerpts'
    places follow from a hash of the key.  Without any labelled row the model
    calls every text unknown.
    """
    body, chance = F.col(f"`{text}`"), F.xxhash64(f"`{key}`")
    room = F.greatest(F.length(body) - EXCERPT, F.lit(0)) + 1
    counts = df.where(F.col(f"`{language}`").isNotNull()).groupBy(F.col(f"`{language}`").alias("language")).count().collect()
    few = F.lit(False)  # a few times SAMPLE rows of each language, so that ranking them stays small
    for r in counts:
        few = few | ((F.col(f"`{language}`") == r.language) & (F.pmod(chance, F.lit(1 << 40)) < int((1 << 40) * 4 * SAMPLE / r["count"])))
    rows = df.where(few & body.rlike(r"\p{L}")).select(
        F.col(f"`{language}`").alias("language"),
        chance.alias("chance"),
        F.substring(body, (F.pmod(chance, room) + 1).cast("int"), F.lit(EXCERPT)).alias("excerpt"),
    )
    turn = F.row_number().over(Window.partitionBy("language").orderBy("chance", "excerpt"))
    sample = rows.withColumn("turn", turn).where(F.col("turn") <= SAMPLE).orderBy("language", "turn").collect()
    languages = sorted({r.language for r in sample})
    if not languages:
        return LanguageModel([], None)
    number = {name: i for i, name in enumerate(languages)}
    return LanguageModel(languages, fit([r.excerpt.encode() for r in sample], [number[r.language] for r in sample], len(languages)))


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A null text, or one without any letter, is ``und`` with score 0.  Columns
    of these names are replaced.
    """
    return with_text_columns(df, text, "lang_pred string, score double", lambda: model.label)


def held_out(key: Column) -> Column:
    """A third of the documents, kept from training to measure a model."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))
