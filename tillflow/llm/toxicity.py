"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every step of the network takes one word as two kinds of input: how strongly the
word itself, and how strongly the character sequences inside it, lean towards
toxic documents.  The character input carries over to words never seen before.
The network reads overlapping windows that cover the whole text, attention
weighs the words of a window, and the worst window gives the document's score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import gru
from tillflow.llm.tables import hash_sample, held_out, table, text_slices, training_fold

WINDOW = 64
STRIDE = 32
BATCH = 1024
BUCKETS = 1 << 20
GRAM_BYTES = (4, 6, 8)
FOLDS = 5
#: ASCII characters other than letters and digits part words.
PARTS = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


@dataclass
class ToxicityModel:
    leanings: np.ndarray
    params: dict[str, np.ndarray]


class Words:
    """The distinct words of some texts, with the hash buckets of each word and of its character sequences."""

    def __init__(self, texts: list[str]):
        number: dict[bytes, int] = defaultdict(count(1).__next__)
        split = [t.lower().encode("utf-8", "replace").translate(PARTS).split() for t in texts]
        self.lengths = np.array([len(w) for w in split], np.int64)
        self.ids = np.fromiter((number[w] for words in split for w in words), np.int32, int(self.lengths.sum()))
        distinct = list(number)
        self.size = len(distinct) + 1
        data = np.frombuffer(b"".join(b"<%b>" % w for w in distinct) + bytes(max(GRAM_BYTES)), np.uint8).astype(np.uint32)
        long = np.fromiter((len(w) + 2 for w in distinct), np.int64, len(distinct))
        ends = np.cumsum(long)
        owner = np.repeat(np.arange(len(distinct)), long)
        room = ends[owner] - np.arange(len(owner))
        hashes, grams, owners = np.zeros(len(owner), np.uint32), [], []
        for n in range(max(GRAM_BYTES)):
            hashes = hashes * np.uint32(16777619) + data[n : n + len(owner)] + np.uint32(1)
            if n + 1 in GRAM_BYTES:
                inside = room > n
                grams.append(_bucket(hashes[inside], n + 1))
                owners.append(owner[inside] + 1)
        self.grams = np.concatenate(grams) if grams else np.zeros(0, np.int64)
        self.owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        whole = np.zeros(len(distinct), np.uint32)
        if len(distinct):
            powers = np.arange(len(owner), dtype=np.uint32) - np.repeat((ends - long).astype(np.uint32), long)
            whole = np.add.reduceat((data[: len(owner)] + np.uint32(1)) * _mixed(powers), ends - long, dtype=np.uint32)
        self.whole = np.concatenate([[0], _bucket(whole, 0)])

    def features(self, leanings: np.ndarray) -> np.ndarray:
        """Inputs (4, words): the word's leaning, its sequences' mean and greatest leaning, and 1; word 0 is padding."""
        lean = leanings[self.grams]
        amount = np.bincount(self.owners, minlength=self.size)
        mean = np.bincount(self.owners, lean, self.size) / np.maximum(amount, 1)
        most = np.zeros(self.size, np.float32)
        np.maximum.at(most, self.owners, lean)
        out = np.stack([leanings[self.whole], mean, most, np.ones(self.size)]).astype(np.float32)
        out[:, 0] = 0
        return out

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (WINDOW, windows) of overlapping windows over every text, and the text each belongs to."""
        each = np.maximum(0, -(-(self.lengths - WINDOW) // STRIDE)) + 1
        each[self.lengths == 0] = 0
        owner = np.repeat(np.arange(len(each)), each)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
        ends = np.cumsum(self.lengths)
        at = (ends - self.lengths)[owner] + within * STRIDE + np.arange(WINDOW)[:, None]
        inside = at < ends[owner]
        return np.where(inside, self.ids[np.where(inside, at, 0)] if len(self.ids) else 0, 0).astype(np.int32), owner


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint32(0x9E3779B9)) * np.uint32(0x85EBCA6B)
    return (x ^ (x >> np.uint32(15))) * np.uint32(0xC2B2AE35) | np.uint32(1)


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    """1 to BUCKETS - 1; bucket 0 is for padding."""
    return (_mixed(hashes + np.uint32(kind * 0x1000193)) % np.uint32(BUCKETS - 1)).astype(np.int64) + 1


def _leanings(words: Words, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's rate in toxic and in clean documents, from per-word document counts."""
    logs = []
    for counts in (toxic, clean):
        n = np.bincount(words.grams, counts[words.owners], BUCKETS) + np.bincount(words.whole, counts, BUCKETS)
        logs.append((n, counts.sum()))
    (t, all_t), (c, all_c) = logs
    prior = (all_t + 1) / (all_t + all_c + 2)
    out = np.log((t + 2 * prior) / max(all_t, 1)) - np.log((c + 2 * (1 - prior)) / max(all_c, 1))
    out[0] = 0
    return out.astype(np.float32)


def _attend(params: dict, gates: dict, symbols: np.ndarray, traces: tuple | None = None) -> tuple:
    """States, attention weights, pooled states and logits of a batch of windows."""
    one, two = traces or (None, None)
    states = np.concatenate(
        [
            gru.run(gates["forth"], params["forth_recurrent"], symbols, one),
            gru.run(gates["back"], params["back_recurrent"], symbols[::-1], two)[::-1],
        ],
        axis=1,
    )
    heat = np.einsum("u,tub->tb", params["attend"], states, optimize=True)
    heat = np.where(symbols > 0, heat, -30)
    weights = np.exp(heat - heat.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tub->ub", weights, states, optimize=True)
    return states, weights, pooled, params["out"] @ pooled + params["bias"][0]


def _gates(params: dict, features: np.ndarray) -> dict[str, np.ndarray]:
    return {way: params[f"{way}_input"] @ features for way in ("forth", "back")}


def _window_logits(params: dict, features: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    gates = _gates(params, features)
    parts = [_attend(params, gates, symbols[:, i : i + BATCH])[3] for i in range(0, symbols.shape[1], BATCH)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def train(texts: list[str], labels: list[int], units: int = 8, rounds: int = 3, seed: int = 11) -> ToxicityModel:
    """Learns from whole texts with one label each.

    A toxic text need not be toxic everywhere, so each round finds every text's
    worst window with the network so far and learns from those windows.  Word
    and character leanings that a text is trained with come from other texts,
    so the network can't lean on what a text says about itself.
    """
    rng = np.random.default_rng(seed)
    label = np.array(labels, np.float32)
    params = {"attend": np.zeros(2 * units), "out": rng.normal(0, 0.3, 2 * units), "bias": np.full(1, -2.0)}
    for way in ("forth", "back"):
        params[f"{way}_input"] = rng.normal(0, 0.3, (3 * units, 4))
        params[f"{way}_recurrent"] = rng.normal(0, 0.3 / np.sqrt(units), (3 * units, units))
    params = {k: v.astype(np.float32) for k, v in params.items()}
    words = Words(texts)
    fold = rng.integers(0, FOLDS, len(texts))
    text_of = np.repeat(np.arange(len(texts)), words.lengths)
    pairs = np.unique(text_of * words.size + words.ids)
    pair_text, pair_word = pairs // words.size, pairs % words.size
    counts = np.zeros((FOLDS, 2, words.size))
    for f in range(FOLDS):
        for kind in (0, 1):
            chosen = (fold[pair_text] == f) & (label[pair_text] == kind)
            counts[f, kind] = np.bincount(pair_word[chosen], minlength=words.size)
    total = counts.sum(axis=0)
    model = ToxicityModel(_leanings(words, total[1], total[0]), params)
    if len(set(labels)) < 2:
        params["out"][:] = 0
        params["bias"][:] = 5 if labels and labels[0] else -5
        return model
    apart = [words.features(_leanings(words, *(total - counts[f])[::-1])) for f in range(FOLDS)]
    symbols, owner = words.windows()
    by_fold = [np.flatnonzero(fold[owner] == f) for f in range(FOLDS)]
    adam = gru.Adam(params, 0.02)
    for turn in range(rounds):
        heat = np.zeros(len(owner), np.float32)
        for f, own in enumerate(by_fold):
            if turn:
                heat[own] = _window_logits(params, apart[f], symbols[:, own])
            else:
                heat[own] = apart[f][:3].sum(axis=0)[symbols[:, own]].max(axis=0)
        order = np.lexsort((heat, owner))
        worst = order[np.flatnonzero(np.append(owner[order][1:] != owner[order][:-1], True))] if len(order) else order
        adam.rate = 0.02 / (1 + turn)
        for _ in range(max(1, min(8, 12_000 // max(1, len(worst))))):
            for f in rng.permutation(FOLDS):
                mine = rng.permutation(worst[fold[owner[worst]] == f])
                for i in range(0, len(mine), 128):
                    pick = mine[i : i + 128]
                    _learn(params, adam, apart[f], symbols[:, pick], label[owner[pick]])
    return model


def _learn(params: dict, adam: gru.Adam, features: np.ndarray, symbols: np.ndarray, label: np.ndarray) -> None:
    units = len(params["out"]) // 2
    traces: tuple[list, list] = ([], [])
    states, weights, pooled, logits = _attend(params, _gates(params, features), symbols, traces)
    error = (gru.sigmoid(logits) - label) / len(label)
    d_pooled = params["out"][:, None] * error
    d_weights = np.einsum("ub,tub->tb", d_pooled, states, optimize=True)
    d_heat = weights * (d_weights - (weights * d_weights).sum(axis=0))
    d_states = weights[:, None] * d_pooled + d_heat[:, None] * params["attend"][:, None]
    grads = {
        "out": pooled @ error,
        "bias": error.sum(keepdims=True),
        "attend": np.einsum("tb,tub->u", d_heat, states, optimize=True),
    }
    for way, trace, d, read in (
        ("forth", traces[0], d_states[:, :units], symbols),
        ("back", traces[1], d_states[::-1, units:], symbols[::-1]),
    ):
        d_gates, grads[f"{way}_recurrent"] = gru.backward(params[f"{way}_recurrent"], trace, d)
        grads[f"{way}_input"] = np.einsum("tgb,ftb->gf", d_gates, features[:, read], optimize=True)
    adam.update(grads)


def scores(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """The highest window probability of each text; an empty text gets that of an empty window."""
    words = Words(texts)
    symbols, owner = words.windows()
    logits = np.full(len(texts), -np.inf)
    np.maximum.at(logits, owner, _window_logits(model.params, words.features(model.leanings), symbols))
    logits[np.isneginf(logits)] = min(float(model.params["bias"][0]), -5.0)
    return gru.sigmoid(logits)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", sample_rows: int = 5000, longest: int = 50_000) -> ToxicityModel:
    """Trains on about ``sample_rows`` labelled documents of at most ``longest`` characters.

    Both bounds only limit what the model learns from.  Null texts and labels
    teach nothing; without labelled rows every text scores near zero.
    """
    marks = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("l")).where("k is not null and l in (0, 1)")
    marks = F.broadcast(hash_sample(marks, "k", sample_rows))
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where((F.length("t") > 0) & (F.length("t") <= longest))
    got = rows.join(marks, "k").orderBy("k", "t", "l").collect()
    return train([r.t for r in got], [r.l for r in got])


def score(model: ToxicityModel, text: Column) -> Column:
    """The toxicity score, 0 to 1, of each whole text."""

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [scores(model, texts) for _, texts in text_slices(batch)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return toxicity(text)


def score_toxicity(spark: SparkSession, source: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, from a model that learned from the other folds' labels."""
    docs = table(spark, source, "documents")
    model = fit(docs.where(training_fold()), table(spark, source, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Documents that score below the threshold."""
    return docs.where(score(model, F.col("text")) < threshold)
