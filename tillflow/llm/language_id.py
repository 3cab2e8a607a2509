"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in blocks, forwards and backwards, and gives every
position a probability for each language; a document's probabilities are the
mean over all its positions.  Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import gru
from tillflow.llm.tables import held_out, stored, table, text_slices, training_fold

BLOCK = 128
BATCH = 1024
#: So many rows of a language are learned from at least, if it has them.
LEAST_ROWS = 50
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    params: dict[str, np.ndarray]


def train(texts: list[str], langs: list[str], units: int = 8, steps: int = 240, seed: int = 7) -> LanguageModel:
    """Fits the network on random blocks of the given texts, every language equally often."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    by_lang = [[b for t, x in zip(texts, langs) if x == name and (b := t.encode("utf-8", "replace"))] for name in names]
    names = [name for name, own in zip(names, by_lang) if own]
    by_lang = [own for own in by_lang if own]
    params = {"out": np.zeros((len(names), 2 * units)), "bias": np.zeros((len(names), 1))}
    for way in ("forth", "back"):
        params[f"{way}_gates"] = rng.normal(0, 0.3, (3 * units, 256))
        params[f"{way}_recurrent"] = rng.normal(0, 0.5 / np.sqrt(units), (3 * units, units))
    params = {k: v.astype(np.float32) for k, v in params.items()}
    model = LanguageModel(names, params)
    if len(names) < 2:
        return model
    adam = gru.Adam(params, 0.02)
    size, block = 128, 64
    for step in range(steps):
        adam.rate = 0.02 * (1 - step / steps) + 0.001
        target = rng.integers(0, len(names), size)
        symbols = np.zeros((block, size), np.uint8)
        for column, k in enumerate(target):
            text = by_lang[k][rng.integers(len(by_lang[k]))]
            at = rng.integers(0, max(1, len(text) - block + 1))
            part = text[at : at + block]
            symbols[: len(part), column] = np.frombuffer(part, np.uint8)
        traces: tuple[list, list] = ([], [])
        states = np.concatenate(
            [
                gru.run(params["forth_gates"], params["forth_recurrent"], symbols, traces[0]),
                gru.run(params["back_gates"], params["back_recurrent"], symbols[::-1], traces[1])[::-1],
            ],
            axis=1,
        )
        error = _softmax(params["out"] @ states + params["bias"])
        error[:, target, np.arange(size)] -= 1
        error *= (symbols > 0)[:, None, :] / max(1, np.count_nonzero(symbols))
        d_states = params["out"].T @ error
        grads = {
            "out": np.einsum("tlb,tub->lu", error, states, optimize=True),
            "bias": error.sum(axis=(0, 2))[:, None],
        }
        for way, trace, d, read in (
            ("forth", traces[0], d_states[:, :units], symbols),
            ("back", traces[1], d_states[::-1, units:], symbols[::-1]),
        ):
            d_gates, grads[f"{way}_recurrent"] = gru.backward(params[f"{way}_recurrent"], trace, d)
            grads[f"{way}_gates"] = gru.gate_table_gradient(d_gates, read, 256)
        adam.update(grads)
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Over the middle axis (steps, languages, sequences)."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def probabilities(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean position probabilities (texts, languages); a row of zeros for an empty text."""
    sums = np.zeros((len(texts), len(model.languages)))
    raw = [t.encode("utf-8", "replace") for t in texts]
    blocks = np.array([-(-len(b) // BLOCK) for b in raw], np.int64)
    owner = np.repeat(np.arange(len(texts)), blocks)
    data = np.frombuffer(b"".join(b.ljust(n * BLOCK, b"\0") for b, n in zip(raw, blocks.tolist())), np.uint8)
    data = data.reshape(-1, BLOCK)
    p = model.params
    for start in range(0, len(data), BATCH):
        symbols = np.ascontiguousarray(data[start : start + BATCH].T)
        states = np.concatenate(
            [
                gru.run(p["forth_gates"], p["forth_recurrent"], symbols),
                gru.run(p["back_gates"], p["back_recurrent"], symbols[::-1])[::-1],
            ],
            axis=1,
        )
        labelled = _softmax(p["out"] @ states + p["bias"])
        labelled *= (symbols > 0)[:, None, :]
        np.add.at(sums, owner[start : start + BATCH], labelled.sum(axis=0).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def evenly(rows: DataFrame, wanted: int) -> DataFrame:
    """About ``wanted`` of the rows (k, t, l), as many of each language l; every row if there are no more.

    A rare language keeps all its rows, so none is missing from the sample.
    """
    sizes = stored(rows.groupBy("l").count(), "language-sizes")
    languages, total = sizes.agg(F.count("l"), F.sum("count")).first()
    if (total or 0) <= wanted:
        return rows
    place = F.pmod(F.xxhash64("k", "t", F.lit("sample")), F.lit(2**53)) / F.lit(float(2**53))
    return rows.join(F.broadcast(sizes), "l").where(place * F.col("count") < max(LEAST_ROWS, wanted // languages))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_rows: int = 4000, excerpt: int = 2000) -> LanguageModel:
    """Trains on about ``sample_rows`` labelled rows, evenly over languages, an excerpt of ``excerpt`` characters from each.

    Both bounds only limit what the model learns from; scoring reads whole texts.
    Rows with a null text or label teach nothing.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where(
        "length(t) > 0 and l is not null"
    )
    picked = evenly(rows, sample_rows)
    start = F.pmod(F.xxhash64("k"), F.greatest(F.length("t") - excerpt, F.lit(1))).cast("int") + 1
    got = picked.select("k", F.substring("t", start, F.lit(excerpt)).alias("t"), "l").orderBy("k", "t", "l").collect()
    return train([r.t for r in got], [r.l for r in got])


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) per text: ``und`` with score 0 for null and for texts without letters."""

    @F.pandas_udf("lang string, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, scores = [UNDETERMINED] * len(batch), np.zeros(len(batch))
            for first, texts in text_slices(batch) if model.languages else ():
                spoken = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
                found = probabilities(model, [texts[i] for i in spoken])
                for i, row in zip(spoken, found):
                    langs[first + i], scores[first + i] = model.languages[row.argmax()], min(1.0, row.max())
            yield pd.DataFrame({"lang": langs, "score": scores})

    return score(text)


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, from a model that learned from the other folds' labels.

    Null and letterless texts are ``und``; without any labelled row every text is.
    """
    docs = table(spark, source, "documents")
    model = fit(docs.where(training_fold()))
    return docs.select("doc_id", held_out().alias("held_out"), predict(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """Documents whose language is recognised with at least the given mean probability."""
    return docs.where(predict(model, F.col("text"))["score"] >= least)
