"""Groups spelling variants of the corpus vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such words share one half exactly, so words are dealt out by their halves,
and each share gets a bidirectional FM-index: suffix ranks of its delimited words,
read forwards and backwards.  A search matches the half that is shared and goes on
across the other half, allowing one error.  A word whose near word is far more
frequent is taken for a variant of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored, text_slices

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent as its variant a form must be.
FACTOR = 10
#: Words that one index is built over, and words that may share a half before it is parted further.
SHARE_WORDS = 6_000
CROWDED_WORDS = 20_000
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 100_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_counts(docs: DataFrame, least: int = MIN_LETTERS, held: int = HELD_WORDS) -> DataFrame:
    """How often all texts use each run of at least ``least`` letters (word, n), A-Z in lower case."""
    run = re.compile(f"[a-zÀ-ÿ]{{{least},}}")

    def rows(seen: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"n": "int64"})

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                for text in texts:
                    seen.update(run.findall(text.encode("utf-8", "replace").translate(LOWER).decode("utf-8")))
                if len(seen) > held:
                    yield rows(seen)
                    seen.clear()
        if seen:
            yield rows(seen)

    return docs.select("text").mapInPandas(counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Reading:
    """Suffix ranks of sorted distinct words in one reading direction; each word ends in a delimiter, code 0.

    ``less[r, c]`` counts the letters smaller than code ``c`` that stand before the
    suffixes of the first ``r`` ranks.  Memory grows with the letters of all words
    times the size of their alphabet.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le"), np.uint32)
        letters, self.codes = np.unique(text, return_inverse=True)
        ends = np.flatnonzero(self.codes == 0)
        self.starts = np.concatenate([[0], ends[:-1] + 1])
        rank = self._ranks(ends)
        before = np.empty(len(text), np.int64)
        before[rank] = np.roll(self.codes, 1)
        self.less = np.zeros((len(text) + 1, len(letters) + 1), np.int32)
        for code in range(1, len(letters) + 1):
            np.cumsum(before < code, out=self.less[1:, code])

    def _ranks(self, ends: np.ndarray) -> np.ndarray:
        """Ranks of all suffixes by doubling the compared length; delimiters rank by their word, so all differ."""
        size = len(self.codes)
        rank = self.codes + len(ends)
        rank[ends] = np.arange(len(ends))
        compared = 1
        while True:
            ahead = rank[np.minimum(np.arange(size) + compared, size - 1)]
            found, rank = np.unique(rank * (2 * size + 1) + ahead, return_inverse=True)
            if len(found) == size:
                return rank
            compared *= 2

    def extend(self, low: np.ndarray, other: np.ndarray, size: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, ...]:
        """Adds one letter to matched strings: their rank intervals here and in the other direction."""
        top, bottom = self.less[low + size, code], self.less[low, code]
        top_with, bottom_with = self.less[low + size, code + 1], self.less[low, code + 1]
        own = bottom_with - bottom
        return self.less[-1, code] + own, other + top - bottom, top_with - top - own


class WordIndex:
    """A bidirectional FM-index over distinct words; words are numbered in code point order."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        backwards = sorted((w[::-1], i) for i, w in enumerate(self.words))
        self.readings = Reading(self.words), Reading([w for w, _ in backwards])
        self.place = np.empty(len(self.words), np.int64)
        self.place[[i for _, i in backwards]] = np.arange(len(self.words))

    def near(self, asked: np.ndarray, shared: np.ndarray, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Words equal to an asked one after one replaced or one added letter, as (asked, found) numbers.

        The first ``shared`` letters must agree, or the last if ``from_end``.
        """
        own, index = self.readings[from_end], self.readings[not from_end]
        starts = own.starts[self.place[asked] if from_end else asked]
        query = np.arange(len(asked))
        zero = np.zeros(len(asked), np.int64)
        clean = (query, zero, zero, zero + len(self.words))
        spent = tuple(np.empty(0, np.int64) for _ in range(4))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        at = 0
        while len(clean[0]) or len(spent[0]):
            code = own.codes[starts[clean[0]] + at]
            wrong = self._wrong_letters(index, clean, code, shared[clean[0]] <= at)
            added = tuple(np.concatenate(x) for x in zip(spent, wrong[:4]))
            spent = self._extended(index, added, own.codes[starts[added[0]] + at])
            done = spent[4] == 0
            numbers = spent[1] if from_end else spent[2]
            found.append((asked[spent[0][done]], numbers[done]))
            replaced = wrong[4] > 0
            spent = tuple(np.concatenate([x[~done], y[replaced]]) for x, y in zip(spent[:4], wrong[:4]))
            clean = self._extended(index, clean, code)
            clean = tuple(x[clean[4] > 0] for x in clean[:4])
            at += 1
        return tuple(np.concatenate(x) for x in zip(*found))

    @staticmethod
    def _extended(index: Reading, states: tuple[np.ndarray, ...], code: np.ndarray) -> tuple[np.ndarray, ...]:
        """States (query, interval here, interval there, size) after one more letter, and that letter; empty ones go."""
        low, other, size = index.extend(*states[1:4], code)
        kept = size > 0
        return tuple(x[kept] for x in (states[0], low, other, size, code))

    @staticmethod
    def _wrong_letters(index: Reading, states: tuple[np.ndarray, ...], code: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every continuation by another letter than the query's, and the query's letter."""
        query, low, other, size = (x[allowed] for x in states)
        own = code[allowed]
        letters = np.diff(index.less[low + size], axis=1) - np.diff(index.less[low], axis=1)
        letters[:, 0] = 0
        letters[np.arange(len(own)), own] = 0
        row, letter = np.nonzero(letters)
        return (query[row], *index.extend(low[row], other[row], size[row], letter), own[row])


def shared_halves(words: DataFrame, crowded: int = CROWDED_WORDS) -> DataFrame:
    """Words (word, n) by the halves that near words share: (word, n, asks, front, back, half).

    A word of ``length`` letters asks for near words as long as itself or one
    letter longer; it is also dealt out to be found by words one letter shorter.
    ``front`` and ``back`` are the letters known to agree at either end.  Where too
    many words share a half, the rest between them is halved again, so no share
    grows with the number of words that begin or end alike.
    """
    size = F.char_length("word")
    dealt = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"), F.lit(0).alias("front"), F.lit(0).alias("back"))
    dealt = _halved(dealt.withColumn("asks", F.col("length") == size))
    done = None
    while True:
        counts = dealt.groupBy("half", "length", "front", "back").agg(F.count("*").alias("sharing"))
        crowds = stored(counts.where((F.col("sharing") > crowded) & (F.col("length") - F.col("front") - F.col("back") > 1)), "halves")
        keys = ["half", "length", "front", "back"]
        part = dealt if crowds.isEmpty() else dealt.join(crowds, keys, "left_anti")
        done = part if done is None else done.unionByName(part)
        if part is dealt:
            return done
        dealt = _halved(dealt.join(crowds, keys, "left_semi"))


def _halved(dealt: DataFrame) -> DataFrame:
    """Each word twice: with half of its unmatched middle added to the front, and to the back."""
    middle = F.col("length") - F.col("front") - F.col("back")
    added = F.floor(middle / 2).cast("int")
    ends = F.array(F.struct((F.col("front") + added).alias("front"), "back"), F.struct("front", (F.col("back") + middle - added).alias("back")))
    out = dealt.select("word", "n", "length", "asks", F.explode(ends).alias("ends")).select("word", "n", "length", "asks", "ends.*")
    half = F.concat_ws("\0", F.expr("left(word, front)"), F.expr("right(word, back)"))
    return out.withColumn("half", half)


def near_in_share(share: pd.DataFrame) -> pd.DataFrame:
    """Near pairs among the words of one share, found from the shorter word or from both."""
    counts = dict(zip(share["word"], share["n"]))
    index = WordIndex(list(counts))
    number = {w: i for i, w in enumerate(index.words)}
    asking = share[share["asks"]]
    pairs = set()
    for from_end in (False, True):
        rows = asking[(asking["back"] > asking["front"]) == from_end]
        if len(rows):
            asked = rows["word"].map(number).to_numpy(np.int64)
            shared = rows["back" if from_end else "front"].to_numpy(np.int64)
            pairs.update(zip(*(x.tolist() for x in index.near(asked, shared, from_end))))
    found = [(index.words[a], index.words[b]) for a, b in pairs]
    return pd.DataFrame([(a, counts[a], b, counts[b]) for a, b in found], columns=["word", "n", "near", "near_n"])


def near_words(words: DataFrame, share_words: int = SHARE_WORDS, crowded: int = CROWDED_WORDS) -> DataFrame:
    """All near pairs of distinct words (word, n), each in both directions: (word, n, near, near_n)."""
    shares = max(1, -(-4 * words.count() // share_words))
    dealt = shared_halves(words, crowded).withColumn("share", F.pmod(F.xxhash64("half", "length"), F.lit(shares)))
    found = dealt.groupBy("share").applyInPandas(near_in_share, "word string, n bigint, near string, near_n bigint")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both)).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to: (word, root), for words (word, n, form) that have a form.

    A form is more frequent than its variant by a factor, so chains are short and
    never close; every round doubles the steps taken.
    """
    hops = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = stored(hops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        hops = taken.select("word", "root")
        if taken.where("moved").isEmpty():
            return hops


def spelling_variants(docs: DataFrame, factor: int = FACTOR, least: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """Every word of the texts with the frequent word it is a variant of, if any.

    Words are runs of at least ``least`` letters that occur ``count`` times or more.
    ``form`` is a word's most frequent near word (ties: first in code point order) if
    that occurs ``factor`` times as often; ``root`` follows forms to the last.  Null
    and empty texts have no words; an empty table gives no rows; other columns are
    not read.
    """
    words = stored(word_counts(docs, least).where(F.col("n") >= count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= factor * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    found = forms.join(roots(forms), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
