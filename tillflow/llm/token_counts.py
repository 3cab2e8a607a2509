"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming carries the best score and its number of pieces to each position.
Words start at a space, as in metaspace tokenizers, so counts of frequent words
are remembered.  Ties go to the piece that starts first, as in those tokenizers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.tables import table, text_slices

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class PieceCounter(dict):
    """Number of pieces by word, the word without its leading space mark.

    ``pieces`` pairs every vocabulary piece with its score.  A character that no
    piece covers counts as its UTF-8 bytes, or, without byte pieces, one token
    for a run of such characters.
    """

    def __init__(self, pieces: list[tuple[str, float]], remembered: int = 500_000):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.has_bytes = {"<0x00>", "<0xFF>"} <= {piece for piece, _ in pieces}
        self.remembered = remembered

    def __missing__(self, word: str) -> int:
        found = self.count(SPACE + word)
        if len(word) <= 40 and len(self) < self.remembered:
            self[word] = found
        return found

    def count(self, text: str) -> int:
        """Pieces of the best segmentation of ``text``, read as one word."""
        best, pieces, unknown = [0.0], [0], [False]
        matches = self.automaton.iter(text) if len(self.automaton) else iter(())
        match = next(matches, None)
        for end, char in enumerate(text):
            score, count, single = None, 0, False
            while match and match[0] == end:
                length, own = match[1]
                start = end + 1 - length
                if score is None or own + best[start] > score:
                    score, count = own + best[start], pieces[start] + 1
                single = single or length == 1
                match = next(matches, None)
            lost = not single and (score is None or self.unknown + best[end] > score)
            if lost:
                score = self.unknown + best[end]
                count = pieces[end] + (len(char.encode("utf-8", "replace")) if self.has_bytes else not unknown[end])
            best.append(score)
            pieces.append(count)
            unknown.append(lost)
        return pieces[-1]

    def tokens(self, text: str) -> int:
        """Tokens of a whole text, which is parted before every space."""
        first, *rest = text.replace(" ", SPACE).split(SPACE)
        return (self[first] if first else 0) + sum(map(self.__getitem__, rest))


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    return PieceCounter(vocabulary(model_file))


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens in each whole text; 0 for null and empty texts."""

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model_file)
        for batch in batches:
            yield pd.Series([count.tokens(t) for _, texts in text_slices(batch) for t in texts], dtype="int64")

    return tokens(text)


def count_tokens(spark: SparkSession, source: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under the vocabulary's unigram scores."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, source, "documents")
    return docs.select("doc_id", "source", token_count(F.col("text"), model_file).alias("tokens"))
