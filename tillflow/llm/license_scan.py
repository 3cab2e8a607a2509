"""Finds license phrases and notices in documents by an exact set-similarity join.

A template matches every text block that contains at least the threshold's share
of the template's distinct words and is at most ``STRETCH`` times as long, so words
may be put in or left out.  A block starts and ends with a template word; of the
blocks with one start, the one with most template words counts, and of those the shortest.

Template words are ordered by how rarely the whole corpus uses them.  A block that
meets the threshold must contain one of the first words in that order (prefix
filter), within its greatest length (length filter), and enough places of template
words must follow its start (positional filter); only such starts are compared.
Short phrases are templates with threshold 1 whose words must stand in order without a gap.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.tables import table, text_slices

#: Phrases that name a license, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common license notices, and the label each gives.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd-notice",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version": "gpl-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit-notice",
}
THRESHOLD = 0.8
#: A block may be this many times as long as its template.
STRETCH = 1.5
#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
FOUND = "n_words bigint, found array<struct<label: string, phrase: boolean, start: bigint, words: bigint, containment: double>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORDS).split()


@dataclass
class Template:
    """``ranks`` gives each word's place among the template's distinct words, rarest first."""

    label: str
    phrase: bool
    words: list[int]
    ranks: dict[int, int]
    needed: int

    @property
    def prefix(self) -> list[int]:
        return [word for word, rank in self.ranks.items() if rank <= len(self.ranks) - self.needed]


class Templates:
    """All templates over one numbering of their words, ordered by the given corpus counts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], counts: dict[bytes, int], threshold: float = THRESHOLD):
        texts = [(words_of(t), label, True) for t, label in phrases.items()]
        texts += [(words_of(t), label, False) for t, label in notices.items()]
        order = sorted({w for words, _, _ in texts for w in words}, key=lambda w: (counts.get(w, 0), w))
        self.number = {w: i for i, w in enumerate(order)}
        self.all = []
        for words, label, phrase in texts:
            own = [self.number[w] for w in words]
            ranks = {w: rank for rank, w in enumerate(sorted(set(own)))}
            if not ranks:
                raise ValueError(f"a template needs a word: {label}")
            needed = len(ranks) if phrase else math.ceil(threshold * len(ranks) - 1e-9)
            self.all.append(Template(label, phrase, own, ranks, needed))

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """Matches in one document: label, whether by phrase, first word, number of words, containment."""
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(numbers >= 0)
        if not len(places):
            return []
        used = set(numbers[places].tolist())
        found = []
        for template in self.all:
            if any(w in used for w in template.prefix):
                search = self._phrases if template.phrase else self._blocks
                found += search(template, numbers, places)
        return found

    def _phrases(self, template: Template, numbers: np.ndarray, places: np.ndarray) -> list[tuple[str, bool, int, int, float]]:
        width = len(template.words)
        starts = places[(numbers[places] == template.words[0]) & (places <= len(numbers) - width)]
        for i, word in enumerate(template.words[1:], 1):
            starts = starts[numbers[starts + i] == word]
        return [(template.label, True, int(s), width, 1.0) for s in starts]

    def _blocks(self, template: Template, numbers: np.ndarray, places: np.ndarray) -> list[tuple[str, bool, int, int, float]]:
        longest = int(STRETCH * len(template.words))
        own = places[np.isin(numbers[places], list(template.ranks))]
        anchors = own[np.isin(numbers[own], template.prefix)]
        following = np.append(anchors, len(numbers) + longest)[np.searchsorted(anchors, own)]
        in_reach = np.searchsorted(own, own + longest) - np.arange(len(own))
        starts = own[(following < own + longest) & (in_reach >= template.needed)]
        if not len(starts):
            return []
        held, last = np.zeros(len(starts), np.int64), starts.copy()
        for word in template.ranks:
            at = own[numbers[own] == word]
            # The word's next place from each start on.
            after = np.append(at, len(numbers) + longest)[np.searchsorted(at, starts)]
            inside = after < starts + longest
            held += inside
            last = np.where(inside, np.maximum(last, after), last)
        enough = held >= template.needed
        rows = zip(starts[enough], last[enough] - starts[enough] + 1, held[enough] / len(template.ranks))
        return [(template.label, False, int(s), int(n), float(share)) for s, n, share in rows]


def corpus_counts(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> dict[bytes, int]:
    """How often all documents use each template word; one row per template word reaches the driver."""
    wanted = frozenset(w for t in (*phrases, *notices) for w in words_of(t))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                for text in texts:
                    seen.update(filter(wanted.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())}).astype({"n": "int64"})

    rows = docs.select("text").mapInPandas(counts, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in rows.collect()}


def matches(text: Column, templates: Templates) -> Column:
    """Each text's number of words and its matches; none for null and empty texts."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fields = ("label", "phrase", "start", "words", "containment")
        for batch in batches:
            split = (words_of(t) for _, texts in text_slices(batch) for t in texts)
            rows = [(len(words), [dict(zip(fields, f)) for f in templates.find(words)]) for words in split]
            yield pd.DataFrame(rows, columns=["n_words", "found"])

    return scan(text)


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices of every document, with one row for each document.

    ``score`` is the greatest containment of any match, 0 without one.
    """
    docs = table(spark, source, "documents")
    templates = Templates(PHRASES, NOTICES, corpus_counts(docs, PHRASES, NOTICES))
    scanned = docs.select("doc_id", matches(F.col("text"), templates).alias("m"))
    base = F.filter("m.found", lambda f: f["phrase"])
    starts = F.transform(base, lambda f: f["start"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return scanned.select(
        "doc_id",
        "m.n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("m.found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("m.found", lambda f: f["containment"])), F.lit(0.0)).alias("score"),
    )
