"""License notices and license texts in documents, found with MinHash over overlapping windows and verified exactly.

A template is a set of five-word shingles. For every template length the text is cut into overlapping windows, wide
enough that some window holds any passage of that length. One hash function is one band: it retrieves a template when
its smallest hash over the window and over the template agree. There are so many bands that a window that holds
``CONTAINMENT`` of a template misses it with a probability of at most ``MISS_RATE``.

Words are compared without their punctuation. Licenses quote and vary each other, so a passage counts for the license
that has the most of it.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shoplytics.llm.shingles import SHINGLE_WORDS, mix, shingle_hashes, slices, word_hashes

CONTAINMENT = 0.75
MISS_RATE = 1e-4
# The templates travel with every task.
MOST_TEMPLATES = 10_000

PUNCTUATION = string.punctuation.encode()
OTHER_PUNCTUATION = re.compile("[\u00a9\u00ab\u00bb\u2010-\u201f\u2022\u2026]")

# Short notices by SPDX identifier; full texts, their openings and the usual file headers are in ``license_texts``.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def window_plan(length: int) -> tuple[int, int, int]:
    """Step and width of the windows, in shingles, for templates of ``length`` shingles, and the number of bands."""
    step = max(1, length // 4)
    width = length + step - 1
    shared = math.ceil(CONTAINMENT * length)
    jaccard = shared / (width + length - shared)
    return step, width, 1 if jaccard == 1 else math.ceil(math.log(MISS_RATE) / math.log(1 - jaccard))


def known_licenses() -> dict[str, list[str]]:
    """All templates by SPDX identifier: the short notices and the files in ``license_texts``."""
    texts = {name: [notice] for name, notice in NOTICES.items()}
    folders = resources.files("shoplytics.llm") / "license_texts"
    for folder in sorted(folders.iterdir(), key=lambda f: f.name):
        parts = sorted(folder.iterdir(), key=lambda f: f.name)
        texts.setdefault(folder.name, []).extend(part.read_text("utf-8") for part in parts)
    return texts


def bare_words(text: str | None) -> str:
    """``text`` without punctuation; a word of nothing else, such as a comment mark, disappears."""
    text = text or ""
    if not text.isascii():
        text = OTHER_PUNCTUATION.sub("", text)
    return text.encode("utf-8", "replace").translate(None, PUNCTUATION).decode("utf-8")


def scan_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None) -> DataFrame:
    """Which of ``notices`` (name to text or texts; ``known_licenses`` by default) occur in ``docs`` (``doc_id``, ``text``).

    One row per row of ``docs`` and name found: ``doc_id``, ``license``, ``containment`` (the largest share of a text's
    shingles in one window) and ``first_word`` (where the first such window starts, counted in words that are not mere
    punctuation). Letter case, spacing and punctuation do not matter. If a passage matches several names, the one with
    the most shingles in it is returned, and of equal ones the first in ``notices``. Null, empty and very short texts
    hold nothing; notices of under five words are refused.
    """
    listed = known_licenses() if notices is None else notices
    templates = [(name, bare_words(t)) for name, own in listed.items() for t in ([own] if isinstance(own, str) else own)]
    if len(templates) > MOST_TEMPLATES:
        raise ValueError(f"at most {MOST_TEMPLATES} notices can be scanned for at once")
    short = [name for name, text in templates if len(text.split()) < SHINGLE_WORDS]
    if short:
        raise ValueError(f"notices of under {SHINGLE_WORDS} words: {short}")
    columns = "doc_id long, license string, containment double, first_word long"
    return docs.select("doc_id", "text").mapInPandas(_scanner(list(listed), templates), columns)


def _scanner(
    names: list[str], templates: list[tuple[str, str]]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for name, text in templates:
        shingles = np.unique(shingle_hashes(word_hashes([text])[0]))
        by_length.setdefault(len(shingles), []).append((names.index(name), shingles))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, rows = batch["text"].tolist(), batch["doc_id"].tolist(), []
            for begin, end in slices(texts):
                words, at = word_hashes([bare_words(text) for text in texts[begin:end]])
                found = _matches(shingle_hashes(words), at, by_length) if len(words) >= SHINGLE_WORDS else {}
                rows += [(ids[begin + doc], names[name], *best) for (doc, name), best in sorted(found.items())]
            table = pd.DataFrame(rows, columns=["doc_id", "license", "containment", "first_word"])
            yield table.astype({"doc_id": "Int64"})

    return scan


def _matches(shingles: np.ndarray, at: np.ndarray, by_length: dict) -> dict[tuple[int, int], tuple[float, int]]:
    """Containment and first word by text and name; ``shingles`` run through all texts, which begin ``at``."""
    passages: list[tuple[int, int, float, int, np.ndarray]] = []
    hashed: list[np.ndarray] = []
    for length, templates in by_length.items():
        step, width, bands = window_plan(length)
        while len(hashed) < bands:
            hashed.append(_band(shingles, len(hashed)))
        windows: list[set[int]] = [set() for _ in templates]
        for band in range(bands):
            lowest = _window_minima(hashed[band], step, width)
            for (_, template), hit in zip(templates, windows, strict=True):
                hit.update(np.flatnonzero(lowest == _band(template, band).min()).tolist())
        for (name, template), hit in zip(templates, windows, strict=True):
            for window in sorted(hit):
                passages += _verify(shingles, at, window * step, width, name, template)
    return _best_by_name(passages, len(shingles))


def _best_by_name(passages: list, size: int) -> dict[tuple[int, int], tuple[float, int]]:
    """The best passage of each text and name, without those that mostly belong to a longer match of another name."""
    found: dict[tuple[int, int], tuple[float, int]] = {}
    owner = np.full(size, -1) if passages else None
    for doc, name, share, first, places in sorted(passages, key=lambda p: (-len(p[4]), p[1], p[3])):
        others = (owner[places] >= 0) & (owner[places] != name)
        if 2 * others.sum() <= len(places):
            owner[places[~others]] = name
            found[doc, name] = max(found.get((doc, name), (0.0, 0)), (share, first), key=lambda b: (b[0], -b[1]))
    return found


def _band(shingles: np.ndarray, band: int) -> np.ndarray:
    return mix(shingles ^ np.uint64(band + 1))


def _window_minima(values: np.ndarray, step: int, width: int) -> np.ndarray:
    """The minimum of each window that starts at a multiple of ``step``, from the minima of blocks of that size."""
    blocks = np.minimum.reduceat(values, np.arange(0, len(values), step))
    lowest = blocks.copy()
    for k in range(1, -(-width // step)):
        np.minimum(lowest[:-k], blocks[k:], out=lowest[:-k])
    return lowest


def _verify(shingles, at, start, width, name, template) -> Iterator[tuple[int, int, float, int, np.ndarray]]:
    """Text, name, containment, first word and places of the template's shingles, for each text that a window touches."""
    end = min(start + width + width // 4, len(shingles))
    first = int(np.searchsorted(at, start, side="right")) - 1
    for doc in range(first, int(np.searchsorted(at, end, side="left"))):
        low, high = max(start, int(at[doc])), min(end, int(at[doc + 1]) - SHINGLE_WORDS + 1)
        if low < high:
            places = low + np.flatnonzero(np.isin(shingles[low:high], template))
            share = len(np.unique(shingles[places])) / len(template)
            if share >= CONTAINMENT:
                yield doc, name, share, low - int(at[doc]), places


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice and license text in the documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
