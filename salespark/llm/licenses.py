"""Find license notices in texts.

Every template is fingerprinted by winnowing: of the hashes of its letter sequences, the smallest in
each window is kept. These fingerprints form an inverted index. A text that holds one of them becomes
a candidate for the template; from every hit on, the words of the text are aligned with the template's
inside a band, which gives the matched share and the span in the text. Hits of one place are aligned once.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salespark.llm.corpus import by_steps, table, text_rows

#: Letters in a fingerprinted sequence, sequences in a winnowing window, and words that an alignment
#: may drift from the diagonal at least; for long templates it is a fifth of their words.
GRAM, WINDOW, BAND = 16, 6, 6

#: Short notices by which texts declare their license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}
_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
    "License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any "
    "later version. {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License "
    "for more details.")
#: What the licenses ask to be put at the head of each file.
HEADERS = {
    "Apache-2.0-header":
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License.",
    "MPL-2.0-header":
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "GPL-2.0-header": _GNU_HEADER.format("This program", "", "2"),
    "GPL-3.0-header": _GNU_HEADER.format("This program", "", "3"),
    "LGPL-2.1-header": _GNU_HEADER.format("This library", "Lesser ", "2.1"),
    "LGPL-3.0-header": _GNU_HEADER.format("This library", "Lesser ", "3"),
}
#: Whole licenses. Related ones match the same text; the coverage tells which it is.
TEXTS = {f"{file.name.removesuffix('.txt')}-text": file.read_text(encoding="utf-8")
         for file in sorted(files("salespark.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)}
TEMPLATES = NOTICES | HEADERS | TEXTS

_LETTERS = bytes(range(256)).lower()
_OTHERS = bytes(b for b in range(128) if not chr(b).isalnum())
_WORD = re.compile(r"[^\W_]+")


def gram_hashes(text: str) -> np.ndarray:
    """A hash of each sequence of :data:`GRAM` letters or digits; case and all else are ignored."""
    data = np.frombuffer(text.encode().translate(_LETTERS, _OTHERS), np.uint8)
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Two halves of eight bytes each, read as integers at every offset.
    eight = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    eight = np.ascontiguousarray(eight).view(np.uint64)[:, 0]
    return (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F))


def word_at(text: str, letters: np.ndarray, starts: list[int]) -> np.ndarray:
    """For places in the letters of :func:`gram_hashes`, the number of the word that holds each."""
    data = np.frombuffer(text.encode(), np.uint8)
    kept = np.flatnonzero(~np.isin(data, np.frombuffer(_OTHERS, np.uint8)))
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return np.maximum(np.searchsorted(starts, character[kept[letters]], "right") - 1, 0)


class Template:
    """The words of a template and, for either direction, the places of each as bits of an integer."""

    def __init__(self, words: list[str]):
        self.size, self.counts = len(words), Counter(words)
        self.drift = max(BAND, len(words) // 5)
        self.letters = np.cumsum([0, *sorted(len(w.encode()) for w in words)])
        self.places: tuple[dict[str, int], dict[str, int]] = ({}, {})
        for places, ordered in zip(self.places, (words, words[::-1])):
            for i, word in enumerate(ordered):
                places[word] = places.get(word, 0) | 1 << i

    def common(self, words: list[str], backwards: bool = False) -> tuple[int, int]:
        """Length of the longest common subsequence with ``words``, and how many of them it takes."""
        places, full = self.places[backwards], (1 << self.size) - 1
        free, best, taken = full, 0, 0
        for n, word in enumerate(words, 1):
            held = free & places.get(word, 0)
            if held:
                free = ((free + held) | (free - held)) & full
                if self.size - free.bit_count() > best:
                    best, taken = best + 1, n
        return best, taken

    def aligned(self, words: list[str], low: int, high: int, limit: int, least: float) -> list[tuple[int, int, int]]:
        """(matched words, first, after the last) of the separate matches that start in ``words[low:high]``
        and end before ``limit``."""
        need, found = least * self.size, []
        while True:
            window = words[low:high]
            if len(window) < need or sum((Counter(window) & self.counts).values()) < need:
                return found
            length, taken = self.common(window)
            if length < need:
                return found
            end = low + taken
            start = end - self.common(window[:taken][::-1], True)[1]
            whole = min(limit, start + self.size + self.drift)
            if whole > high:
                high = whole
                continue
            found += [*self.aligned(words, low, start, start, least), (length, start, end)]
            low = end


class TemplateIndex:
    """Winnowed fingerprints of the templates, with the word at which each starts, and the templates."""

    def __init__(self, templates: dict[str, str]):
        self.names, self.templates, found = list(templates), [], []
        for i, text in enumerate(templates.values()):
            words = list(_WORD.finditer(text))
            self.templates.append(Template([w.group().lower() for w in words]))
            hashes = gram_hashes(text)
            if not len(hashes):
                continue
            chosen = {int(hashes[at:at + WINDOW].min()) for at in range(max(1, len(hashes) - WINDOW + 1))}
            places = np.flatnonzero(np.isin(hashes, np.array(list(chosen), np.uint64)))
            numbers = word_at(text, places, [w.start() for w in words])
            found += zip(hashes[places].tolist(), itertools.repeat(i), numbers.tolist())
        found = sorted(set(found))
        self.prints = np.array([p for p, _, _ in found], np.uint64)
        self.owners, self.numbers = (np.array([f[k] for f in found], np.int64) for k in (1, 2))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.prints >> np.uint64(44)).astype(np.int64)] = True

    def matches(self, text: str, least: float) -> list[tuple[str, float, int, int]]:
        """(template, matched share, start, end) for each place where at least ``least`` matches."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        first, last = (np.searchsorted(self.prints, hashes[at], side) for side in ("left", "right"))
        # One entry for each fingerprint of the text and each place of it in a template.
        times = last - first
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        at, owners, letters = np.repeat(at, times), self.owners[entry], len(hashes) + GRAM - 1
        # A text with too few letters for the words that must match cannot hold the template.
        possible = [i for i in np.unique(owners).tolist()
                    if letters >= self.templates[i].letters[int(np.ceil(least * self.templates[i].size))]]
        if not possible:
            return []
        spans = [(m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text)]
        words, found = [w for w, _, _ in spans], []
        starts = word_at(text, at, [s for _, s, _ in spans]) - self.numbers[entry]
        for i in possible:
            template, after, tried = self.templates[i], 0, None
            for start in np.unique(starts[owners == i]).tolist():
                if tried is not None and start <= tried + template.drift:
                    continue
                tried = start
                low, high = max(after, start - template.drift), start + template.size + 2 * template.drift
                for length, begin, end in template.aligned(words, low, max(low, high), len(words), least):
                    found.append((self.names[i], length / template.size, spans[begin][1], spans[end - 1][2]))
                    after = end
        return found


@lru_cache(maxsize=2)
def _index(templates: tuple) -> TemplateIndex:
    return TemplateIndex(dict(templates))


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every place of a text that matches at least ``least`` of a template's words.

    Returns doc_id, license, coverage and the span in characters. Texts without a match, null and empty
    ones give no row; each place of a repeated notice gives its own. ``templates`` are sent to the tasks,
    so they must fit one.
    """
    texts, given = text_rows(docs, id_column, text_column), tuple(templates.items())

    def scan(batches):
        for batch in by_steps(batches):
            rows = [(i, *m) for i, text in enumerate(batch.column("text").to_pylist())
                    for m in _index(given).matches(text, least)]
            at, names, shares, starts, ends = zip(*rows) if rows else [()] * 5
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(names, pa.string()),
                 pa.array(shares, pa.float64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["doc_id", "license", "coverage", "start", "end"])
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start int, end int")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(table(spark, folder, "documents"))
