"""Licence notices in texts, paragraph by paragraph.

A logistic regression over hashed one- and two-word runs names the licence family of a
paragraph, or none. It is trained on variations of short notices, headings, SPDX tags and
passages of the licences themselves, and of plain sentences that use the same words; its
confidence is calibrated on variations it hasn't seen. A family counts only if the
paragraph also resembles one of its notices or quotes its licence, in words that no other
family uses.

The MIT and BSD licences are known line by line. Of the long ones (Apache, GPL, MPL,
Creative Commons) the title, the opening and the notice for source files are known; clauses
between them don't name their licence and aren't reported.
"""

from __future__ import annotations

import random
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import PUNCTUATION, Words, ngrams, small_batches, text_buffers, text_words

#: Short notices by licence family, as projects write them.
_SHORT = {
    "apache": ["Licensed under the Apache License, Version 2.0", "Apache-2.0 license", "Released under the Apache Software License 2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license", "Distributed under the terms of the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "This program is free software under the terms of the GNU GPL version 2 or later",
            "Licensed under the GNU Lesser General Public License"],
    "bsd": ["Use of this source code is governed by a BSD-style license", "Licensed under the 3-clause BSD License", "Released under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License"],
    "cc": ["Licensed under CC BY-NC 4.0", "Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY-SA 3.0"],
}
#: Names of the licences, SPDX identifiers included.
_NAMES = {
    "apache": ["Apache-2.0", "Apache", "Apache Software", "Apache License, Version 2.0", "Apache 2"],
    "mit": ["MIT", "MIT-0", "Expat", "MIT/Expat"],
    "gpl": ["GPL-3.0", "GPL-2.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "GPL", "LGPL", "AGPL", "GPLv2", "GPLv3", "GPLv2+",
            "GPLv3+", "LGPLv3", "AGPLv3", "GNU GPL", "GNU General Public", "GNU Lesser General Public", "GNU Library General Public", "GNU Affero General Public"],
    "bsd": ["BSD-3-Clause", "BSD-2-Clause", "BSD", "3-Clause BSD", "New BSD", "Modified BSD", "Simplified BSD", "BSD-style"],
    "mpl": ["MPL-2.0", "MPL", "Mozilla Public", "Mozilla Public License, Version 2.0"],
    "cc": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "CC0-1.0", "CC0", "Creative Commons", "Creative Commons Attribution",
           "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-NonCommercial", "Creative Commons Zero"],
}
#: Headings, tags and sentences that take a name.
_FORMS = ["{} License", "License: {}", "SPDX-License-Identifier: {}", "Licensed under {}", "Licensed under the {} license", "This project is licensed under the terms of the {} license",
          "Released under {}", "Available under the {} license"]
#: Passages of the licences and of their notices for source files, in lines as they are set.
_PASSAGES = {
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
http://www.apache.org/licenses/LICENSE-2.0
Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "gpl": """GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.
The GNU General Public License is a free, copyleft license for software and other kinds of works.
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
You should have received a copy of the GNU General Public License
along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "mpl": """Mozilla Public License Version 2.0
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc": """Creative Commons Attribution 4.0 International Public License
By exercising the Licensed Rights, You accept and agree to be bound by the terms and conditions of this Creative Commons Public License
https://creativecommons.org/licenses/by/4.0/
https://creativecommons.org/publicdomain/zero/1.0/""",
}


def _named(name: str, form: str) -> str:
    """``form`` with ``name``; a name that ends in a licence's version says licence itself."""
    return form.replace("{} License", "{}").replace("{} license", "{}").format(name) if "License" in name else form.format(name)


#: All notices by family: short ones and those made of a name.
NOTICES = {kind: [*short, *(_named(name, form) for name in _NAMES[kind] for form in _FORMS)] for kind, short in _SHORT.items()}
#: Plain sentences that share words with the notices.
_PLAIN = ["He works under the general terms of the contract", "The public version of this work was released in May", "She is a licensed driver under the law of the state",
          "This program is free and open to the public", "The source of the river is under the mountain", "They drove to the restaurant licensed to sell wine",
          "The new version of the software was distributed to all", "Students of the institute work on this code", "The apache people live in the south", "Use of this road is subject to a fee",
          "The mozilla browser and the gnu are animals", "Common creative work of the class", "All terms of the license plate number", "Call the office for the license of your dog",
          "The students at MIT had permission to use the copy of the book", "This warranty is provided by the seller of the product", "The above conditions and the following list are met in the contract",
          "In no event shall the use of the data be limited to any person", "The creative commons of the city is available to all", "Copies of the notice and other materials in the documentation"]
_FEATURES = 1 << 14
LEAST_PROBABILITY = 0.5
#: Share of a notice's word pairs that a paragraph must hold.
LEAST_LIKENESS = 0.5
#: Share of a paragraph's word pairs that a licence's passages must hold, however they are
#: cut into lines, and the least number of pairs that tell.
LEAST_QUOTED = 0.8
_LEAST_PAIRS = 4


def _features(column: pa.Array):
    """Words of a column and the feature numbers of its words and word pairs."""
    words = text_words(column, fold_case=True, blank=PUNCTUATION)
    pairs = ngrams(words.hashes, 2)
    shift = np.uint64(64 - 14)
    return words, (words.hashes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)


def _pairs(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Word pairs of a paragraph without its ``numbers``, as versions differ."""
    return ngrams(hashes[~numbers], 2)


def _numbers(data: np.ndarray, words: Words) -> np.ndarray:
    """Which words begin with a digit."""
    return (data[words.starts] >= 48) & (data[words.starts] <= 57)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each start to the next."""
    return np.add.reduceat(values, starts, axis=0) if len(starts) else values[:0]


@lru_cache(maxsize=1)
def trained_model(copies: int = 400, rounds: int = 80) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, biases and the calibrating factor for scores, from ``copies`` variations
    of every family's notices."""
    rng, texts, kinds = random.Random(3), [], []
    filler = [w for line in _PLAIN for w in line.split()]
    for kind, lines in enumerate([_PLAIN, *([*NOTICES[x], *_PASSAGES[x].split("\n"), _PASSAGES[x].replace("\n", " ")] for x in NOTICES)]):
        for k in range(copies):
            line = lines[k % len(lines)].split()
            words = [w for w in line if len(line) < 4 or rng.random() > 0.08]
            extra = [rng.choice(filler) for _ in range(rng.choice((0, 0, 0, 3, 8)))]
            texts.append(" ".join(words + extra if rng.random() < 0.5 else extra + words))
            kinds.append(kind)
    words, single, pair = _features(pa.array(texts))
    used = np.union1d(single, pair)
    matrix, truth = np.zeros((len(texts), len(used)), np.float32), np.eye(len(NOTICES) + 1, dtype=np.float32)[kinds]
    for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
        np.add.at(matrix[row], np.searchsorted(used, np.concatenate((single[low:high], pair[low:max(low, high - 1)]))), 1)
    # Long passages count no more than short notices.
    matrix /= np.maximum(1, np.sqrt(matrix.sum(axis=1, keepdims=True) / 20))
    held = np.random.default_rng(3).random(len(texts)) < 0.25
    weights, bias = np.zeros((len(used), truth.shape[1]), np.float32), np.zeros(truth.shape[1], np.float32)
    bias[0] = 1

    def chances(scores):
        grown = np.exp(scores - scores.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    for _ in range(rounds):
        miss = truth[~held] - chances(matrix[~held] @ weights + bias)
        weights += 0.5 * (matrix[~held].T @ miss / np.count_nonzero(~held) - 1e-4 * weights)
    scores = matrix[held] @ weights + bias
    factor = min((0.5, 1.0, 1.5, 2.0, 3.0, 4.0), key=lambda f: -np.log((chances(scores * f) * truth[held]).sum(axis=1) + 1e-9).mean())
    full = np.zeros((_FEATURES, truth.shape[1]), np.float32)
    full[used] = weights
    return full, bias, factor


class Family(NamedTuple):
    """Word pairs of a family's notices one after the other, where each notice starts,
    the pairs of its passages, and all pairs that no other family has."""

    pairs: np.ndarray
    starts: np.ndarray
    passages: np.ndarray
    alone: np.ndarray


@lru_cache(maxsize=1)
def _families() -> list[Family]:
    def pairs_of(lines):
        column = pa.array(lines)
        words = text_words(column, fold_case=True, blank=PUNCTUATION)
        numbers = _numbers(text_buffers(column)[0], words)
        return [np.unique(_pairs(words.hashes[a:b], numbers[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]

    notices = [[x for x in pairs_of(lines) if len(x)] for lines in NOTICES.values()]
    passages = pairs_of([_PASSAGES[kind] for kind in NOTICES])
    every = [np.unique(np.concatenate([*lines, whole])) for lines, whole in zip(notices, passages)]
    return [Family(np.concatenate(lines), np.cumsum([0, *map(len, lines[:-1])]), whole, np.setdiff1d(own, np.concatenate([x for x in every if x is not own])))
            for lines, whole, own in zip(notices, passages, every)]


def _resembles(own: np.ndarray, family: Family) -> bool:
    """Whether a paragraph with the word pairs ``own`` holds enough of a notice, two pairs
    at least if it has so many, or quotes a passage. In either case one of the pairs must
    be the family's alone."""
    if not np.isin(own, family.alone).any():
        return False
    if len(own) >= _LEAST_PAIRS and np.isin(own, family.passages).mean() >= LEAST_QUOTED:
        return True
    found, sizes = np.isin(family.pairs, own), np.diff(np.append(family.starts, len(family.pairs)))
    counts = np.add.reduceat(found.astype(int), family.starts)
    alone = np.logical_or.reduceat(found & np.isin(family.pairs, family.alone), family.starts)
    return bool((alone & (counts >= np.maximum(LEAST_LIKENESS * sizes, np.minimum(2, sizes)))).any())


def find_licenses(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``docs`` (``doc_id``, ``text``) that state a licence.

    Returns ``doc_id, paragraph`` (its line number from 0), ``license`` (the family) and
    ``probability``. Lines are paragraphs. Null and empty texts state none."""
    weights, bias, factor = trained_model()
    names, families = list(NOTICES), _families()

    def scan(batches):
        for batch in small_batches(batches):
            words, single, pair = _features(batch.column(1))
            if not len(single):
                continue
            data, offsets = text_buffers(batch.column(1))
            numbers = _numbers(data, words)
            breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
            line = np.searchsorted(breaks, words.starts, "right") - 1
            starts = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
            score = weights[single]
            inside = np.flatnonzero(line[1:] == line[:-1])
            score[inside] += weights[pair[inside]]
            scores = (_sums(score, starts) + bias) * factor
            grown = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance = grown / grown.sum(axis=1, keepdims=True)
            best, rows, ends = chance.argmax(axis=1), [], np.append(starts[1:], len(single))
            for k in np.flatnonzero((best > 0) & (chance.max(axis=1) >= LEAST_PROBABILITY)):
                own = _pairs(words.hashes[starts[k]:ends[k]], numbers[starts[k]:ends[k]])
                if _resembles(own, families[best[k] - 1]):
                    row = int(np.searchsorted(words.first, starts[k], "right") - 1)
                    number = int(line[starts[k]] - np.searchsorted(breaks, offsets[row]))
                    rows.append((batch.column(0)[row].as_py(), number, names[best[k] - 1], float(chance[k].max())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.float64()))],
                                                 ["doc_id", "paragraph", "license", "probability"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, paragraph long, license string, probability double")
