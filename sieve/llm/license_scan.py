"""Finding licence notices in documents by the Dice coefficient over word bigrams.

Texts and templates are reduced to lower-case words without punctuation.  A passage
matches a template when twice their shared bigrams, divided by the bigrams of both,
reaches the threshold.  That bounds a matching passage's size: with threshold t and m
template bigrams it has t / (2 - t) * m to (2 - t) / t * m of them, so a document is
compared only with templates it shares enough bigrams with, and only in windows of
fitting size.  Passages may start and end anywhere, also across line breaks.

Templates are whole licence texts and the short notices that declare a licence.
Licences of one family differ in a few words, which hardly change the coefficient: a
passage counts only if its version and its variant (such as NonCommercial, Lesser or
"or later") are the template's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.words import mix, slices, split_words

# Notices by which common public licences are declared, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("MPL-1.0", "The contents of this file are subject to the Mozilla Public License Version 1.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
]

GNU_LICENSES = [
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")),
]
for short, name, versions in GNU_LICENSES:
    for version in versions:
        spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        terms = f"it under the terms of the GNU {name} as published by the Free Software Foundation"
        NOTICES += [
            (f"{spdx}-only", f"This work is licensed under the GNU {name}, version {version}."),
            (f"{spdx}-only", f"Licensed under the GNU {name}, version {version}."),
            (f"{spdx}-or-later", f"This work is licensed under the GNU {name}, version {version} or later."),
            (f"{spdx}-or-later", f"Licensed under the GNU {name}, version {version} or later."),
            (f"{spdx}-or-later", f"Licensed under the GNU {name}, version {version}, or (at your option) any later version."),
            (f"{spdx}-only", f"This program is free software: you can redistribute it and/or modify {terms}, version {version} of the License."),
            (f"{spdx}-or-later", f"This program is free software: you can redistribute it and/or modify {terms}, either version {version} of the License, or (at your option) any later version."),
        ]
        if short == "GFDL":
            grant = f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {name}, Version {version}"
            NOTICES += [(f"{spdx}-only", f"{grant}."), (f"{spdx}-or-later", f"{grant} or any later version published by the Free Software Foundation")]

CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
for short, name in CC_VARIANTS.items():
    for version, region in CC_VERSIONS.items():
        NOTICES += [
            (f"CC-{short}-{version}", f"Licensed under CC {short} {version}."),
            (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {region} License."),
        ]

# Words that tell the licences of a family apart, in normalised text.
VARIANT_WORDS = [
    re.compile(rf"\b(?:{words})\b")
    for words in (
        "nc|non ?commercial",
        "sa|share ?alike",
        "nd|no ?deriv(?:ative)?s",
        "lesser",
        "library general",
        "affero",
        "endorse",
        "advertising",
    )
]
VERSION = re.compile(r"\b(?:version|v|licen[sc]e|by|nc|sa|nd|attribution|commercial|noncommercial|alike|sharealike|no ?deriv(?:ative)?s) v?(\d+)\b(?: (\d)\b)?")
OR_LATER = re.compile(r"\b(?:or|and) (?:\(?at your option )?(?:any )?(?:later|newer)\b")
# A whole licence text may mention its relatives, but less than once in so many words.
WORDS_PER_MENTION = 1500
# Whole texts name their version in the title, within so many words.
TITLE_WORDS = 20


def whole_texts() -> list[tuple[str, str]]:
    """The licence texts that come with this library, by SPDX identifier."""
    found = [f for f in files("sieve.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found)


def variant(words: list[str], whole: bool) -> tuple:
    """(variant words present, version, whether later versions are allowed) of a normalised passage."""
    text = " ".join(words)
    least = max(1, len(words) / WORDS_PER_MENTION)
    kinds = tuple(len(pattern.findall(text)) >= least for pattern in VARIANT_WORDS)
    version = VERSION.search(" ".join(words[:TITLE_WORDS]) if whole else text)
    number = (version[1], version[2] or "0") if version else None
    return kinds, number, not whole and bool(OR_LATER.search(text))


def normalised(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}]+", " ")


def bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each pair of neighbouring words, and where each text's pairs begin and end."""
    words = split_words(texts, lower=False)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.empty(0, np.uint64)
    pairs = mix(mix(hashes[:-1]) + hashes[1:])
    starts, stops = words.offsets[:-1], np.maximum(words.offsets[1:] - 1, words.offsets[:-1])
    return pairs, np.stack((starts, stops), axis=1)


class Templates:
    """Notices and whole texts as counted bigrams, with an index from bigram to template."""

    def __init__(self, notices: list[tuple[str, str]], texts: list[tuple[str, str]], threshold: float):
        self.names = [name for name, _ in notices + texts]
        self.whole = np.arange(len(self.names)) >= len(notices)
        self.threshold = threshold
        plain = normalised(pa.array([text for _, text in notices + texts], pa.string()))
        self.variants = [variant(text.split(), whole) for text, whole in zip(plain.to_pylist(), self.whole)]
        pairs, spans = bigrams(plain)
        self.sizes = spans[:, 1] - spans[:, 0]
        self.known = np.unique(np.concatenate([pairs[a:b] for a, b in spans]))
        places = [np.searchsorted(self.known, pairs[a:b]) for a, b in spans]
        self.holds = np.stack([np.bincount(x, minlength=len(self.known)) for x in places], axis=1).astype(np.int16)
        self.least_shared = np.ceil(threshold / (2 - threshold) * self.sizes - 1e-9)
        self.longest = np.floor((2 - threshold) / threshold * self.sizes + 1e-9)

    def agrees(self, template: int, words: list[str], first: int, last: int) -> bool:
        """Whether the passage from pair ``first`` to pair ``last`` declares the template's own variant and version."""
        whole = bool(self.whole[template])
        kinds, version, later = self.variants[template]
        # A notice may go on behind the part that it shares with the template: "version 2" with ".1" or "or later".
        passage = words[first : last + 2] if whole else words[max(first - 1, 0) : last + 2]
        rest = [] if whole else words[last + 2 : last + 10]
        if rest and passage[-1].isdigit() and rest[0].isdigit():
            passage = [*passage, rest[0]]
            rest = rest[1:]
        found_kinds, found_version, found_later = variant(passage, whole)
        found_later |= not whole and bool(OR_LATER.match(" ".join(rest)))
        if whole and found_version is None:
            found_version = version
        return found_kinds == kinds and found_later == later and (version is None or found_version == version)

    def passages(self, places: np.ndarray, found: np.ndarray, text: Callable[[], list[str]]) -> Iterator[tuple[int, int, int, float]]:
        """(template, first pair, last pair, Dice) of the best passages of a text, none overlapping.

        ``places`` are the positions of the text's pairs that occur in templates, ``found``
        which; ``text`` gives its words.  A whole licence text outranks the notices in it.
        """
        candidates = []
        distinct, counts = np.unique(found, return_counts=True)
        shared = np.minimum(self.holds[distinct], counts[:, None]).sum(axis=0)
        for template in np.flatnonzero(shared >= self.least_shared):
            mine = self.holds[found, template] > 0
            at, what = places[mine], found[mine]
            # A pair that the template holds n times counts n times in a window: as long as its
            # n-th last occurrence lies before the window.
            order = np.argsort(what, kind="stable")
            back = np.arange(len(at)) - self.holds[what[order], template]
            same = (back >= 0) & (what[order][back] == what[order])
            earlier = np.full(len(at), -1)
            earlier[order[same]] = order[back[same]]
            stops = np.searchsorted(at, at + self.longest[template], side="left")
            for i in np.flatnonzero(stops - np.arange(len(at)) >= self.least_shared[template]):
                common = np.cumsum(earlier[i : stops[i]] < i)
                dice = 2 * common / (at[i : stops[i]] - at[i] + 1 + self.sizes[template])
                best = int(dice.argmax())
                if dice[best] >= self.threshold:
                    key = (not self.whole[template], -float(dice[best]), -int(self.sizes[template]))
                    candidates.append((*key, int(at[i]), int(at[i + best]), int(template)))
        taken: list[tuple[int, int]] = []
        refused: list[tuple[int, int, int]] = []
        for _, dice, _, start, stop, template in sorted(candidates):
            if any(start <= b and stop >= a for a, b in taken):
                continue
            # Other cuts of a long passage have the same variant: don't read it again for each.
            if self.whole[template] and any(t == template and start <= b and stop >= a for t, a, b in refused):
                continue
            if self.agrees(template, text(), start, stop):
                taken.append((start, stop))
                yield template, start, stop, -dice
            else:
                refused.append((template, start, stop))


def license_notices(
    documents: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    texts: list[tuple[str, str]] | None = None,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(id, license, dice, first_word, n_words, passage) for every licence text or notice found.

    ``texts`` are whole licence texts, by default those that come with this library.
    Words count from 0 in the normalised text, of which ``passage`` is a part.  Null,
    empty and one-word texts have no notices.  Of equally good templates the longer
    wins, then the one whose passage starts first.
    """
    templates = Templates(notices, whole_texts() if texts is None else texts, threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            plain = normalised(batch.column("text"))
            pairs, spans = bigrams(plain)
            at = np.minimum(np.searchsorted(templates.known, pairs), len(templates.known) - 1)
            hits = np.flatnonzero(templates.known[at] == pairs)
            cuts = np.searchsorted(hits, spans)
            rows = []
            for text in np.flatnonzero(cuts[:, 1] - cuts[:, 0] >= templates.least_shared.min()):
                places = hits[cuts[text, 0] : cuts[text, 1]]
                words = cache(lambda text=int(text): plain[text].as_py().split())
                for template, first, last, dice in templates.passages(places - spans[text, 0], at[places], words):
                    passage = words()[first : last + 2]
                    rows.append((text, templates.names[template], dice, first, len(passage), " ".join(passage)))
            owner, *columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, COLUMN_TYPES))],
                ["id", "license", "dice", "first_word", "n_words", "passage"],
            )

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    schema = "id bigint, license string, dice double, first_word bigint, n_words bigint, passage string"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


COLUMN_TYPES = (pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the licence it declares."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
