"""Licence notices in documents, by winnowed fingerprints and banded alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockflow.llm.words import blocks, shingles

#: Words of a fingerprint, and of how many neighbouring ones the smallest is kept.
GRAM, WINNOW = 3, 3
#: How many words may be missing or added before an aligned notice falls out of the band.
BAND = 8

#: Notices to look for, by name: the words in which licences are named or granted, and the
#: full text of the short ones.  Words in braces decide which licence it is and must be there.
NOTICES = {
    "AGPL-3.0": "the GNU {Affero} General Public License, version {3}",
    "Apache-2.0": "Licensed under the {Apache} License, Version {2}.0",
    "BSD": "Redistribution and use in source and {binary} forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met: 1. {Redistributions} of source code must {retain} the "
                    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
                    "binary form must {reproduce} the above copyright notice, this list of conditions and the following "
                    "disclaimer in the documentation and/or other materials provided with the distribution.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
                    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
                    "binary form must reproduce the above copyright notice, this list of conditions and the following "
                    "disclaimer in the documentation and/or other materials provided with the distribution. 3. {Neither} the "
                    "name of the copyright holder nor the names of its contributors may be used to {endorse} or promote "
                    "products derived from this software without specific prior written permission.",
    "CC-BY-4.0": "Licensed under CC {BY} {4}.0",
    "CC-BY-NC-4.0": "Licensed under CC {BY}-{NC} {4}.0",
    "CC-BY-ND-4.0": "Licensed under CC {BY}-{ND} {4}.0",
    "CC-BY-SA-4.0": "Licensed under CC {BY}-{SA} {4}.0",
    "CC-BY-4.0 by name": "licensed under a Creative Commons {Attribution} {4}.0 International License",
    "CC-BY-NC-4.0 by name": "licensed under a Creative Commons {Attribution}-{NonCommercial} {4}.0 International License",
    "CC-BY-ND-4.0 by name": "licensed under a Creative Commons {Attribution}-{NoDerivatives} {4}.0 International License",
    "CC-BY-SA-4.0 by name": "licensed under a Creative Commons {Attribution}-{ShareAlike} {4}.0 International License",
    "GPL-2.0": "the {GNU} {General} Public License, version {2}",
    "GPL-3.0": "the {GNU} {General} Public License, version {3}",
    "GPL-program": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "{GNU} General Public License as published by the Free Software Foundation",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.1": "the GNU {Lesser} General Public License, version {2}.{1}",
    "LGPL-3.0": "the GNU {Lesser} General Public License, version {3}",
    "LGPL-library": "This library is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU {Lesser} General Public License as published by the Free Software Foundation",
    "MIT": "Released under the {MIT} License",
    "MIT-permission": "Permission is hereby granted, free of {charge}, to any person obtaining a copy of this software "
                      "and associated documentation files",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                "without limitation the rights to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell "
                "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                "following conditions: The above copyright notice and this permission notice shall be included in all "
                "copies or substantial portions of the Software.",
    "MPL-2.0": "subject to the terms of the {Mozilla} Public License, v. {2}.0",
}

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True  # after A-Z are lower-cased


def _winnowed(grams: np.ndarray) -> set[int]:
    """Places of the fingerprints: the smallest of every ``WINNOW`` neighbours."""
    size = min(WINNOW, len(grams))
    runs = np.lib.stride_tricks.sliding_window_view(grams, size)
    return set((np.arange(len(runs)) + runs.argmin(axis=1)).tolist())


def aligned(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most template words that occur in order in ``words``, within ``BAND`` of where they are expected.

    Word i of the template is expected at ``shift`` + i.  Returns (matched words,
    first, last matched place).
    """
    width = 2 * BAND + 1
    score = np.zeros(width + 1, dtype=np.int64)
    first = np.full(width + 1, -1)
    last = np.full(width + 1, -1)
    for i, word in enumerate(template):
        # Entry k stands for place shift + i + k - BAND; one word on, the last row's entries move by one.
        old_score, old_first, old_last = score, first, last
        score, first, last = (np.append(x[1:], x[-1]) for x in (score, first, last))
        for k in range(width):
            place = shift + i + k - BAND
            if 0 <= place < len(words) and words[place] == word and old_score[k] + 1 > score[k]:
                score[k] = old_score[k] + 1
                first[k] = old_first[k] if old_first[k] >= 0 else place
                last[k] = place
            if k and score[k - 1] > score[k]:
                score[k], first[k], last[k] = score[k - 1], first[k - 1], last[k - 1]
        score[width], first[width], last[width] = score[width - 1], first[width - 1], last[width - 1]
    best = int(score.argmax())
    return int(score[best]), int(first[best]), int(last[best])


def _longest(notices: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of overlapping ``notices`` (matched words, template, first, last) the one that matches most words."""
    chosen: list[tuple[int, int, int, int]] = []
    for notice in sorted(notices, key=lambda n: (-n[0], n[3] - n[2], n[2], n[1])):
        if all(notice[3] < c[2] or notice[2] > c[3] for c in chosen):
            chosen.append(notice)
    return chosen


def _scanned(templates: dict[str, str], min_coverage: float):
    names = list(templates)

    def hashed(lines: list[str]) -> list[np.ndarray]:
        block = next(blocks(pa.array(lines or [""]), _LETTERS))
        return [block.hashes[a:b] for _, a, b in block.rows()][:len(lines)]
    texts = hashed(list(templates.values()))
    deciding = hashed([" ".join(re.findall(r"\{(.*?)\}", text)) for text in templates.values()])
    index: dict[int, list[tuple[int, int]]] = {}
    for t, words in enumerate(texts):
        grams = shingles(words, GRAM)
        for place in _winnowed(grams) if len(grams) else ():
            index.setdefault(int(grams[place]), []).append((t, place))
    known = np.array(sorted(index), dtype=np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for block in blocks(batch.column("text"), _LETTERS):
                if not len(block.hashes) or not len(known):
                    continue
                grams = shingles(block.hashes, GRAM)
                hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)
                owners = np.searchsorted(block.first, hits, side="right") - 1
                starts: dict[tuple[int, int], list[int]] = {}
                for place, row in zip(hits.tolist(), owners.tolist()):
                    for t, offset in index[int(grams[place])]:
                        starts.setdefault((row, t), []).append(place - int(block.first[row]) - offset)
                found: dict[int, list[tuple[int, int, int, int]]] = {}
                for (row, t), shifts in starts.items():
                    words = block.hashes[block.first[row]:block.first[row + 1]]
                    free = 0  # the first word after the last occurrence
                    for shift in sorted(set(shifts)):
                        if shift < free - BAND:
                            continue
                        matched, first, last = aligned(texts[t], words[free:], shift - free)
                        if (matched and matched >= min_coverage * len(texts[t])
                                and np.isin(deciding[t], words[free + first:free + last + 1]).all()):
                            found.setdefault(row, []).append((matched, t, free + first, free + last))
                            free += last + 1
                for row, notices in found.items():
                    for matched, t, first, last in _longest(notices):
                        rows.append((ids[block.row + row], names[t], matched / len(texts[t]), first, last))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [batch.schema.field("doc_id").type, pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "notice", "coverage", "first_word", "last_word"])
    return scan


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """Where documents hold (nearly) the text of a template.

    Words are runs of letters and digits, with A-Z lower-cased.  Words that a template
    has in braces must occur in the place found.  Where templates overlap in a
    document, the one with most words found is reported.  Returns a row for
    each occurrence: doc_id, notice (the template's name), coverage (share of its
    words found in order, ``min_coverage`` or more), first_word and last_word
    (places in the document, from 0).

    A template has to share a winnowed run of three words with the text; one of
    fewer words is found as a whole only if the text is no longer.  Null and empty
    texts hold nothing; rows that repeat are each reported; without templates, or
    on an empty table, there are no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned(NOTICES if templates is None else templates, min_coverage),
        f"doc_id {kind}, notice string, coverage double, first_word bigint, last_word bigint")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
