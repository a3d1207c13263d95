"""License scan: how much of a known license text a document contains, by patience alignment."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import read
from dailypanel.llm.patience import aligned

#: License notices and grants to look for.
LICENSES = {
    "MIT notice": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def coverage(words: list[str], template: list[str]) -> tuple[float, int, int]:
    """Largest share of the template's words aligned within one stretch of text, and that stretch.

    The text is read in windows of twice the template's length, each half a
    template further, so that every copy lies whole in a window; a stretch is
    at most half as long again as the template, so that words far apart don't add up.
    """
    size, most = len(template), len(template) * 3 // 2
    needed, best = set(template), (0.0, 0, 0)
    for start in range(0, max(1, len(words) - size), max(1, size // 2)):
        window = words[start:start + 2 * size]
        if len(needed.intersection(window)) / len(needed) <= best[0] / 2:
            continue
        pairs, first = aligned(window, template), 0
        for last, (at, _) in enumerate(pairs):
            while at - pairs[first][0] >= most:
                first += 1
            if (share := (last - first + 1) / size) > best[0]:
                best = share, start + pairs[first][0], start + at + 1
    return best


def licenses_in(words: list[str], known: Mapping[str, list[str]], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of the licenses found; of two at one place, the one that fits more tightly."""
    present, found = set(words), []
    for name, template in known.items():
        needed = set(template)
        if len(needed & present) >= least * len(needed) / 2:
            share, start, end = coverage(words, template)
            if share >= least:
                tight = share * len(template) / max(len(template), end - start)
                found.append((tight, len(template), name, share, start, end))
    kept: list[tuple[str, float, int, int]] = []
    for _, _, name, share, start, end in sorted(found, reverse=True):
        if all(end <= other[2] or start >= other[3] for other in kept):
            kept.append((name, share, start, end))
    return kept


def _scan(templates: Mapping[str, str], least: float):
    known = {name: words_of(text) for name, text in templates.items()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for found in licenses_in(words_of(text or ""), known, least)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["doc_id", "license", "coverage", "start", "end"])
    return run


def find_licenses(documents: DataFrame, templates: Mapping[str, str] = LICENSES, least: float = 0.85) -> DataFrame:
    """License texts of which a document contains at least the share ``least``.

    Returns (doc_id, license, coverage, start, end), the positions in words, for the
    best place of each license in each row of ``documents``. Case and punctuation do not
    count. A null or empty text has no license, and an empty table gives no rows; repeated rows are reported as often as they occur.
    """
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_scan(templates, least), "doc_id long, license string, coverage double, start long, end long"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses found in all documents, with coverage and place."""
    return find_licenses(read(spark, tables_dir, "documents"))
