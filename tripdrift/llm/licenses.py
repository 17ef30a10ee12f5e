"""Licence notices in texts, found by conditional compression.

Around each mention of a licence the words of every notice are looked for,
across line breaks.  Notices of different licences can be alike but for a name
or a version, so the telling words must all be there.  The place found is then
compressed with the notice as a raw zstandard dictionary; of notices that claim
the same telling words, the one that saves most bytes is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.tables import read_table

BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met")
BSD_CLAUSES = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
               "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
               "distribution.")
BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
BSD_WORDS = {"redistribution", "source", "binary", "permitted"}

#: Licence: its notices, and the words that no text under another licence has together.
NOTICES = {
    "MIT": (("Released under the MIT License.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
            ({"mit"}, {"permission", "hereby", "granted", "charge", "restriction"})),
    "Apache-2.0": (("Licensed under the Apache License, Version 2.0.",), ({"apache", "2.0"},)),
    "GPL-3.0": (("This work is licensed under the GNU General Public License, version 3.",),
                ({"gnu", "general", "public", "3"},)),
    "GPL-2.0": (("This work is licensed under the GNU General Public License, version 2.",),
                ({"gnu", "general", "public", "2"},)),
    "LGPL-3.0": (("Licensed under the GNU Lesser General Public License, version 3.",), ({"gnu", "lesser", "3"},)),
    "MPL-2.0": (("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
                ({"mozilla", "2.0"},)),
    "BSD-2-Clause": ((BSD_OPENING + BSD_CLAUSES,), (BSD_WORDS | {"reproduce"},)),
    "BSD-3-Clause": ((BSD_OPENING, BSD_OPENING + BSD_CLAUSES + BSD_NAMES), (BSD_WORDS, BSD_WORDS | {"reproduce", "endorse"})),
    "BSL-1.0": (("Distributed under the Boost Software License, Version 1.0.",
                 "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                 "and accompanying documentation covered by this license"),
                ({"boost", "1.0"}, {"permission", "hereby", "granted", "charge", "organization", "accompanying"})),
    "ISC": (("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies.",),
            ({"permission", "purpose", "fee", "hereby", "granted"},)),
    "AGPL-3.0": (("This work is licensed under the GNU Affero General Public License, version 3.",),
                 ({"gnu", "affero", "general", "public", "3"},)),
    "CC-BY-4.0": (("Licensed under CC BY 4.0.",), ({"cc", "by", "4.0"},)),
    "CC-BY-SA-4.0": (("Licensed under CC BY-SA 4.0.",), ({"cc", "by-sa", "4.0"},)),
    "CC-BY-NC-4.0": (("Licensed under CC BY-NC 4.0.",), ({"cc", "by-nc", "4.0"},)),
}
#: Licence: how the head of a source file names it.
GNU_NAMES = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}
MENTION = re.compile(r"licen[sc]e|permission\W+(?:is\W+hereby|to\W+use)|redistribution\W+and\W+use", re.I)
WORD = re.compile(r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*")
REACH = 600  # characters before a mention in which its notice may begin
SLACK = 30  # words by which a notice may be longer than usual, on each side of a mention
LEAST_REDUCTION = 0.2
LEAST_SHARED = 0.7

FOUND = "start long, end long, license string, reduction double, missing array<string>, added array<string>"


class Place(NamedTuple):
    """A notice in a text: the words missing from and added to it, where its telling words start, and the bytes it saves."""

    start: int
    end: int
    license: str
    reduction: float
    missing: list[str]
    added: list[str]
    telling: frozenset[int]
    saved: int


def all_notices() -> Iterator[tuple[str, str, set[str]]]:
    """Licence, notice and telling words of all notices, with the heads of files and the SPDX tags."""
    for name, (notices, all_marks) in NOTICES.items():
        yield from ((name, notice, marks) for notice, marks in zip(notices, all_marks))
    for name, (kind, version) in GNU_NAMES.items():
        yield name, (f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
                     f"the Free Software Foundation, either version {version} of the License, or (at your option) any later "
                     "version."), {"gnu", "public", "foundation", version, *kind.lower().split()}
    for name in sorted({*NOTICES, *GNU_NAMES}):
        for ending in ("", "-only", "-or-later") if name in GNU_NAMES else ("",):
            yield name, f"SPDX-License-Identifier: {name}{ending}", {"spdx-license-identifier", f"{name}{ending}".lower()}


class NoticeMatcher:
    """Compressors primed with each notice."""

    def __init__(self) -> None:
        import zstandard as zstd

        self.plain = zstd.ZstdCompressor(level=3, write_content_size=False)
        self.primed = [
            (name, WORD.findall(notice.lower()), marks, zstd.ZstdCompressor(
                level=3, write_content_size=False,
                dict_data=zstd.ZstdCompressionDict(notice.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)))
            for name, notice, marks in all_notices()]
        self.longest = max(len(notice) for _, notice, _, _ in self.primed)

    def around(self, text: str, mention: int) -> tuple[list[re.Match], int]:
        """Words around a mention, and the number of those before it."""
        first, words, before = max(0, mention - REACH), [], 0
        for word in WORD.finditer(text, first):
            if word.start() == first > 0:  # perhaps the end of a longer word
                continue
            words.append(word)
            before += word.end() <= mention
            if len(words) - before == self.longest + SLACK:
                break
        return words, before

    def places(self, text: str, mention: int) -> Iterator[Place]:
        """Every notice around a mention, looked for closely and then more widely."""
        words, at = self.around(text, mention)
        spelled = [w[0].lower() for w in words]
        for name, notice, marks, primed in self.primed:
            for reach in (len(notice), len(notice) + SLACK):
                lo = max(0, at - reach)
                near = spelled[lo : at + reach]
                if not marks.issubset(near):
                    continue
                same = [m for m in SequenceMatcher(None, notice, near, autojunk=False).get_matching_blocks() if m.size]
                shared = {m.a + i: m.b + i for m in same for i in range(m.size)}
                missing = [w for i, w in enumerate(notice) if i not in shared]
                if len(shared) < LEAST_SHARED * len(notice) or marks & set(missing):
                    continue
                inside = range(same[0].b, same[-1].b + same[-1].size)
                start, end = words[lo + inside[0]].start(), words[lo + inside[-1]].end()
                data = text[start:end].encode("utf-8", "replace")
                plain = len(self.plain.compress(data))
                saved = plain - len(primed.compress(data))
                reduction = saved / plain
                if reduction >= LEAST_REDUCTION:
                    matched = set(shared.values())
                    yield Place(start, end, name, reduction, missing, [near[i] for i in inside if i not in matched],
                                frozenset(words[lo + j].start() for i, j in shared.items() if notice[i] in marks), saved)

    def notices(self, text: str) -> list[Place]:
        """Notices in order; each telling word counts for the notice that saves most bytes, so a whole text beats its opening."""
        found = {place[:3]: place for m in MENTION.finditer(text) for place in self.places(text, m.start())}
        kept: list[Place] = []
        claimed: set[int] = set()
        for place in sorted(found.values(), key=lambda x: (-x.saved, x.license, x.start)):
            if claimed.isdisjoint(place.telling):
                claimed |= place.telling
                kept.append(place)
        return sorted(kept)


def find_licenses(documents: DataFrame) -> DataFrame:
    """Licence notices in every whole text: ``doc_id`` and an array ``found``, in order.

    A finding has its place (code points, end exclusive), the licence, the size
    reduction, and the notice's words that are missing or added.  Null texts
    count as empty, documents without a notice have an empty array, and other
    columns are ignored.  Repeated rows are each scanned; an empty table stays empty.
    """
    kind = pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()), ("reduction", pa.float64()),
        ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher()
        for batch in batches:
            found = []
            for value in batch["text"]:
                found.append([{"start": x.start, "end": x.end, "license": x.license, "reduction": x.reduction,
                               "missing": x.missing, "added": x.added} for x in matcher.notices(value.as_py() or "")])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "found"])

    fields = FOUND.replace(" ", ": ").replace(",: ", ", ")
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, found array<struct<{fields}>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents: their distinct names, and every notice found."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("found.license")).alias("licenses"), "found")
