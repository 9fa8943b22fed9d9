"""Find licence notices in documents by conditional compression.

A block of text that a licence explains compresses far better with the
licence's passages as dictionary. Each block is compressed with every licence
and all are ranked by this reduction. From the best on, each is then confirmed
by comparing the wording with its passages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import cache, lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_BY_VERSION = ("{}, version {}", "{} {}", "{} v{}", "{} v. {}", "{} version {} or later")


def _versions(names: str, *versions: str) -> tuple[str, ...]:
    return tuple(form.format(name, v) for name in names.split("|") for v in versions for form in _BY_VERSION)


def _creative_commons(mark: str, words: str) -> tuple[str, ...]:
    return (
        f"CC {mark} 4.0", f"Creative Commons {words} 4.0 International", f"Creative Commons {words} 4.0",
        f"Creative Commons {words} International 4.0", f"Creative Commons {words} License 4.0",
    )


#: What each licence is called, by SPDX identifier.
NAMES = {
    "Apache-2.0": (*_versions("Apache License|Apache Software License|Apache", "2.0", "2"), "ASL 2.0"),
    "MIT": ("MIT License", "MIT Licence", "MIT"),
    "GPL-3.0": (*_versions("GNU General Public License|GNU GPL|GPL", "3", "3.0"), "GPLv3"),
    "GPL-2.0": (*_versions("GNU General Public License|GNU GPL|GPL", "2", "2.0"), "GPLv2"),
    "LGPL-3.0": (*_versions("GNU Lesser General Public License|GNU LGPL|LGPL", "3", "3.0"), "LGPLv3"),
    "LGPL-2.1": (*_versions("GNU Lesser General Public License|GNU LGPL|LGPL", "2.1"), "LGPLv2.1"),
    "AGPL-3.0": (*_versions("GNU Affero General Public License|GNU AGPL|AGPL", "3", "3.0"), "AGPLv3"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": _versions("Mozilla Public License|MPL", "2.0"),
    "EPL-2.0": _versions("Eclipse Public License|EPL", "2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "BSL-1.0": ("Boost Software License", *_versions("Boost Software License", "1.0")),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
_GNU = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation{} either version {} of the License"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CLAUSES = (
    f"{_BSD} Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_PUBLIC_DOMAIN = "This is free and unencumbered software released into the public domain."
#: Passages of the licences and of their usual longer notices, longest first.
PASSAGES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "GPL-3.0": (_GNU.format(":", "", ",", "3"),),
    "GPL-2.0": (_GNU.format(";", "", ";", "2"),),
    "LGPL-3.0": (_GNU.format(":", "Lesser ", ",", "3"),),
    "LGPL-2.1": (_GNU.format(";", "Lesser ", ";", "2.1"),),
    "AGPL-3.0": (_GNU.format(":", "Affero ", ",", "3"),),
    "BSD-3-Clause": (f"{_BSD_CLAUSES} {_BSD_NAMES}", _BSD_NAMES),
    "BSD-2-Clause": (_BSD_CLAUSES, _BSD),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": (
        f"{_PUBLIC_DOMAIN} Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        _PUBLIC_DOMAIN,
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software",
    ),
}
#: Words that tell licences of nearly equal wording apart; they must stand in the passage unchanged.
DECIDING = {
    **dict.fromkeys(("GPL-3.0", "GPL-2.0"), "the gnu general public license"),
    **dict.fromkeys(("LGPL-3.0", "LGPL-2.1"), "gnu lesser general public license"),
    "AGPL-3.0": "gnu affero general public license",
}
#: How a short notice leads up to the licence's name. ``_`` stands for a name found before.
OPENING = (
    r"(?<!not )(?:(?:licen[sc]ed|released|(?:re)?distributed|available|published|provided|shared|issued|offered|used?)"
    r"(?: \w+){0,2}? under|(?:governed|covered) by|subject to)"
    r"(?: (?:the|a|an|either|both|of|terms|conditions|and|or|your|choice|_(?: or later)?(?: licen[sc]e)? (?:and|or)))*?"
)
#: A block holds lines with one of these words, and up to ``GAP`` lines between two such lines.
MARKER = r"(?i)licen[sc]e|permission|permitted|redistribut|copyright|software|public domain|provided that|conditions"
GAP = 3
#: Least share of its compressed size that a licence saves, and of a passage's words that must be there.
LEAST_REDUCTION, LEAST_WORDING = 0.3, 0.9

FOUND = (
    "doc_id bigint, start bigint, end bigint, license string, reduction double, missing array<string>, "
    "added array<string>, notice string"
)
_marker = re.compile(MARKER)
_label = re.compile(r"\blicen[sc]e(?:-identifier)?\s*:")
_word = re.compile(r"[\w.]*\w")


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each candidate block of lines."""
    at, begin, end, last = 0, None, 0, 0
    for number, line in enumerate(text.split("\n")):
        if _marker.search(line):
            if begin is not None and number - last > GAP + 1:
                yield begin, end
                begin = None
            begin, end, last = at if begin is None else begin, at + len(line), number
        at += len(line) + 1
    if begin is not None:
        yield begin, end


def _words(text: str) -> str:
    """The words of a text in lower case, each between two blanks; ``License: X`` reads as licensed under X."""
    return f" {' '.join(_word.findall(_label.sub(' licensed under ', text.lower())))} "


def template(license: str) -> bytes:
    """All passages and short notices of a licence, the dictionary for its compression."""
    short = (f"Licensed under the terms of the {name}." for name in NAMES[license])
    return "\n".join([*PASSAGES.get(license, ()), f"SPDX-License-Identifier: {license}", *short]).encode()


@cache
def _compressors() -> dict[str | None, zstandard.ZstdCompressor]:
    """A compressor for each licence, and under None one that knows no text."""
    options = {"level": 9, "write_content_size": False}
    found = {None: zstandard.ZstdCompressor(**options)}
    for license in NAMES:
        data = zstandard.ZstdCompressionDict(template(license), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        found[license] = zstandard.ZstdCompressor(dict_data=data, **options)
    return found


def rank_licenses(block: str) -> list[tuple[float, str]]:
    """(reduction, licence) for every licence, best first.

    The reduction is the share of the block's compressed size that the licence saves.
    """
    data = block.encode()
    size = {license: len(compressor.compress(data)) for license, compressor in _compressors().items()}
    alone = size.pop(None)
    return sorted(((1 - n / alone, license) for license, n in size.items()), key=lambda found: (-found[0], found[1]))


@cache
def _short_notice(license: str) -> re.Pattern[str]:
    forms = "|".join(re.escape(_words(name).strip()) for name in sorted(NAMES[license], key=len, reverse=True))
    return re.compile(rf"(?<= ){OPENING} (?P<name>{forms})(?= )")


@cache
def _passages(license: str) -> list[tuple[list[str], dict[tuple[str, ...], int]]]:
    """Words of each passage and the places of its runs of three."""
    found = []
    for passage in PASSAGES.get(license, ()):
        words = _words(passage).split()
        found.append((words, {run: i for i, run in enumerate(zip(words, words[1:], words[2:], strict=False))}))
    return found


def _compare(license: str, there: list[str]) -> tuple[list[str], list[str], int, int] | None:
    """(missing, added, start, end) where the words hold a passage of the licence.

    A missing number (a version) or more than a tenth of the words missing or
    added rules it out. The passage is looked for where most of its runs of three words
    stand, so long blocks cost no more than one look at each word.
    """
    runs = list(zip(there, there[1:], there[2:], strict=False))
    for wanted, places in _passages(license):
        slack = len(wanted) // 8 + 2
        starts = Counter((i - places[run]) // slack for i, run in enumerate(runs) if run in places)
        if not starts:
            continue
        first = max(0, (starts.most_common(1)[0][0] - 1) * slack)
        near = there[first : first + len(wanted) + 4 * slack]
        parts = SequenceMatcher(None, wanted, near, autojunk=False).get_opcodes()
        missing = [word for kind, a, b, _, _ in parts if kind in ("delete", "replace") for word in wanted[a:b]]
        added = [w for kind, a, _, c, d in parts if 0 < a < len(wanted) and kind in ("insert", "replace") for w in near[c:d]]
        if max(len(missing), len(added)) > (1 - LEAST_WORDING) * len(wanted) or any(c.isdigit() for w in missing for c in w):
            continue
        same = [part for part in parts if part[0] == "equal"]
        start, end = same[0][3], same[-1][4]
        if DECIDING.get(license, "") in " ".join(near[start:end]):
            return missing, added, first + start, first + end
    return None


@lru_cache(10_000)
def identify(block: str) -> tuple[tuple[str, float, tuple[str, ...], tuple[str, ...]], ...]:
    """(licence, reduction, missing words, added words) for each licence of a block.

    The licences are tried in the order of ``rank_licenses``. One is confirmed
    where a passage of it stands or a short notice names it word for word.
    Missing words are those of the passage that the block lacks; added ones
    stand inside its wording. After each find the rest of the block is
    searched again.
    """
    words, found = _words(block), {}
    ranked = [(saved, license) for saved, license in rank_licenses(block) if saved > 0]
    again = True
    while again:
        again = False
        there = words.split()
        for saved, license in ranked:
            missing, added = [], []
            if hit := _compare(license, there):
                missing, added, first, last = hit
                start, end, n = len(" ".join(["", *there[:first]])) + 1, len(" ".join(["", *there[:last]])), last - first
            elif hit := _short_notice(license).search(words):
                start, end, n = *hit.span("name"), len(hit["name"].split())
            else:
                continue
            if saved >= LEAST_REDUCTION * min(1, n / len(there)):
                found.setdefault(license, (license, saved, tuple(missing), tuple(added)))
            words, again = f"{words[:start]}_{words[end:]}", True
            break
    return tuple(found.values())


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for start, end in blocks(text):
                rows += [(key, start, end, *found, text[start:end]) for found in identify(text[start:end])]
        columns = list(zip(*rows, strict=True)) or [()] * 8
        kinds = [pa.int64()] * 3 + [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
        names = ["doc_id", "start", "end", "license", "reduction", "missing", "added", "notice"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per licence noticed in a block of lines: where it stands and how it differs.

    ``start`` and ``end`` count characters of the text; ``notice`` is the text
    between them. Licences within a few lines of each other share a block. Texts
    that are null or hold no notice give no row; repeated rows give repeated results. Columns beside doc_id and text are ignored.
    """
    marked = documents.select("doc_id", "text").where(f"text rlike r'{MARKER}'")
    return marked.mapInArrow(_scan, FOUND)
