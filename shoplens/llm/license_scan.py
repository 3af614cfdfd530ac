"""Find licence notices in texts by conditional compression.

A block that repeats a known notice compresses far better when the compressor may
look the notice up. Every candidate block is compressed on its own and once more
with each template as a raw zstandard dictionary; the templates are ranked by what
they save. The best are confirmed by wording: names and version numbers decide
between licences whose notices are otherwise nearly the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import text_of

#: Licence: a usual notice, and the words that a notice of this licence must have in this order.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", "bsd 2"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "bsd 3"),
    "CC-BY-4.0": ("Licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0.", "by 4.0"),
    "CC-BY-NC-4.0": ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 License, CC BY-NC 4.0.", "by nc 4.0"),
    "CC-BY-SA-4.0": ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 License, CC BY-SA 4.0.", "by sa 4.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", "gnu general public 2"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "gnu general public 3"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.", "gnu lesser general public 3"),
    "MIT": ("Released under the MIT License.", "mit"),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0.", "mozilla public 2.0"),
}
GNU_HEADER = (" This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} License as published "
              "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
MIT_TEXT = (' Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            'publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, '
            'subject to the following conditions:')
BSD_TEXT = (" Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
            "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution.")
BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission.")
#: Standard headers, titles and texts that files have instead of the short notice.
HEADERS = {
    "Apache-2.0": (' Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
                   " Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    "BSD-2-Clause": BSD_TEXT, "BSD-3-Clause": BSD_TEXT + BSD_NAMES, "MIT": MIT_TEXT,
    "GPL-2.0": GNU_HEADER.format("General Public", 2) + " GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": GNU_HEADER.format("General Public", 3) + " GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public", 3) + " GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "CC-BY-4.0": " Creative Commons Attribution 4.0 International Public License",
    "MPL-2.0": " This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Mozilla Public License Version 2.0"}
#: Licence texts that don't name themselves: words that they have, and words that only a sibling has.
WORDINGS = {"MIT": ("permission is hereby granted free of charge to any person", None),
            "BSD-2-Clause": ("redistribution and use in source and binary forms with or without modification are permitted", "neither the name of"),
            "BSD-3-Clause": ("neither the name of", None)}
#: The BSD conditions span paragraphs; with the disclaimer they are about 1,500 characters long.
CONDITIONS = re.compile(r"(?is)\bredistribution and use in source and binary forms.{0,4000}?\bsuch damage\b\.?")
PERMISSION = re.compile(r"(?i)permission is hereby granted")
DENIED = re.compile(r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,2}?(?:licen[sc]ed|released|available|distributed|covered|subject)\b")
#: Blocks worth compressing: sentences or lines that speak of a licence.
CUE = re.compile(r"(?i)licen[sc]|spdx|creative commons|\bCC BY|permission is hereby|redistribution and use")
WORDS = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
#: Least share of a block's compressed size that the template must save.
MIN_SAVING = 0.3
#: Other names for the same words.
SAME = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "v": "version"}


@lru_cache(maxsize=1)
def compressors() -> dict:
    import zstandard as zstd

    make = lambda **more: zstd.ZstdCompressor(level=3, write_checksum=False, write_content_size=False, **more)
    spdx = " SPDX-License-Identifier: {} "
    known = {name: make(dict_data=zstd.ZstdCompressionDict((HEADERS.get(name, "") + spdx.format(name) + text).encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT))
             for name, (text, _) in TEMPLATES.items()}
    return {None: make(), **known}


def _words(text: str) -> list[str]:
    return [SAME.get(w, w) for w in WORDS.findall(text.lower())]


def confirmed(name: str, block: str) -> bool:
    """Whether the wording is this licence's and no sibling's.

    That is its identifier, the text that only it has, or its name in one piece and then its
    version, as siblings have other words in the name. A notice that denies the licence is none.
    """
    if DENIED.search(block):
        return False
    if re.search(rf"SPDX-License-Identifier:[^\n]*?(?<![\w.-]){re.escape(name)}(?:-only|-or-later|\+)?(?![\w.+-])", block):
        return True
    found = _words(block)
    if name in WORDINGS:
        own, other = WORDINGS[name]
        plain = " ".join(found)
        if own in plain and not (other and other in plain):
            return True
    *title, version = TEMPLATES[name][1].split()
    if not title:
        return re.search(r"\bMIT\b|(?i:\bmit licen[sc]e)", block) is not None
    near = len(found) if title[0] == "gnu" else 4 if title[0] in ("apache", "mozilla") else 1
    return any(found[i:i + len(title)] == title and {version, f"{version}.0"} & set(found[i + len(title):i + len(title) + near])
               for i in range(len(found)))


@lru_cache(maxsize=10_000)
def licenses_of(block: str) -> list[tuple[str, float]]:
    """The licences that a notice names, and the share of its compressed size that each one's template saves."""
    body = " ".join(block.split()).encode("utf-8", "surrogatepass")
    size = {name: len(c.compress(body)) for name, c in compressors().items()}
    plain = size.pop(None)
    saving = {name: 1 - n / plain for name, n in sorted(size.items(), key=lambda item: (item[1], item[0]))}
    return [(name, share) for name, share in saving.items() if share >= MIN_SAVING and confirmed(name, block)]


def notices(text: str) -> Iterator[tuple[int, str, str, float]]:
    """(start, notice, licence, saving): lines that are a notice, else sentences over several lines.

    A full stop inside a number or after "v" ends no sentence; an empty line does. The BSD
    conditions, which span paragraphs, are one notice.
    """
    def found(start: int, end: int) -> list[tuple[int, str, str, float]]:
        block = text[start:end]
        at = start + len(block) - len(block.lstrip())
        return [(at, block.strip(), *hit) for hit in licenses_of(block.strip())] if CUE.search(block) else []

    if not CUE.search(text):
        return
    conditions = [m.span() for m in CONDITIONS.finditer(text)]
    for span in conditions:
        yield from found(*span)
    start = 0
    for end in [m.end() for m in re.finditer(r"\n[^\S\n]*(?=\n)|(?<!\bv)[.!?](?=\s)", text)] + [len(text)]:
        if CUE.search(text, start, end) and not any(a < end and start < b for a, b in conditions):
            lines = [start, *(m.end() for m in re.compile(r"\n").finditer(text, start, end)), end]
            whole = found(start, end) if PERMISSION.search(text, start, end) else []
            yield from whole or [hit for a, b in zip(lines, lines[1:]) for hit in found(a, b)] or found(start, end)
        start = end


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice: key, license, start (code points), notice, saving. Documents without one give no row.

    Null and empty texts have no notice; repeated rows give repeated notices.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "license", "start", "notice", "saving"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, name, at, notice, saving) for doc, body in zip(batch.column(0).to_pylist(), batch.column(1))
                    for at, notice, name, saving in notices(body.as_py())]
            types = [batch.schema.field(0).type, pa.string(), pa.int64(), pa.string(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    found = docs.select(F.col(key).alias("key"), text_of(text).alias("text")).mapInArrow(
        run, f"key {kind}, license string, start bigint, notice string, saving double")
    return found.withColumnRenamed("key", key)
