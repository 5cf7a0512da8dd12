"""Licence rules on hand-made texts."""

import random

from climaframe.llm.licences import SENTENCES, scan_licences

CASES = [
    (None, [], [], []),
    ("", [], [], []),
    ("Some prose. Released under the MIT License.", ["MIT"], ["mit-name"], []),
    ("x\nLicensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], ["cc-by-nc-name"] * 2, []),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"], ["gpl-3-name"], []),
    ("GNU General Public License, version 3. Or (at your option) any later version.", ["GPL-3.0-or-later"],
     ["gpl-3-name", "or-later"], []),
    ("We discuss the MIT License in passing", [], [], []),
    ("Licensed under the Apache License, Version 2.0. All rights reserved!", ["Apache-2.0"],
     ["apache-2-name", "all-rights"], []),
    ("All rights reserved.", ["proprietary"], ["all-rights"], []),
    (". ".join(SENTENCES[i][0].replace("{name}", "the holder") for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")), ["BSD-3-Clause"],
     ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"], []),
    (". ".join(SENTENCES[i][0] for i in ("bsd-source", "bsd-grant")), [], ["bsd-source", "bsd-grant"], ["bsd-source", "bsd-grant"]),
    ("no licence " * 50_000, [], [], []),
]

MIT = """Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3) Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC = """Copyright (c) 2020, A. Writer

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
WRAPPED = [(MIT, ["MIT"]), ("MIT License\n" + MIT, ["MIT"]), (BSD, ["BSD-3-Clause"]),
           (BSD.replace("the copyright holder", "Example\n   Inc. Ltd. & Sons"), ["BSD-3-Clause"]),
           (BSD[:BSD.index("3)")], ["BSD-2-Clause"]), (MPL, ["MPL-2.0"]), (ISC, ["ISC"]), ("ISC License\n\n" + ISC, ["ISC"]),
           (GPL.replace("General", "Lesser General").format(";", ";", 2.1), ["LGPL-2.1-or-later"]),
           (GPL.replace("General", "Affero General").format(":", ",", 3), ["AGPL-3.0-or-later"]), (GPL.format(":", ",", 3), ["GPL-3.0-or-later"]),
           (GPL.format(";", ";", 2), ["GPL-2.0-or-later"]), (GPL.format(";", ";", 3), ["GPL-3.0-or-later"]),
           ("SPDX-License-Identifier: MIT", ["MIT"])]


def test_notices_wrapped_at_any_width_and_behind_comment_signs(spark):
    texts = [(before + t.replace("\n", end + before) + after, want) for t, want in WRAPPED for before, end, after in (
        ("", "\n", ""), ("", "\r\n", ""), (" * ", "\n", "\n */"), ("# ", "\n", ""), ("// ", "\n", ""), ("dnl ", "\n", ""))]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert got == {i: want for i, (_, want) in enumerate(texts)}


def test_long_runs_of_signs_are_read(spark):
    runs = ["\n" * 200_000, ". " * 100_000, "." * 200_000 + "x", " \n" * 100_000, "-*/" * 100_000]
    docs = spark.createDataFrame([(i, r + "\nMIT License") for i, r in enumerate(runs)], "doc_id long, text string")
    assert [r.licences for r in scan_licences(docs).collect()] == [["MIT"]] * len(runs)


def test_licences_of_hand_made_texts(spark):
    docs = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "doc_id long, text string, identifiers string")
    got = {r.doc_id: (r.licences, r.identifiers, r.unread) for r in scan_licences(docs).collect()}
    assert got == {i: c[1:] for i, c in enumerate(CASES)}
    assert scan_licences(docs.limit(0)).count() == 0


def line_by_line(text: str) -> list[str]:
    """The identifiers of a text without comment signs, found by trying every wording at every line and sentence."""
    parts: list[tuple[list[str], bool]] = []  # words, and whether a sentence ends after them
    for line in text.lower().split("\n"):
        words, part = line.split(), []
        if not any(c.isascii() and c.isalnum() for c in line) and parts:
            parts[-1] = (parts[-1][0], True)
        for word in words:
            end = word.rstrip("\"')]}>*/_-")[-1:] in tuple(".!?:;") and word != "spdx-license-identifier:"
            part += "".join(c if c.isascii() and c.isalnum() or c == "." else " " for c in word.rstrip(".!?:;")).split()
            if end:
                parts.append((part, True))
                part = []
        if part:
            parts.append((part, False))
    found, at = [], 0
    wordings = sorted(((w.split(), name) for name, ways in SENTENCES.items() for w in ways), key=lambda w: -len(" ".join(w[0])))
    while at < len(parts):
        hit = None
        for wording, name in wordings:
            words, last = [], at
            while last < len(parts) and hit is None and len(words) < len(wording) + 40:
                words += parts[last][0]
                last += 1
                if fits(words, wording) or (len(words[0]) == 1 and fits(words[1:], wording)):
                    hit = name, last
                if parts[last - 1][1]:
                    words.append(";")
            if hit:
                break
        at = hit[1] if hit else at + 1
        found += [hit[0]] if hit else []
    return found


def fits(words: list[str], wording: list[str]) -> bool:
    """Whether the words are the wording, with 1 to 12 words for each name, which alone may hold a sentence end."""
    if not wording or not words:
        return not wording and not words
    if wording[0] == "{name}":
        return words[0] != ";" and any(fits(words[n:], wording[1:]) for n in range(1, len(words))
                                       if 0 < n - words[:n].count(";") <= 12)
    return words[0] == wording[0] and fits(words[1:], wording[1:])


def test_equals_a_line_by_line_search(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(150):  # notices and loose sentences with prose between, wrapped anywhere
        pieces = [rng.choice([t for t, _ in WRAPPED] + ["We mention the MIT License here", "Plain prose. More of it", "All rights reserved."]
                             + [w.replace("{name}", "some made up firm") for ways in SENTENCES.values() for w in ways]) for _ in range(3)]
        words = " \n\n ".join(pieces).split(" ")
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.identifiers for r in scan_licences(docs).collect()}
    assert got == {i: line_by_line(t) for i, t in enumerate(texts)}
