"""Licence scan: known sentences become identifiers, and ordered rules read their sequence."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.sources.panels import read_input

NAME = "{name}"  # in a wording: the name of a holder, of up to NAME_WORDS words
NAME_WORDS = 12

# Identifiers of licence sentences and their normalised wordings.
SENTENCES = {
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "mit-name": ["released under the mit license", "licensed under the mit license", "mit license", "the mit license",
                 "the mit license mit",
                 "spdx license identifier mit"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
                  "permission to use copy modify and distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "isc-name": ["isc license", "the isc license", "licensed under the isc license", "spdx license identifier isc"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-endorse": ["neither the name of {name} nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission",
                    "neither the name of {name} nor the names of {name} may be used to endorse "
                    "or promote products derived from this software without specific prior written permission",
                    "the name of {name} may not be used to endorse or promote products derived from this software "
                    "without specific prior written permission"],
    "apache-2-name": ["licensed under the apache license version 2.0", "apache license version 2.0",
                      "licensed under the apache license version 2.0 the license", "spdx license identifier apache 2.0"],
    "mpl-2-terms": ["this source code form is subject to the terms of the mozilla public license v",
                    "this source code form is subject to the terms of the mozilla public license version 2.0"],
    "mpl-2-name": ["mozilla public license version 2.0", "licensed under the mozilla public license version 2.0",
                   "spdx license identifier mpl 2.0"],
    "or-later": ["or at your option any later version"],
    "cc-by-name": ["licensed under cc by 4.0", "this work is licensed under cc by 4.0",
                   "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-name": ["licensed under cc by sa 4.0", "this work is licensed under cc by sa 4.0",
                      "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc-by-nc-name": ["licensed under cc by nc 4.0", "this work is licensed under cc by nc 4.0",
                      "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "public-domain": ["this work is in the public domain", "released into the public domain",
                      "this is free and unencumbered software released into the public domain"],
    "all-rights": ["all rights reserved"],
}

# Licences and the identifier sequences that state them, most specific first.
RULES = [
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-name", "isc-grant"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-name"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("public domain", ["public-domain"]),
    ("proprietary", ["all-rights"]),
]
LAST_RESORT = ("proprietary",)  # stated only where no other licence is

# The GNU licences, their names and versions. Their notices differ in nothing else.
GNU = [("gpl", "gnu general public license", ("2", "3")), ("agpl", "gnu affero general public license", ("3",)),
       ("lgpl", "gnu lesser general public license", ("2.1", "3")), ("lgpl", "gnu library general public license", ("2",))]


def _add_gnu_licences() -> None:
    """Add the sentences and rules of every GNU licence and version."""
    specific, general = [], []
    for short, name, versions in GNU:
        terms = f"you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation"
        SENTENCES.setdefault(f"{short}-terms", []).append(terms)
        for version in versions:
            full = version if "." in version else f"{version}.0"
            spdx, later = f"{short.upper()}-{full}", f"either version {version} of the license or at your option any later version"
            names = [f"{before}{name} version {v}" for v in {version, full} for before in
                     ("", "licensed under the ", "this work is licensed under the ", "released under the ")]
            SENTENCES.update({
                f"{short}-{version}-name": [*sorted(names), f"spdx license identifier {short} {full} only"],
                f"{short}-{version}-later-name": [f"spdx license identifier {short} {full} or later"],
                f"{short}-{version}-terms": [f"{terms} {later}"],
                f"version-{version}": [f"version {version} of the license"], f"version-{version}-later": [later]})
            specific += [(f"{spdx}-or-later", ids) for ids in (
                [f"{short}-{version}-name", "or-later"], [f"{short}-{version}-name", f"version-{version}-later"],
                [f"{short}-{version}-terms"], [f"{short}-{version}-later-name"], [f"{short}-terms", f"version-{version}-later"])]
            specific.append((f"{spdx}-only", [f"{short}-terms", f"version-{version}"]))
            general.append((f"{spdx}-only", [f"{short}-{version}-name"]))
    RULES[:0] = specific + general


_add_gnu_licences()


def normal_text(text: Column) -> Column:
    """The text in lower case, with one space for each run of other signs than a-z, 0-9 and points.

    A sentence end or an empty line becomes a semicolon. A single line break, with the comment
    sign after it, becomes a bar: it may end a sentence or only wrap it.
    """
    bare = F.regexp_replace(F.lower(text), r"(?m)^[ \t]*(?:c|dnl|rem)(?=\s)", "")
    ended = F.regexp_replace(F.concat(F.lit("\n\n"), bare, F.lit("\n\n")),
                             r"""(?<![.!?:;])(?<!license-identifier)[.!?:;]++["')\]}>*/_-]*+(?=\s)""", "\n\n")
    plain = F.regexp_replace(ended, r"[^a-z0-9.\n]+|(?<![a-z0-9])\.+", " ")
    return F.regexp_replace(F.regexp_replace(plain, r" *\n *\n[ \n]*", ";"), r" *\n *", "|")


def _wording_pattern(wording: str) -> str:
    """Words may be wrapped anywhere; a name may also hold points that look like sentence ends (Example Inc.)."""
    name = rf"[a-z0-9.]++(?:[ |;][a-z0-9.]++){{0,{NAME_WORDS - 1}}}?[ |;]"
    return "".join(name if word == NAME else f"{re.escape(word)}[ |]" for word in wording.split()).removesuffix("[ |]")


def sentence_pattern(wordings: list[str]) -> str:
    """Matches every wording that fills whole sentences or lines of a normal text, after a list mark or none."""
    longest = sorted(wordings, key=len, reverse=True)
    return r"(?<![^;|])(?:[a-z0-9] )?(" + "|".join(map(_wording_pattern, longest)) + r")(?![^;|])"


def needed_words(wordings: list[str]) -> list[str]:
    """A few words of which every wording has one, so that a text without them states nothing."""
    left, chosen = [set(wording.split()) - {NAME} for wording in wordings], []
    while left:
        count = Counter(word for words in left for word in words if len(word) > 5 or len(words) < 3)
        chosen.append(min(count or Counter(word for words in left for word in words), key=lambda w: (-count[w], w)))
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  sentences: dict[str, list[str]] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Recognise the licences that each text states.

    A text's sentences are normalised and looked up among the known ``sentences``, each line
    on its own as well as joined to the next ones, since texts may be wrapped anywhere; the
    identifiers found, in order, are read by ``rules``. Each rule in turn takes every place
    where its identifiers follow one another and removes them, so that a specific rule
    leaves nothing for a general one. Licences in ``LAST_RESORT`` count only where no other is
    stated. Works row by row, without a shuffle.

    Returns ``key``, licences (in rule order, each once), identifiers (all that were found)
    and unread (identifiers that no rule took), one row per row of ``docs``. A null or
    empty text gives empty arrays. Other columns of ``docs`` are not read.
    """
    names = {wording: name for name, wordings in (sentences or SENTENCES).items() for wording in wordings}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    named = [(f"^(?:{_wording_pattern(wording)})$", name) for wording, name in names.items() if NAME in wording]
    ordered = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids"))
                        for licence, ids in rules or RULES])
    content = F.coalesce(F.col(text), F.lit(""))
    hopeful = reduce(lambda a, b: a | b, [F.contains(F.lower(content), F.lit(word)) for word in needed_words(list(names))])
    stated = F.regexp_extract_all(normal_text(content), F.lit(sentence_pattern(list(names))), F.lit(1))

    def identify(sentence: Column) -> Column:
        plain = F.translate(sentence, "|", " ")
        return F.coalesce(F.try_element_at(known, plain), *[F.when(plain.rlike(pattern), name) for pattern, name in named])

    clause = F.when(hopeful, F.transform(stated, identify)).otherwise(F.array().cast("array<string>"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["ids"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(hit & ~(rule["licence"].isin(*LAST_RESORT) & (F.size(state["licences"]) > 0)),
                   F.array_union(state["licences"], F.array(rule["licence"]))).otherwise(state["licences"]).alias("licences"))

    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform("identifiers", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")).alias("left"),
                     F.array().cast("array<string>").alias("licences"))
    return (docs.select(F.col(key), clause.alias("identifiers"))
            .withColumn("read", F.when(F.size("identifiers") > 0, F.aggregate(ordered, start, apply)))
            .select(key, F.coalesce("read.licences", F.array().cast("array<string>")).alias("licences"), "identifiers",
                    F.coalesce(F.regexp_extract_all("read.left", F.lit("<([^>]*)>"), F.lit(1)),
                               F.array().cast("array<string>")).alias("unread")))


def document_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every stored document."""
    return scan_licences(read_input(spark, data_dir, "documents"))
