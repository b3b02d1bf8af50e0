"""Licences named or granted in a text, recognised sentence by sentence.

A text is normalised to words and the places where sentences may end; known licence sentences between two such places
become identifiers.  Ordered rules then turn the sequence of identifiers into licences: a rule that needs several sentences comes before those that need fewer,
and what one rule has used is gone for the next.  All of it is column expressions; no row leaves its task.

Defined results: null and empty texts have no sentences; a text may name several licences, returned in the order
of the text; known sentences that complete no rule make ``status`` 'incomplete'.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.text import documents

#: Identifiers of known licence sentences, in their normalised form: lower case, words apart by one space.
SENTENCES = {
    "MitGrant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "MitNotice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "AsIs": [
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    ],
    "IscGrant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "BsdGrant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ],
    "BsdSource": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "BsdBinary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    ],
    "BsdEndorse": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "ApacheName": [
        "licensed under the apache license version 2.0",
        "licensed under the apache license version 2.0 the license",
        "released under the apache license version 2.0",
        "apache license version 2.0",
        "apache license version 2.0 january 2004",
        "spdx license identifier apache 2.0",
    ],
    "ApacheObey": ["you may not use this file except in compliance with the license"],
    "GplFree": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
        "spdx license identifier gpl 3.0 or later",
    ],
    "Gpl2Free": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
        "spdx license identifier gpl 2.0 or later",
    ],
    "GplName": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
        "released under the gnu general public license version 3",
        "spdx license identifier gpl 3.0 only",
    ],
    "MitName": ["released under the mit license", "licensed under the mit license", "mit license", "the mit license mit", "spdx license identifier mit"],
    "BsdName": ["released under the bsd 3 clause license", "licensed under the bsd 3 clause license", "spdx license identifier bsd 3 clause"],
    "MplName": [
        "this source code form is subject to the terms of the mozilla public license v 2.0",
        "licensed under the mozilla public license version 2.0",
        "spdx license identifier mpl 2.0",
    ],
    "CcByNcName": [
        "licensed under cc by nc 4.0",
        "this work is licensed under a creative commons attribution noncommercial 4.0 international license",
        "spdx license identifier cc by nc 4.0",
    ],
    "CcByName": [
        "licensed under cc by 4.0",
        "this work is licensed under a creative commons attribution 4.0 international license",
        "spdx license identifier cc by 4.0",
    ],
}

#: Sequences of identifiers and the licence each stands for; earlier rules go first.
RULES = [
    (["MitGrant", "MitNotice", "AsIs"], "MIT"),
    (["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"], "BSD-3-Clause"),
    (["BsdGrant", "BsdSource", "BsdBinary"], "BSD-2-Clause"),
    (["IscGrant"], "ISC"),
    (["ApacheName", "ApacheObey"], "Apache-2.0"),
    (["ApacheName"], "Apache-2.0"),
    (["GplFree"], "GPL-3.0-or-later"),
    (["Gpl2Free"], "GPL-2.0-or-later"),
    (["GplName"], "GPL-3.0-only"),
    (["MitName"], "MIT"),
    (["BsdName"], "BSD-3-Clause"),
    (["MplName"], "MPL-2.0"),
    (["CcByNcName"], "CC-BY-NC-4.0"),
    (["CcByName"], "CC-BY-4.0"),
]

#: Further licences that are known by their SPDX tag alone.
TAGGED = (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "BSD-2-Clause", "BSL-1.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "Unlicense", "Zlib",
)
TAGS = {f"Tag-{name}": ["spdx license identifier " + name.lower().replace("-", " ")] for name in TAGGED}
TAG_RULES = [([f"Tag-{name}"], name) for name in TAGGED]

#: What joins licences in the expression after a tag; each is then read as if it had a tag of its own.
TAG = "SPDX-License-Identifier: "
ALTERNATIVE = rf" (?:OR|AND) (?<={TAG}[\w.+() -]{{1,200}})"

#: What may stand before a sentence that names a licence.
LEAD_IN = "this (?:code|file|library|module|package|program|project|repository|software|work) is (?=(?:licensed|released) )"
#: The name in the third clause of BSD licences, which each project fills in.
HOLDER, ANY_HOLDER = "the copyright holder", r"\S++(?: \S++){0,15}?"

#: Every known sentence holds one of these; texts without any need no closer look.
STEMS = ("licen", "permi", "warrant", "copyright", "redistribut")


#: A known sentence from one sentence end to another, whatever ends lie between its own words; longer ones go first.
KNOWN = "(?<=[\r\n])(?:{})?(?:{})(?=[\r\n])".format(
    LEAD_IN,
    "|".join(
        re.escape(sentence).replace(r"\ ", " ").replace(f"name of {HOLDER}", f"name of {ANY_HOLDER}")
        for sentence in sorted(chain.from_iterable([*SENTENCES.values(), *TAGS.values()]), key=len, reverse=True)
    ),
).replace(" ", "[ \n]++")


def _words(text: Column) -> Column:
    """Lower-case words apart by a space, by a line feed where a sentence or line may end, or by a carriage return at a blank line."""
    text = F.regexp_replace(text, ALTERNATIVE, "\n" + TAG)
    text = F.regexp_replace(F.translate(F.lower(text), "\r", " "), r"\n\s*\n", "\r")
    text = F.regexp_replace(text, r"[.:;](?=\s|$)", "\n")
    text = F.regexp_replace(text, r"[^a-z0-9.\r\n\x{80}-\x{10FFFF}]+", " ")
    return F.concat(F.lit("\n"), F.regexp_replace(text, r"(?<=^|[\r\n]) | (?=[\r\n]|$)", ""), F.lit("\n"))


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences, in the order of the text.

    A sentence may run over several lines, stand on a line of its own after one without an end, or hold colons,
    semicolons and abbreviations itself.
    """
    names = F.create_map(*(F.lit(x) for name, forms in (SENTENCES | TAGS).items() for form in forms for x in (form, name)))
    found = F.regexp_extract_all(_words(text), F.lit(KNOWN), F.lit(0))

    def name(sentence):
        whole = F.regexp_replace(sentence, r"[ \n]+", " ")
        usual = F.regexp_replace(F.regexp_replace(whole, "^" + LEAD_IN, ""), "^neither the name of .+? nor ", f"neither the name of {HOLDER} nor ")
        return F.coalesce(names[whole], names[usual])

    return F.transform(found, name)


def licences_of(identifiers: Column) -> Column:
    """Licences that the ordered rules find in a sequence of identifiers, in the order of the text."""
    left = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    for sequence, licence in RULES + TAG_RULES:
        left = F.replace(left, F.lit(" " + "  ".join(sequence) + " "), F.lit(f" ={licence} "))
    return F.array_distinct(F.regexp_extract_all(left, F.lit(r" =(\S+) "), F.lit(1)))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, sentence_ids, licences, status ('none', 'incomplete' or 'licensed')."""
    text = F.coalesce("text", F.lit(""))
    hinted = F.lower(text).rlike("|".join(STEMS))
    named = docs.select("doc_id", F.when(hinted, _identifiers(text)).otherwise(F.array().cast("array<string>")).alias("sentence_ids"))
    named = named.withColumn("licences", licences_of(F.col("sentence_ids")))
    status = F.when(F.size("licences") > 0, "licensed").when(F.size("sentence_ids") > 0, "incomplete").otherwise("none")
    return named.withColumn("status", status)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the whole documents table."""
    return scan_licences(documents(spark, folder))
