import re

from feedsync.llm.license_scan import RULES, SENTENCES, STEMS, TAGGED, scan_licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
# IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
# FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def test_licences_are_found(docs):
    cases = {
        1: ("Words.\nReleased under the MIT License.\nMore words", ["MIT"], "licensed"),
        2: ("no end here\nLicensed under CC BY-NC 4.0.\nx", ["CC-BY-NC-4.0"], "licensed"),
        3: (MIT, ["MIT"], "licensed"),
        4: (MIT[: MIT.index("THE SOFTWARE IS")], [], "incomplete"),
        5: ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"], "licensed"),
        6: ("A licence is a permission.", [], "none"),
        7: (None, [], "none"),
        8: ("", [], "none"),
        9: ("This work is licensed under the GNU General Public License, version 3." * 1, ["GPL-3.0-only"], "licensed"),
        10: ("Released under the MIT License.\n" * 5000, ["MIT"], "licensed"),
    }
    got = {r.doc_id: (r.licences, r.status) for r in scan_licences(docs([(i, c[0]) for i, c in cases.items()])).collect()}
    assert got == {i: c[1:] for i, c in cases.items()}


GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
ISC = """Permission to use, copy, modify, {} distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
#: Known sentences as they are usually written.
WORDINGS = {
    "MitGrant": [MIT[: MIT.index("#\n")]],
    "MitNotice": [MIT[MIT.index("The above") : MIT.index("#\n# THE")]],
    "AsIs": [MIT[MIT.index("THE SOFTWARE IS") :]],
    "IscGrant": [ISC.format("and/or"), ISC.format("and")],
    "BsdGrant": [
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:"
    ],
    "BsdSource": [
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer."
    ],
    "BsdBinary": [
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following"
        " disclaimer in the documentation\n   and/or other materials provided with the distribution."
    ],
    "BsdEndorse": [
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products"
        " derived from\n   this software without specific prior written permission."
    ],
    "ApacheName": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "Released under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
        "  Apache License\n  Version 2.0, January 2004",
        "// SPDX-License-Identifier: Apache-2.0",
    ],
    "ApacheObey": ["you may not use this file except in compliance with the License."],
    "GplFree": [GPL.format(":", ",", 3), "# SPDX-License-Identifier: GPL-3.0-or-later"],
    "Gpl2Free": [GPL.format(";", ";", 2), "# SPDX-License-Identifier: GPL-2.0-or-later"],
    "GplName": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
        "/* SPDX-License-Identifier: GPL-3.0-only */",
    ],
    "MitName": ["Released under the MIT License.", "Licensed under the MIT license.", "MIT License", "The MIT License (MIT)", "SPDX-License-Identifier: MIT"],
    "BsdName": [
        "Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"
    ],
    "MplName": [
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CcByNcName": ["Licensed under CC BY-NC 4.0.", CC.format("-NonCommercial"), "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CcByName": ["Licensed under CC BY 4.0.", CC.format(""), "SPDX-License-Identifier: CC-BY-4.0"],
}


def test_every_sentence_is_found_in_its_usual_wording(docs):
    assert {name: len(forms) for name, forms in WORDINGS.items()} == {name: len(forms) for name, forms in SENTENCES.items()}
    cases = [(name, text) for name, forms in WORDINGS.items() for text in forms]
    around = ("{}", "int a;\n\n{}\n\nint b;", "no end here\r\n{}\r\nint b;")
    rows = [(i * 10 + k, form.format(text)) for i, (_, text) in enumerate(cases) for k, form in enumerate(around)]
    got = {r.doc_id: r.sentence_ids for r in scan_licences(docs(rows)).collect()}
    for i, text in rows:
        assert got[i] == [cases[i // 10][0]], text


def test_words_of_a_longer_sentence_or_across_a_blank_line_are_no_licence(docs):
    texts = ["It is not released under the MIT license.", "Released under the MIT license or another.", "Released under\n\nthe MIT license."]
    assert [r.status for r in scan_licences(docs([*enumerate(texts)])).collect()] == ["none"] * 3


def test_every_sentence_has_a_stem_and_every_rule_known_sentences():
    for forms in SENTENCES.values():
        for sentence in forms:
            assert any(stem in sentence for stem in STEMS)
            assert sentence == re.sub(r"[^a-z0-9.]+", " ", sentence)
    assert {name for sequence, _ in RULES for name in sequence} <= set(SENTENCES)


def test_no_python_in_the_plan(docs, capsys):
    scan_licences(docs([(1, "x")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_licences_after_a_wrapped_one_are_kept(docs):
    text = MIT + "\n\nThe fonts have no full stop here\nLicensed under the Apache License, Version 2.0.\n"
    (row,) = scan_licences(docs([(1, text)])).collect()
    assert (row.licences, row.status) == (["MIT", "Apache-2.0"], "licensed")


def test_names_lead_ins_and_tags_may_vary(docs):
    bsd = "\n".join(WORDINGS[name][0] for name in ("BsdGrant", "BsdSource", "BsdBinary"))
    endorse = WORDINGS["BsdEndorse"][0]
    cases = [
        (bsd + "\n" + endorse.replace("copyright holder", "University of\n   Somewhere"), ["BSD-3-Clause"]),
        (bsd + "\n" + endorse.replace("the copyright holder", "Example, Inc."), ["BSD-3-Clause"]),
        (bsd, ["BSD-2-Clause"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("This file is\nlicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This software is not licensed under the MIT License.", []),
        ("MIT License\n\nCopyright (c) 2020 Someone", ["MIT"]),
        ("# SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause\nx = 1 OR 2", ["MIT", "Apache-2.0", "BSD-3-Clause"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later OR MIT", ["GPL-2.0-or-later", "MIT"]),
        *((f"// SPDX-License-Identifier: {name}\nint a;", [name]) for name in TAGGED),
    ]
    got = {r.doc_id: r.licences for r in scan_licences(docs([(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert [got[i] for i in range(len(cases))] == [licences for _, licences in cases]


def test_empty_table(docs):
    assert scan_licences(docs([])).collect() == []
