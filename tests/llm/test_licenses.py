"""Licence scanning of short notices, full wrapped texts and near misses."""
import re

from quire.llm import licenses as L

WRAPPED_MIT = """The MIT License (MIT)

Copyright (c) 2020 Nobody

# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.
"""


def test_rules(spark):
    bsd = "\n".join(L.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    cases = {
        1: ("Some words\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        2: (WRAPPED_MIT, ["MIT"]), 3: (bsd, ["BSD-2-Clause"]), 4: (bsd + "\n" + L.SENTENCES["bsd-names"], ["BSD-3-Clause"]),
        5: ("RELEASED under   the MIT license. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        6: ("Not licensed under the Apache License, Version 2.0.", []), 7: (None, []), 8: ("", []), 9: ("x. " * 50_000 + "Released under the MIT License.", ["MIT"]),
        10: (L.SENTENCES["bsd-source"], []),
    }
    rows = [(i, t, "x") for i, (t, _) in cases.items()] * 2
    out = L.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.licenses == cases[r.doc_id][1], r.doc_id
        assert r.license == (r.licenses[0] if r.licenses else None)
    assert L.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_licences_by_notice_and_heading(spark):
    gnu = lambda thing, name, version: (f"This {thing} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {name} Public\n"
                                        f"License as published by the Free Software Foundation; either\nversion {version} of the License, or (at your option) any later version.\n")
    gpl3 = gnu("program", "General", "3").replace("Foundation;", "Foundation,")
    cases = [
        (gnu("program", "General", "2"), "GPL-2.0-or-later"), (gnu("library", "Lesser General", "2.1"), "LGPL-2.1-or-later"), (gpl3, "GPL-3.0-or-later"),
        (gpl3.replace("General", "Affero General"), "AGPL-3.0-or-later"),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007\n\n" + gpl3, "GPL-3.0-only"),
        ("                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS", "Apache-2.0"),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", "MPL-2.0"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
         "copyright notice and this permission notice appear in all copies.\n", "ISC"),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n", "CC0-1.0"), ("Eclipse Public License - v 2.0\n\n", "EPL-2.0"),
        ("This is free and unencumbered software released into the public domain.\n", "Unlicense"),
        ("# SPDX-License-Identifier: MIT\nimport os", "MIT"), ("// SPDX-License-Identifier: GPL-2.0-or-later\n", "GPL-2.0-or-later"), ("License: MIT", "MIT"),
        ("License: Apache-2.0\nName: x", "Apache-2.0"), ("Licensed under GPLv3.", "GPL-3.0-only"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ('This file is licensed under the Apache License, Version 2.0 (the "License");\n', "Apache-2.0"), ("MIT License\n\nCopyright (c) 2021 Nobody", "MIT"),
        ("This project is licensed under the Mozilla Public License 2.0.", "MPL-2.0"), ("This project is licensed under the MIT License.", "MIT"),
    ]
    out = L.scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in out} == {i: [licence] for i, (_, licence) in enumerate(cases)}


def test_a_name_alone_names_no_licence(spark):
    rows = [(0, "She studied at MIT. The software license: none."), (1, "MIT\nlicense fees")]
    assert all(r.licenses == [] for r in L.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_every_sentence_is_one_and_has_a_cue():
    for name, sentence in L.SENTENCES.items():
        if name.startswith("name-"):
            continue                                         # counts only after a tag, which has one
        assert len(re.split(r"(?<=[.:;!?])\s+|\n", sentence)) == 1, sentence
        assert any(c in sentence.lower() or sentence.startswith("Licensed") for c in L.CUES), sentence
