"""Licence scanning: known licence sentences to identifiers, then identifier sequences to licences.

Texts are cut into sentences and normalised, each sentence is looked up, and
the identifiers found, in order, are matched against ordered rules.  Everything
is a Spark expression.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.parallel import spread

#: Licence sentences as their licences word them; none holds a break of its own.
SENTENCES = {
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-name": "The MIT License (MIT)",
    "mit-short": "Released under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
                 "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
             "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                  "in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
                 "without specific prior written permission.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}
#: Licences and the identifiers that must follow one another, first rule first: a longer rule goes before its parts.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-short",)), ("MIT", ("mit-name",)),
    ("Apache-2.0", ("apache-notice", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-or-later", ("gpl-free",)), ("GPL-3.0-only", ("gpl3-short",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)), ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-short",)), ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by-short",)), ("CC-BY-4.0", ("cc-by",)),
)
#: Names that short notices call licences by; "the" may precede each.
NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",), "BSD-3-Clause": ("BSD 3-Clause License",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU General Public License v2.0"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU General Public License v3.0"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0",), "ISC": ("ISC License",), "Zlib": ("zlib License",),
    "CC0-1.0": ("CC0 1.0 Universal License", "CC0 1.0 license"), "Unlicense": ("Unlicense",),
}
#: Short names, which notices use without "the".
SHORT_NAMES = {
    "GPL-2.0-only": ("GPLv2", "GPL v2", "GPL-2.0"), "GPL-3.0-only": ("GPLv3", "GPL v3", "GPL-3.0"), "LGPL-2.1-only": ("LGPLv2.1",), "LGPL-3.0-only": ("LGPLv3", "LGPL v3"),
    "AGPL-3.0-only": ("AGPLv3", "AGPL v3"), "MPL-2.0": ("MPL 2.0",), "Apache-2.0": ("Apache 2.0",), "MIT": ("MIT",), "CC0-1.0": ("CC0 1.0", "CC0"),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0",) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}
#: Identifiers that a tag may name beside the licences above.
TAGGED = ("GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "0BSD")
#: What stands before a name that says nothing by itself: "SPDX-License-Identifier: MIT".
TAGS = {"spdx-tag": "SPDX-License-Identifier:", "license-tag": "License:"}
#: How notices begin and end around a name, in normalised sentences: all say the same.
NOTICE = r"^(?:this [a-z]+ is )?(?:licensed|released|distributed|available) under (?:the terms (?:and conditions )?of )?(?:the |a )?(.*?)(?: the license)?$"
#: Sentences that tell a licence by themselves, from standard notices and full texts.
TELLING = {
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v.", "Mozilla Public License Version 2.0 =================================="),
    "ISC": tuple(f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies." for both in ("and/or", "and")),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("Eclipse Public License - v 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
             "subject to the following restrictions:",),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
}
#: The GNU licences: identifier, name, version and the date in the full text's heading.
GNU = (("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"))


def _add_wordings() -> None:
    """Extend the sentences and rules by the wordings above; a sentence that is known already keeps its identifier."""
    global RULES
    known = {_plain(sentence) for sentence in SENTENCES.values()}
    rules = []

    def add(name: str, sentence: str) -> bool:
        fresh = _plain(sentence) not in known
        if fresh:
            known.add(_plain(sentence))
            SENTENCES[name] = sentence
        return fresh

    for short, family, version, date in GNU:
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {family} Public License as published by the Free Software Foundation"
        kind, heading = f"{family.split()[0].lower()}-terms", f"{short}-heading"
        add(heading, f"GNU {family.upper()} PUBLIC LICENSE Version {version}, {date}")
        add(kind, f"{terms};")
        for end, wording in (("or-later", f"either version {version} of the License, or (at your option) any later version."), ("only", f"version {version} of the License.")):
            whole, tail = f"{short}-{end}-terms", f"version-{version}-{end}"
            add(tail, wording)
            whole = whole if add(whole, f"{terms}, {wording}") else "gpl-free"
            # A full text ends with a sample notice, which says nothing about later versions of this copy.
            rules[:0] = [(f"{short}-only", (heading, whole)), (f"{short}-only", (heading, kind, tail))]
            rules += [(f"{short}-{end}", (whole,)), (f"{short}-{end}", (kind, tail))]
        rules.append((f"{short}-only", (heading,)))
    wordings = [(licence, sentence) for licence, sentences in TELLING.items() for sentence in sentences]
    wordings += [(licence, f"Licensed under {name}.") for names_by_licence in (NAMES, SHORT_NAMES) for licence, names in names_by_licence.items() for name in names]
    wordings += [(licence, name) for licence, names in NAMES.items() for name in names if name.endswith("License")]
    for i, (licence, sentence) in enumerate(wordings):
        if add(f"{licence}-{i}", sentence):
            rules.append((licence, (f"{licence}-{i}",)))
    for name, tag in TAGS.items():
        add(name, tag)
    for licence in dict.fromkeys((*NAMES, *SHORT_NAMES, *TAGGED)):
        for name in dict.fromkeys((licence, *SHORT_NAMES.get(licence, ()))):
            add(f"name-{name.replace(' ', '-')}", name)
            rules[:0] = [(licence, (tag, f"name-{name.replace(' ', '-')}")) for tag in TAGS if f"name-{name.replace(' ', '-')}" in SENTENCES]
    RULES = (*(r for r in rules if len(r[1]) > 1), *RULES, *(r for r in rules if len(r[1]) == 1))


def _plain(sentence: str) -> str:
    return re.sub(NOTICE, r"notice \1", " ".join(re.findall(r"[a-z0-9]+", sentence.lower())))


_add_wordings()
#: Every known sentence holds one of these, so other texts need not be cut up.
CUES = ("licen", "software", "redistribut", "cc0 1.0", "released under", "distributed under", "available under")


def normalise(text: Column) -> Column:
    """Lower case, with one blank for each run of anything but letters and digits, and one opening for all notices."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), NOTICE, "notice $1")


def sentence_ids(text: Column, breaks: str, known: Mapping[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences between ``breaks``, in order."""
    table = F.create_map(*(x for name, sentence in known.items() for x in (normalise(F.lit(sentence)), F.lit(name))))
    return F.filter(F.transform(F.split(text, breaks, -1), lambda s: table[normalise(s)]), lambda x: x.isNotNull())


def match_rules(ids: Column, rules: Sequence[tuple[str, tuple[str, ...]]] = RULES) -> Column:
    """Licences whose identifiers follow one another in ``ids``. What one rule has used is gone for the later ones."""
    table = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(names)} ").alias("names")) for licence, names in rules))
    start = F.struct(F.array_join(F.transform(ids, lambda x: F.concat(F.lit(" "), x, F.lit(" "))), "").alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["names"])
        return F.struct(F.when(hit, F.replace(state["left"], rule["names"], F.lit("|"))).otherwise(state["left"]).alias("left"),
                        F.when(hit, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))

    return F.aggregate(table, start, apply, lambda state: F.array_distinct(state["found"]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every text: doc_id, sentence_ids, licenses (in rule order) and license, the first or null.

    A sentence ends at a stop, colon, semicolon or empty line.  Wrapped lines
    run on; since a heading may end without a stop, every line is looked up by
    itself as well.  A null or empty text has no licence.  Repeated rows are
    scanned each on their own, an empty table gives an empty result, and other
    columns are ignored.
    """
    rows = spread(docs.select("doc_id", "text"))
    lower, stop = F.lower("text"), r"(?<=[.:;!?])\s+|\n"
    cued = F.coalesce(F.greatest(*(F.contains(lower, F.lit(c)) for c in CUES)), F.lit(False))
    none = F.array().cast("array<string>")
    found = rows.select("doc_id", *(F.when(cued, sentence_ids(F.col("text"), breaks)).otherwise(none).alias(name)
                                    for name, breaks in (("wrapped", stop + r"\s*\n"), ("lines", stop))))
    return (found.select("doc_id", F.when(F.size("lines") > F.size("wrapped"), F.col("lines")).otherwise(F.col("wrapped")).alias("sentence_ids"),
                         F.when(F.size("lines") + F.size("wrapped") > 0, F.array_union(match_rules(F.col("wrapped")), match_rules(F.col("lines")))).otherwise(none).alias("licenses"))
            .withColumn("license", F.get("licenses", F.lit(0))))
