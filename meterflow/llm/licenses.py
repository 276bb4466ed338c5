"""Recognise licences by their sentences.

Texts are cut into sentences, each normalised to lower-case words, and known
licence sentences are replaced by identifiers. A licence is found where its
rule, an ordered list of identifiers, occurs in the text's sequence with no
other sentence between, as that could be a further condition. All of it is plain SQL expressions over each
row, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences without versions, as notices write them, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
}

#: Names and versions of licences that notices give with a version, by the start of the SPDX identifier.
VERSIONED_NAMES = {
    "Apache": (["Apache License", "Apache Software License", "Apache Public License", "Apache"], ["2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    "GPL": (["GNU General Public License", "General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "BSL": (["Boost Software License"], ["1.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "AGPL": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
} | {
    f"CC-{short}": ([f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}", f"Creative Commons {long} License"], ["1.0", "2.0", "2.5", "3.0", "4.0"])
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}

#: How a normalised notice introduces a licence's name.
_INTRODUCTION = (
    "^(?:(?:this|the) (?:[a-z0-9]+ ){1,6}(?:is|are) (?:made )?)?"
    "(?:(?:licen[cs]ed|released|distributed|available|published) under (?:the terms of )?|subject to the terms of )(?:the |an? )?"
)

#: Sentences of full licence texts, by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-no-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "bsd-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-credit": "This product includes software developed by",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "zlib-origin": "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
    "zlib-credit": "If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.",
    "zlib-altered": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    "zlib-notice": "This notice may not be removed or altered from any source distribution.",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "unlicense-grant": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "epl-1-title": "Eclipse Public License - v 1.0",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "epl-agreement": 'The accompanying program is provided under the terms of this Eclipse Public License ("Agreement").',
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-compliance": "You may not use this file except in compliance with the License.",
    "all-rights": "All rights reserved.",
}

#: The notices of the GNU licences, from where they no longer name the program.
GNU_NOTICES = {
    f"{spdx}-{version}-or-later": [
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation{sign} either version {number} of the License, or (at your option) any later version."
        for name in VERSIONED_NAMES[spdx][0] if name.startswith("GNU") and name.endswith("License")
        for number in {version, version.removesuffix(".0")}
        for sign in ",;"
    ]
    for spdx in ("GPL", "LGPL", "AGPL")
    for version in VERSIONED_NAMES[spdx][1]
}

#: Ordered sentence identifiers that make up each licence, beside the one-sentence notices.
RULES = {
    "MIT": [["mit-grant", "mit-notice", "mit-no-warranty"]],
    "BSD-2-Clause": [["bsd-terms", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-terms", "bsd-source", "bsd-binary", "bsd-name"]],
    "BSD-4-Clause": [["bsd-terms", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-credit", "bsd-name"]],
    "Zlib": [["zlib-grant", "zlib-origin", "zlib-credit", "zlib-altered", "zlib-notice"]],
    "BSL-1.0": [["boost-grant"]],
    "Unlicense": [["unlicense-domain", "unlicense-grant"]],
    "EPL-1.0": [["epl-1-title", "epl-agreement"]],
    "EPL-2.0": [["epl-2-title", "epl-agreement"]],
    "CC0-1.0": [["cc0-waiver"]],
    "ISC": [["isc-grant"], ["isc-grant-and"]],
    "Apache-2.0": [["notice:Apache-2.0", "apache-compliance"]],
    "All-Rights-Reserved": [["all-rights"]],
}

#: Every known sentence has one of these words, so texts without them need no further look.
ANCHORS = (
    r"(?i)licen[cs]|permission|redistribut|warrant|rights reserved|waived\W+all\W+copyright|misrepresented|acknowledge?ment"
    r"|source\W+distribution|includes\W+software|public\W+domain|compiled\W+binary|(?:released|distributed|available|published)\W+under|subject\W+to\W+the\W+terms"
)

#: The point of "v. 2.0" and the semicolons of ";; comments" end no sentence.
_SENTENCE_END = r"(?:(?<=[.:!?])(?<!\b[vV]\.)|(?<=[^\s;];))\s+|(?<=:)\s*\d\.\s+"
_PARAGRAPH_END = rf"{_SENTENCE_END}|\n[^A-Za-z0-9\n]*\n"
_LINE_END = rf"{_SENTENCE_END}|[\r\n]+"
#: What a list puts before a sentence.
_NUMBERING = r"^(?:\d|[a-z]) (?=[a-z]{2})"
#: The number of a list's entry alone, cut off by its own point, or nothing at all.
_ONLY_NUMBERING = r"^(?:\d{1,3}|[a-z])?$"
#: Where licence texts name their holder or work, and what the known sentences have there.
_OWN_NAMES = {
    "^neither the names? of .+ nor the names of (?:its|their) contributors": "neither the name of the copyright holder nor the names of its contributors",
    "^this product includes software developed by .*": "this product includes software developed by",
    "^to the extent possible under law .+ waived all copyright and related or neighbou?ring rights to .+": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
}
#: Stands for a sentence that no licence is known to have.
_OTHER = "?"
_LATER = "(?: of the license)?(?: or| and)? (?:at your option )?(?:any )?(?:later|newer)"

_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?\)*"
_SPDX_TAG = rf"SPDX-License-Identifier:\s*({_SPDX_ID}(?:\s+(?:AND|OR|WITH)\s+{_SPDX_ID})*)"


def normalised(sentence: str) -> str:
    """Lower-case words and numbers with single blanks between."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def sentences_of(text: str) -> list[str]:
    """The normalised sentences of a licence text, cut as those of documents are."""
    return [s for s in map(normalised, re.split(_SENTENCE_END, text)) if s]


def known_sentences() -> dict[str, str]:
    """Identifier of each known normalised sentence; those of a text with several are numbered."""
    known: dict[str, str] = {}
    texts = list(SENTENCES.items()) + [(f"{spdx}-notice", text) for spdx, options in GNU_NOTICES.items() for text in options]
    for key, text in texts:
        parts = sentences_of(text)
        for n, part in enumerate(parts, 1):
            known.setdefault(part, key if len(parts) == 1 else f"{key}-{n}")
    return known


def rules() -> list[tuple[str, list[str]]]:
    """Licence and identifiers of each rule, the longest first."""
    known = known_sentences()
    found = [(name, [i for key in keys for i in ([known[s] for s in sentences_of(SENTENCES[key])] if key in SENTENCES else [key])]) for name, options in RULES.items() for keys in options]
    found += [(spdx, [known[s] for s in sentences_of(text)]) for spdx, options in GNU_NOTICES.items() for text in options]
    unique = {tuple(ids): name for name, ids in found}
    return sorted(((name, list(ids)) for ids, name in unique.items()), key=lambda r: -len(r[1]))


def longer_rules() -> dict[str, list[str]]:
    """For each licence whose rule begins others, the licences of these."""
    found: dict[str, set[str]] = {}
    for name, ids in rules():
        longer = {other for other, more in rules() if other != name and more[: len(ids)] == ids}
        found.setdefault(name, set()).update(longer)
    return {name: sorted(longer) for name, longer in found.items() if longer}


def name_spellings() -> dict[str, str]:
    """SPDX identifier of each normalised spelling of a licence's name and version, without the word "version"."""
    out = {normalised(name): spdx for spdx, names in NAMES.items() for name in names}
    for start, (names, versions) in VERSIONED_NAMES.items():
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                out |= {normalised(form): f"{start}-{version}" for name in names for form in (f"{name} {number}", f"{number} of the {name}")}
    return out


def _text_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in pairs.items() for x in pair))


def _noticed(sentence: Column) -> Column:
    """``notice:`` and each licence that a sentence names right after its introduction.

    Names may be joined by "or" or "and"; after "either of", all that the
    sentence names count, as such lists give links between them.
    """
    spellings = name_spellings()
    names = "|".join(sorted([*spellings, "mit"], key=lambda s: (-len(s), s))).replace("license", "licen[cs]e")
    sentence = F.regexp_replace(sentence, r" ?(?:version|v) ?(?=\d)", " ")
    one = f"(?:{names})(?:{_LATER})?(?= |$)"
    listed = F.regexp_extract_all(sentence, F.lit(rf"(?:^notice|(?!^)\G (?:and or|or|and)(?: under)?)(?: the| an?)? ({one})"), F.lit(1))
    either = F.regexp_extract_all(sentence, F.lit(rf"(?<= )({one})"), F.lit(1))

    def notice(found: Column) -> Column:
        name = F.replace(F.regexp_extract(found, f"^({names})(?: |$)", 1), F.lit("licence"), F.lit("license"))
        spdx = F.try_element_at(_text_map(spellings | {"mit": "MIT"}), name)
        later = spdx.rlike("GPL") & found.rlike(f"{_LATER}$")
        return F.concat(F.lit("notice:"), spdx, F.when(later, "-or-later").otherwise(""))

    return F.array_distinct(F.transform(F.when(sentence.startswith("notice either of "), either).otherwise(listed), notice))


def sentence_ids(text: Column, ends: str) -> Column:
    """Identifiers of a text's sentences, in order, ``?`` being any unknown one; sentences end where ``ends`` matches."""
    known = _text_map(known_sentences())
    plain = F.transform(F.split(text, ends), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    short = F.transform(F.filter(plain, lambda s: ~s.rlike(_ONLY_NUMBERING)), lambda s: F.regexp_replace(F.regexp_replace(s, _NUMBERING, ""), _INTRODUCTION, "notice "))

    def ids(sentence: Column) -> Column:
        own = functools.reduce(lambda s, names: F.regexp_replace(s, *names), _OWN_NAMES.items(), sentence)
        one = F.array(F.coalesce(F.try_element_at(known, own), F.lit(_OTHER)))
        notices = F.when(sentence.startswith("notice "), _noticed(sentence))
        return F.when(F.size(notices) > 0, notices).otherwise(one)

    return F.flatten(F.transform(short, ids))


def tagged_ids(text: Column) -> Column:
    """``notice:`` and each licence that the SPDX tags of a text name; exceptions after WITH are left out."""
    spelled = _text_map({spdx.lower(): spdx for spdx in [*name_spellings().values(), *RULES]})
    plain = F.transform(F.regexp_extract_all(text, F.lit(_SPDX_TAG), F.lit(1)), lambda e: F.regexp_replace(e, r"\s+WITH\s+[^\s()]+|[()]", ""))
    names = F.flatten(F.transform(plain, lambda e: F.split(e, r"\s+(?:AND|OR)\s+")))
    names = F.filter(names, lambda n: ~n.isin("NONE", "NOASSERTION"))
    names = F.transform(names, lambda n: F.regexp_replace(F.coalesce(F.try_element_at(spelled, F.lower(n)), n), r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"))
    return F.transform(names, lambda n: F.concat(F.lit("notice:"), n))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses`` (SPDX identifiers, sorted, without repeats).

    Sentences are taken across line breaks, as in wrapped licence texts, also
    with an end at each blank line, as in headers after a copyright line, and
    line by line, as in notices after text without a full stop. What SPDX tags
    name comes after the sentences. Where a longer rule holds, rules that are
    its beginning are left out. Null and empty texts have no licences. Columns
    with the names of results are replaced.
    """
    text = F.when(F.col("text").rlike(ANCHORS), F.col("text")).otherwise("")
    # "GPLv2+" loses its sign when words are compared
    spelled = F.regexp_replace(text, r"(?<=\d)\+(?![\w+])", " or later")
    row = F.struct(*docs.columns).alias("row")
    cuts = {"wrapped": _SENTENCE_END, "paragraphs": _PARAGRAPH_END, "lines": _LINE_END}
    sequences = [sentence_ids(spelled, ends).alias(f"all_{name}") for name, ends in cuts.items()]
    known = [F.filter(f"all_{name}", lambda i: i != _OTHER).alias(name) for name in cuts]
    found = docs.select(row, tagged_ids(text).alias("tags"), *sequences).select("*", *known)
    table = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(parts)} ").alias("ids")) for name, parts in rules()))

    def licences_of(ids: str) -> Column:
        """Licences of a sequence; what a longer rule has matched is taken out before shorter ones are tried."""
        state = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("names"))

        def try_rule(state: Column, rule: Column) -> Column:
            return F.when(
                F.contains(state["left"], rule["ids"]),
                F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"), F.array_append(state["names"], rule["name"]).alias("names")),
            ).otherwise(state)

        return F.when(F.size(ids) > 0, F.aggregate(table, state, try_rule, lambda s: s["names"])).otherwise(F.array().cast("array<string>"))

    notices = F.filter(F.concat("tags", *cuts), lambda i: i.startswith("notice:"))
    found = found.withColumn("by_cut", F.array(*(licences_of(f"all_{name}") for name in cuts)))
    longer = F.create_map(*(x for name, others in longer_rules().items() for x in (F.lit(name), F.array(*map(F.lit, others)))))

    def is_beginning(name: Column) -> Column:
        """Whether a cut that keeps more of the text's sentences whole has found a longer rule instead."""
        return F.exists("by_cut", lambda names: F.coalesce(F.arrays_overlap(names, F.try_element_at(longer, name)), F.lit(False)) & ~F.array_contains(names, name))

    texts = F.filter(F.flatten("by_cut"), lambda name: ~is_beginning(name))
    names = F.array_distinct(F.concat(F.transform(notices, lambda i: F.substring(i, len("notice:") + 1, 1000)), texts))
    sentences = F.when(F.size("lines") >= F.greatest(F.size("paragraphs"), F.size("wrapped")), F.col("lines"))
    sentences = sentences.when(F.size("paragraphs") >= F.size("wrapped"), F.col("paragraphs")).otherwise(F.col("wrapped"))
    named = found.select("row", names.alias("names"), F.concat(sentences, "tags").alias("ids"))
    # a notice cut at a line's end may have lost its "or later"
    whole = F.array_sort(F.filter("names", lambda n: ~F.array_contains("names", F.concat(n, F.lit("-or-later")))))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("licenses", "license_sentences")]
    return named.select(*own, whole.alias("licenses"), F.col("ids").alias("license_sentences"))
