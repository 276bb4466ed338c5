"""Published licence texts and notices of several licences are recognised as what they are."""

from meterflow.llm import licenses
from tests.llm.rows import documents

BSD = "Copyright (c) 1993 Us. All rights reserved.\n\n{bsd-terms}\n\n1. {bsd-source}\n2. {bsd-binary}\n{more}4. {bsd-name}"
ADVERTISING = "3. All advertising materials mentioning features or use of this software\n   must display the following acknowledgement:\n   This product includes software developed by the University and its contributors.\n"
ZLIB = """This software is provided 'as-is', without any express or implied
warranty.  In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software. If you use this software
   in a product, an acknowledgment in the product documentation would be
   appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.

For more information, please refer to <https://unlicense.org>
"""
BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software, and to prepare derivative works of the
Software, and to permit third-parties to whom the Software is furnished to
do so, all subject to the following:
"""
EPL = """Eclipse Public License - v 2.0

    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE
    PUBLIC LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION
    OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.
"""
EITHER = """Licensed under either of

 * Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)
 * MIT license (LICENSE-MIT or http://opensource.org/licenses/MIT)

at your option.
"""


def test_licences(spark):
    known = licenses.SENTENCES
    texts = {
        BSD.format(more=ADVERTISING, **known): ["All-Rights-Reserved", "BSD-4-Clause"],
        BSD.format(more="", **known): ["All-Rights-Reserved", "BSD-3-Clause"],
        ZLIB: ["Zlib"],
        UNLICENSE: ["Unlicense"],
        BOOST: ["BSL-1.0"],
        EPL: ["EPL-2.0"],
        EITHER: ["Apache-2.0", "MIT"],
        "Licensed under the MIT License or the Apache License 2.0.": ["Apache-2.0", "MIT"],
        "Released under the GPL version 2 or later and the MPL 1.1.": ["GPL-2.0-or-later", "MPL-1.1"],
        "Licensed under the MIT License, which the GPL 3 text does not replace.": ["MIT"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at": ["EPL-2.0"],
        "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to Harbour Notes.": ["CC0-1.0"],
    }
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(documents(spark, list(texts))).collect()}
    assert got == dict(enumerate(texts.values()))


def test_a_further_condition_is_not_the_plain_licence(spark):
    known = licenses.SENTENCES
    ban = "The Software shall be used for Good, not Evil."
    changed = [
        f"{known['mit-grant']} {known['mit-notice']} {ban} {known['mit-no-warranty']}",
        "{bsd-terms} {bsd-source} It may not be used in ships. {bsd-binary}".format(**known),
    ]
    docs = documents(spark, changed).withColumnRenamed("found", "licenses")
    found = licenses.find_licenses(docs)
    assert found.columns.count("licenses") == 1
    assert [r.licenses for r in found.collect()] == [[], []]
