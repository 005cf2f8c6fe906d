"""Recognising licences by their sentences.

Known sentences of licence texts and notices are numbered. A document is cut
into sentences, which are normalised and looked up; the documents' sequences of
known sentences are then matched against rules, each an ordered list of
sentences that together state a licence. Everything is DataFrame operations:
sentences that aren't known drop out at the lookup, before any shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts by name, as published.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl-free": "This program is free software",
    "gpl-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "says-mit": "Released under the MIT License",
    "says-apache": "Licensed under the Apache License, Version 2.0",
    "says-gpl-2": "This work is licensed under the GNU General Public License, version 2",
    "says-gpl-2.0": "This work is licensed under the GNU General Public License, version 2.0",
    "says-gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "says-gpl-3.0": "This work is licensed under the GNU General Public License, version 3.0",
    "says-cc-by": "Licensed under CC BY 4.0",
    "says-cc-by-sa": "Licensed under CC BY-SA 4.0",
    "says-cc-by-nc": "Licensed under CC BY-NC 4.0",
}

#: Names that a notice ("licensed under ...", "released under the terms of ...") gives licences.
NOTICES = {
    "MIT": ["MIT License", "MIT Licence", "MIT", "Expat License"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache License, Version 2.0 (the \"License\")"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPLv2"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["Unlicense"],
    **{
        f"CC-{short.replace(' ', '-')}-4.0": [f"CC {short} 4.0", f"Creative Commons {long} 4.0 International License", f"Creative Commons {long} 4.0 International"]
        for short, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]
    },
    **{
        f"{short}-{version}": [
            name.format(v)
            for v in dict.fromkeys([version, version.removesuffix(".0")])
            for name in (f"GNU {long} General Public License, version {{}}", f"GNU {long} General Public License v{{}}", f"GNU {short} version {{}}", f"GNU {short} v{{}}", f"{short} version {{}}", f"{short}v{{}}", f"{short}-{{}}", f"{short} {{}}")
        ]
        for short, long, version in [
            ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0")
        ]
    },
}

#: Titles and sentences that each state a licence alone.
STATEMENTS = {
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: The GNU licences' notice: a colon or semicolon may cut it before the version.
GNU = [("gpl", "GPL", "", ["2", "3"]), ("lgpl", "LGPL", "Lesser ", ["2.1", "3"]), ("agpl", "AGPL", "Affero ", ["3"])]
LATER = "either version {} of the License, or (at your option) any later version"

#: Licences by the sentences that state them, in this order; other known sentences may stand between.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["says-mit"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("Apache-2.0", ["says-apache"]),
    ("GPL-2.0", ["says-gpl-2"]),
    ("GPL-2.0", ["says-gpl-2.0"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2"]),
    ("GPL-3.0", ["says-gpl-3"]),
    ("GPL-3.0", ["says-gpl-3.0"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3"]),
    ("CC-BY-4.0", ["says-cc-by"]),
    ("CC-BY-SA-4.0", ["says-cc-by-sa"]),
    ("CC-BY-NC-4.0", ["says-cc-by-nc"]),
]

#: How a notice ends that also allows later versions.
OR_LATER = ["or later", "or any later version", "or (at your option) any later version", "or newer"]
for licence in [name for name in NOTICES if "GPL" in name]:
    NOTICES[f"{licence}-or-later"] = [f"{name} {later}" for name in NOTICES[licence] for later in OR_LATER]
    NOTICES[licence] += [f"{licence}-only"]

for licence, names in NOTICES.items():
    SENTENCES |= {f"notice-{licence}-{i}": f"Licensed under the {name}" for i, name in enumerate(names)}
    RULES += [(licence, [f"notice-{licence}-{i}"]) for i in range(len(names))]
for licence, sentences in STATEMENTS.items():
    SENTENCES |= {f"states-{licence}-{i}": sentence for i, sentence in enumerate(sentences)}
    RULES += [(licence, [f"states-{licence}-{i}"]) for i in range(len(sentences))]
for key, short, long, versions in GNU:
    grant = f"you can redistribute it and/or modify it under the terms of the GNU {long}General Public License as published by the Free Software Foundation"
    SENTENCES[f"{key}-grant"] = grant
    for version in versions:
        later = f"{short}-{version if '.' in version else version + '.0'}-or-later"
        SENTENCES |= {f"{key}-{version}": f"{grant}, {LATER.format(version)}", f"later-{version}": LATER.format(version)}
        RULES += [(later, [f"{key}-{version}"]), (later, [f"{key}-grant", f"later-{version}"])]
SENTENCES |= {"gnu-example": "How to Apply These Terms to Your New Programs", "gnu-example-library": "How to Apply These Terms to Your New Libraries"}

#: Longer rules that say more than a shorter one also found.
REFINES = {"BSD-3-Clause": "BSD-2-Clause"}


#: Wordings that vary, in normalised sentences, and the one they are looked up by.
WORDINGS = [
    (r"^spdx license identifier ", "licensed under "),
    (r"^(?:(?:this|the) (?:[a-z0-9]+ ){1,6}?(?:is|are) )?(?:licensed|released|distributed|published|provided|(?:made )?available) "
     r"under (?:the )?(?:terms (?:and conditions )?of )?(?:either (?:of )?)?(?:the )?(.*?)(?: (?:see|which) .*| at your option)?$", "licensed under $1"),
    (r"^neither the names? of .+ nor the names of (?:its|any|their) contributors may", "neither the name of the copyright holder nor the names of its contributors may"),
]


def normalised(sentence: str) -> str:
    text = " ".join(re.findall("[a-z0-9]+", sentence.lower()))
    for pattern, wording in WORDINGS:
        text = re.sub(pattern, wording.replace("$1", r"\1"), text)
    return text


def _worded(sentence: Column) -> Column:
    for pattern, wording in WORDINGS:
        sentence = F.regexp_replace(sentence, pattern, wording)
    return sentence


def _choices(sentence: Column) -> Column:
    """The notices that one under several licences ("licensed under MIT or Apache 2.0") stands for."""
    start = "licensed under "
    names = F.split(F.substring(sentence, len(start) + 1, 1 << 30), r" (?:or|and) (?:the )?(?!(?:at your option )?(?:any )?(?:later|newer))")
    return F.when(sentence.startswith(start), F.transform(names, lambda name: F.concat(F.lit(start), name))).otherwise(F.array(sentence))


def _sentences(text: Column, end: str) -> Column:
    """Normalised sentences of a text; a sentence ends where ``end`` matches."""
    marked = F.regexp_replace(F.lower(text), end, "\n")
    return F.split(F.regexp_replace(marked, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*")


def scan_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (sorted) and ``sentences`` (names, in order) of documents that hold known sentences.

    Sentences may be wrapped over several lines or be lines without a final
    stop, so texts are read both ways. Documents without a known sentence,
    empty and NULL ones among them, have no row; known sentences that complete
    no rule give a row without licences.
    """
    known = documents.sparkSession.createDataFrame(
        list({normalised(s): name for name, s in reversed(SENTENCES.items())}.items()), "sentence string, name string"
    )
    # The colon of an identifier line belongs to its sentence.
    stop = r"(?<!spdx-license-identifier)[.;:!?]+(?=\s|$)|^[\s*#/>-]+"
    found = []
    for end in (stop + r"|\n\s*\n", stop + r"|\n"):
        # Single line breaks left by the first reading become spaces within their sentence.
        text = F.regexp_replace("text", r"(?<!\n)\n(?!\s*\n)", " ") if end.endswith(r"\n\s*\n") else F.col("text")
        read = documents.select("doc_id", F.posexplode(_sentences(text, end)).alias("place", "sentence"))
        found.append(
            read.withColumn("sentence", F.explode(_choices(_worded(F.trim("sentence"))))).join(F.broadcast(known), "sentence")
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("hits"))
            .select("doc_id", F.col("hits.name").alias("sentences"))
        )
    listed = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    # The notice that a GNU licence's text gives as an example says nothing about the document.
    listed = F.regexp_replace(listed, r"( gnu-example\S*)(?: gpl-free)?(?: l?a?gpl-\S+)(?: later-\S+)?", "$1")
    # Each atomic group takes the first place of its sentence for good, so one walk over the list decides a rule.
    in_order = lambda names: "^" + "".join(f"(?>.*? {re.escape(name)}(?= ))" for name in names)
    patterns = [(licence, in_order(names)) for licence, names in RULES if len(names) > 1]
    for stated in dict.fromkeys(licence for licence, names in RULES if len(names) == 1):
        alone = "|".join(re.escape(names[0]) for licence, names in RULES if licence == stated and len(names) == 1)
        patterns.append((stated, f" (?:{alone}) "))
    licences = F.array_compact(F.array(*[F.when(listed.rlike(pattern), licence) for licence, pattern in patterns]))
    for longer, shorter in REFINES.items():
        licences = F.when(F.array_contains(licences, longer), F.array_remove(licences, shorter)).otherwise(licences)
    return (
        found[0].union(found[1])
        .select("doc_id", "sentences", licences.alias("licences"))
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("licences")))).alias("licences"),
            F.max_by("sentences", F.struct(F.size("sentences"), F.col("sentences"))).alias("sentences"),
        )
    )
