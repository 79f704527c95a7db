"""Licence scans by sentence rules.

Each known licence sentence has an identifier. A document's sentences are
normalised and looked up, and the sequence of identifiers found is matched
against rules, each an ordered list of identifiers that states a licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import text_key

# Sentence identifiers and the normalised sentences that carry them: lower case,
# runs of anything but letters and digits as one blank.
SENTENCES = {
    "apache_2": [
        "licensed under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
        "licensed under the apache license 2 0",
        "licensed under the apache license v2 0",
        "licensed under the apache 2 0 license",
        "this work is licensed under the apache license version 2 0",
        "spdx license identifier apache 2 0",
    ],
    "apache_comply": ["you may not use this file except in compliance with the license"],
    "apache_copy": [
        "you may obtain a copy of the license at http www apache org licenses license 2 0",
        "you may obtain a copy of the license at https www apache org licenses license 2 0",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "this work is licensed under the mit license",
        "spdx license identifier mit",
    ],
    "mit_grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit_notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as_is": [
        "the software is provided as is without warranty of any kind express or implied",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement",
    ],
    "isc": ["licensed under the isc license", "spdx license identifier isc"],
    "isc_grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "gpl_2": [
        "licensed under the gnu general public license version 2",
        "this work is licensed under the gnu general public license version 2",
        "spdx license identifier gpl 2 0 only",
    ],
    "gpl_3": [
        "licensed under the gnu general public license version 3",
        "this work is licensed under the gnu general public license version 3",
        "released under the gnu general public license version 3",
        "spdx license identifier gpl 3 0 only",
    ],
    "gpl_free": [f"this {what} is free software" for what in ("program", "library", "file", "software")],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v"],
    "cc_by": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc_by_sa": [
        "licensed under cc by sa 4 0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    ],
    "cc_by_nc": [
        "licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    ],
    "cc0": ["spdx license identifier cc0 1 0", "this work is dedicated to the public domain"],
    "bsd_grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ],
    "bsd_source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ],
    "bsd_binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd_name": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ],
    "reserved": ["all rights reserved"],
}

# Licence, and the identifiers that state it in this order; sentences of other
# licences may not stand between them.
RULES = [
    ("Apache-2.0", ["apache_2", "apache_comply", "apache_copy"]),
    ("Apache-2.0", ["apache_2"]),
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("MIT", ["mit"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_name"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    # The line above the terms that names the holder.
    ("BSD-3-Clause", ["reserved", "bsd_grant", "bsd_source", "bsd_binary", "bsd_name"]),
    ("BSD-2-Clause", ["reserved", "bsd_grant", "bsd_source", "bsd_binary"]),
    ("ISC", ["isc_grant"]),
    ("ISC", ["isc"]),
    ("MPL-2.0", ["mpl"]),
    ("GPL-2.0-only", ["gpl_2"]),
    ("GPL-3.0-only", ["gpl_3"]),
    ("CC-BY-4.0", ["cc_by"]),
    ("CC-BY-SA-4.0", ["cc_by_sa"]),
    ("CC-BY-NC-4.0", ["cc_by_nc"]),
    ("CC0-1.0", ["cc0"]),
    ("All rights reserved", ["reserved"]),
]

# The notices of the GNU licences, in one sentence or cut by a semicolon.
for short, full, versions in (
    ("GPL", "general", ("2", "3")),
    ("LGPL", "lesser general", ("2.1", "3")),
    ("LGPL", "library general", ("2",)),
    ("AGPL", "affero general", ("3",)),
):
    terms = f"you can redistribute it and or modify it under the terms of the gnu {full} public license as published by the free software foundation"
    key = full.replace(" ", "_")
    SENTENCES[f"{key}_terms"] = [terms]
    for version in versions:
        number = version.replace(".", " ")
        later = f"either version {number} of the license or at your option any later version"
        known = number.replace(" ", "_")
        SENTENCES |= {f"later_{known}": [later], f"{key}_later_{known}": [f"{terms} {later}"]}
        name = f"{short}-{version if '.' in version else version + '.0'}-or-later"
        RULES += [(name, ["gpl_free", f"{key}_terms", f"later_{known}"]), (name, ["gpl_free", f"{key}_later_{known}"])]

# Licences stated by name alone, beside those above.
NAMED = {
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "GPL-2.0-or-later": ["gnu general public license version 2 or later", "gnu general public license v2 0 or later"],
    "GPL-3.0-or-later": ["gnu general public license version 3 or later", "gnu general public license v3 0 or later"],
    "LGPL-2.1-only": ["gnu lesser general public license version 2 1"],
    "LGPL-2.1-or-later": ["gnu lesser general public license version 2 1 or later"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3"],
    "LGPL-3.0-or-later": ["gnu lesser general public license version 3 or later"],
    "AGPL-3.0-only": ["gnu affero general public license version 3"],
    "AGPL-3.0-or-later": ["gnu affero general public license version 3 or later"],
    "MPL-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0"],
}
for name, phrases in NAMED.items():
    key = "named_" + name.lower().replace("-", "_").replace(".", "_")
    tag = name.lower().replace("-", " ").replace(".", " ")
    SENTENCES[key] = [f"spdx license identifier {tag}", *(f"licensed under the {phrase}" for phrase in phrases)]
    RULES.append((name, [key]))

# Ways to say "licensed under the", and a pointer to the full text, in normalised sentences.
SAID = r"^(?:(?:this|the) (?:project|software|program|library|package|code|file|repository) is )?(?:licensed|released|distributed|available|made available) under "
POINTER = r" see (?:the )?(?:licen[sc]e|copying)(?: \w+){0,3} for (?:more |full |further )?(?:details|information)$"

# The holder's name in the third clause of the BSD licence.
HOLDER = r"^neither the names? of .+ nor the names of (?:its|their|the) "
# Several licences in one tag.
TAG = r"SPDX-License-Identifier:?"
TAG_PARTS = rf"[^\n]*{TAG}|\s+(?:OR|AND)\s+|[()\n]"

# A sentence ends at an empty line, at a colon, a semicolon or a sentence mark
# before white space (unless it ends a company's name), and where a line ends with one. Marks at the start of
# comment lines, list numbers and letters are no part of it.
SENTENCE_END = r"(?=[.!?:;])(?<!SPDX-License-Identifier|\b(?:Inc|Ltd|Corp|Co))[.!?:;]+[\"')\]]*(?=\s|$)|\n\s*(?:(?://|#|\*|;|--)+[ \t]*)?\n"
# A licence sentence may follow a line that ends without a mark.
STARTS = r"\n(?=[^\p{L}\n]*(?:[Ll]icen[sc]ed under|[Rr]eleased under|This (?:work|project|software|library|file|Source Code Form) is|All rights|SPDX-|Permission (?:is|to)|Redistribution|This program is))"
LIST_MARK = r"^(?:\s|//|[#*;/-]|\(?[0-9a-z][.)]\s)+"


def normalised(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(sentence, LIST_MARK, "")), "[^\\p{L}\\p{N}]+", " "))
    plain = F.regexp_replace(F.regexp_replace(plain, SAID, "licensed under "), POINTER, "")
    return F.regexp_replace(plain, HOLDER, "neither the name of the copyright holder nor the names of its ")


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with ``licenses``, the names found, sorted, and ``sentences``.

    ``sentences`` lists (nth, known): the licence sentences in order, with
    their place among the document's sentences. Of rules that start at the same
    sentence the longest holds. Null and empty texts have none; repeated rows
    are scanned each; other columns are not read.
    """
    names_of = {re.sub(SAID, "licensed under ", s): name for name, texts in SENTENCES.items() for s in texts}
    by_text = F.create_map(*[F.lit(x) for pair in names_of.items() for x in pair])
    # Only a text, and of it a sentence, with a word that every licence sentence has one of is looked up.
    hint = r"(?i)licen[sc]e|reserved|permission is|permission notice|provided|warranty|free software|redistribut|neither the name|public domain"
    whole = F.when(F.col(text).rlike(hint), F.regexp_replace(text, STARTS, "\n\n")).otherwise(F.lit(""))
    places = F.transform(F.split(whole, SENTENCE_END), lambda s, i: F.struct(i.alias("nth"), s.alias("raw")))
    tags = lambda p: F.transform(
        F.split(p["raw"], TAG_PARTS), lambda name: F.struct(p["nth"].alias("nth"), F.concat(F.lit("spdx license identifier "), name).alias("raw"))
    )
    likely = F.flatten(
        F.transform(F.filter(places, lambda p: p["raw"].rlike(hint)), lambda p: F.when(p["raw"].rlike(TAG), tags(p)).otherwise(F.array(p)))
    )
    found = F.filter(
        F.transform(likely, lambda p: F.struct(p["nth"].alias("nth"), F.try_element_at(by_text, normalised(p["raw"])).alias("known"))),
        lambda p: p["known"].isNotNull(),
    )
    # Identifiers joined by blanks, with a rule matched at each place where it starts.
    line = F.concat(F.lit(" "), F.array_join(F.transform("sentences", lambda p: p["known"]), " "), F.lit(" "))
    names = []
    for name, rule in RULES:
        longer = [r for _, r in RULES if r[: len(rule)] == rule and len(r) > len(rule)]
        but = "".join(f"(?! {' '.join(r[len(rule):])} )" for r in longer)
        names.append(F.when(F.col("line").rlike(f" {' '.join(rule)}{but}(?= )"), F.lit(name)))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), found.alias("sentences"))
        .withColumn("line", line)
        .select("doc_id", "text_key", F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))).alias("licenses"), "sentences")
    )
