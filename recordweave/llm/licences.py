"""Finding licences by the digest of their canonical text, as built-in SQL functions only.

Case, punctuation, white space, copyright lines and spellings that mean the same
are made alike, so that a licence has one digest however it was typeset.  Whole
texts, single lines, SPDX identifiers and the notices of the GNU and Mozilla
licences, which run over several lines, are looked up among the digests of known
licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.tables import read

# Spellings that count as the same word.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
              "copyright owner": "copyright holder", "non commercial": "noncommercial", "per cent": "percent",
              "organisation": "organization", "merchantibility": "merchantability", "acknowledgement": "acknowledgment",
              "https": "http", "whilst": "while", "favour": "favor", "judgement": "judgment", "fulfil": "fulfill"}

# Known licences and notices: SPDX identifier and text, without copyright lines.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Full texts by SPDX identifier; what follows the first "." after it in a file's name tells variants apart.
TEXTS = Path(__file__).with_name("licence_texts")
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Names by which one-line notices call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal License"],
}
for _code, _name, _versions in (("GPL", "General", "23"), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", "3")):
    for _version in _versions:
        NAMES[f"{_code}-{_version if '.' in _version else _version + '.0'}-only"] = [
            f"GNU {_name} Public License, version {_version}", f"GNU {_name} Public License v{_version}", f"GNU {_code} v{_version}",
            f"{_code}v{_version}", f"{_code} v{_version}", f"{_code} version {_version}"]
for _code, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NAMES[f"CC-{_code}-4.0"] = [f"CC {_code} 4.0", f"CC {_code} 4.0 License", f"Creative Commons {_name} 4.0 International License",
                                f"Creative Commons {_name} 4.0 International", f"Creative Commons {_name} 4.0 License"]
STATEMENTS = [f"{subject}{verb} under {terms}{{}}" for verb in ("licensed", "released", "distributed", "available")
              for subject in ("", *(f"{x} is " for x in ("this work", "this project", "this software", "this file", "this code", "this program", "this document")))
              for terms in ("", "the ", "the terms of the ")]

# Identifiers that SPDX lines name as they are; the older GNU ones without "only" mean the same.
IDENTIFIERS = [*NAMES, "0BSD", "AFL-3.0", "Artistic-2.0", "BSL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-1.0-only", "LGPL-2.0-only", "MPL-1.1",
               "MIT-0", "OFL-1.1", "PostgreSQL", "Python-2.0", "Unlicense", "WTFPL", "Zlib",
               *[f"CC-{x}-{v}" for x in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("2.0", "2.5", "3.0")]]
SPDX = "SPDX-License-Identifier: "

# Notices over several lines, whatever marks the lines as comments.
GAP = r"[^\p{L}\p{N}]+"
PASSAGE = ("(?i)" + GAP.join(("under", "the", "terms", "of", "the", "GNU", f"(?:(?:Lesser|Library|Affero){GAP})?General", "Public", "License", "as", "published",
                             "by", "the", "Free", "Software", "Foundation", f"(?:either{GAP})?version", r"\d(?:\.\d)?", "of", "the", "License"))
           + f"(?:{GAP}or{GAP}(?:{GAP.join(('at', 'your', 'option'))}{GAP})?any{GAP}later{GAP}version)?"
           + "|" + GAP.join(("subject", "to", "the", "terms", "of", "the", "Mozilla", "Public", "License", "v", r"\d\.\d")))


def known_licences() -> list[tuple[str, str]]:
    """SPDX identifier and text of all known licences and notices."""
    found = list(KNOWN)
    for path in sorted(TEXTS.glob("*.txt")):
        text, name = path.read_text(encoding="utf-8"), path.stem.removesuffix(".variant")
        found.append((name, text))
        if END_OF_TERMS in text:
            terms = text[:text.index(END_OF_TERMS)]
            found += [(name, terms), (name, terms + END_OF_TERMS)]
    found += [(licence, statement.format(name)) for licence, names in NAMES.items() for name in names for statement in STATEMENTS]
    found.append(("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'))
    found.append(("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"))
    for name in IDENTIFIERS:
        found.append((name, SPDX + name))
        if name.endswith("-only"):
            later = name.removesuffix("only") + "or-later"
            found += [(name, SPDX + name.removesuffix("-only")), (later, SPDX + later)]
    for code, kind, versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
        for version in versions:
            name = f"{code}-{version if '.' in version else version + '.0'}"
            for either in ("", "either "):
                notice = (f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation; "
                          f"{either}version {version} of the License")
                found += [(f"{name}-only", notice), (f"{name}-or-later", f"{notice}, or (at your option) any later version"),
                          (f"{name}-or-later", f"{notice}, or any later version")]
    return found


def digest(text: Column) -> Column:
    """The digest of the canonical form of ``text``; null if nothing is left of it."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|©|\(c\))[^\n]*$|^[^\S\n]*(?:the )?(?:mit|isc|(?:new |modified |simplified )?bsd(?: [23]-clause)?|[23]-clause bsd) license[^\S\n]*$|^[^\S\n]*all rights reserved\.?[^\S\n]*$", " ")
    plain = F.regexp_replace(plain, r"(\d)\+", "$1 or later")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, common in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(f" {spelling.replace(' ', '  ')} "), F.lit(f" {common.replace(' ', '  ')} "))
    # Licences of the BSD family name their owner here.
    plain = F.regexp_replace(plain, r"(neither  the  names?  of|software  is  provided  by|in  no  event  shall) .{1,200}? (nor  the  names  of|as  is|be  liable) ", "$1 $2 ")
    plain = F.replace(plain, F.lit(" "), F.lit(""))
    return F.when(plain != "", F.sha2(plain, 256))


def licence_scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_licence, notices`` for every ``doc_id`` of ``docs`` (``doc_id``, ``text``).

    ``text_licence`` names the licence that the whole text is, ``notices`` the
    licences that single lines or standard notices in it state, sorted.  ``known`` holds ``licence``
    and ``text``; of two licences with one canonical text the first by name
    counts.  Null and blank texts have neither; repeated rows give one row.

    ``known`` is sent to every task: it is a catalogue of licences, whose size
    doesn't depend on ``docs``.  So a line that very many documents hold stays
    where it is.
    """
    names = known.select(digest(F.col("text")).alias("known"), "licence").dropna().groupBy("known").agg(F.min("licence").alias("licence"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("(?i)licen[cs]e|(?:released|distributed|available) under "))
    # An SPDX line may combine several licences.
    stated = F.flatten(F.transform(lines, lambda x: F.when(x.rlike(f"(?i){SPDX}"), F.transform(
        F.split(F.regexp_replace(x, f"(?i)^.*{SPDX}", ""), r"(?i)\s(?:or|and|with)\s"), lambda y: F.concat(F.lit(SPDX), y))).otherwise(F.array(x))))
    lines = F.concat(stated, F.regexp_extract_all("text", F.lit(PASSAGE), F.lit(0)))
    notices = F.array_distinct(F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), digest(x).alias("digest"))))
    whole = F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("text")).alias("digest")))
    looked_up = (docs.select("doc_id", F.explode(F.concat(whole, F.coalesce(notices, F.array()))).alias("part"))
                 .select("doc_id", "part.*").join(F.broadcast(names), F.col("digest") == F.col("known"), "left"))
    return looked_up.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """The licences that every document is or names."""
    return licence_scan(read(spark, location, "documents"), spark.createDataFrame(known_licences(), "licence string, text string"))
