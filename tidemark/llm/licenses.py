"""Licence recognition by sentences.

Texts are normalised and cut where sentences may end, and known licence sentences are
looked up among the pieces, however their lines are wrapped.  The identifiers found, in
text order, are then matched against ordered rules: a licence is named where its whole
sequence of identifiers occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Normalised sentence (lower case, runs of other characters than letters and digits as
# one space) and its identifier.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including "
    "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to "
    "the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not "
    "limited to the warranties of merchantability fitness for a particular purpose and "
    "noninfringement": "as-is",
    "licensed under the apache license version 2 0": "apache-2-notice",
    "licensed under the apache license version 2 0 the license": "apache-2-header",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 3 of the license "
    "or at your option any later version": "gpl-3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 2 of the license "
    "or at your option any later version": "gpl-2-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "affero general public license as published by the free software foundation either version 3 of the "
    "license or at your option any later version": "agpl-3-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation either version 2 1 of the "
    "license or at your option any later version": "lgpl-2-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation either version 3 of the "
    "license or at your option any later version": "lgpl-3-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "lesser general public license as published by the free software foundation either version 3 of the "
    "license or at your option any later version": "lgpl-3-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-header",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all "
    "copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted": "0bsd-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-domain",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source "
    "code form or as a compiled binary for any purpose commercial or non commercial and by any "
    "means": "unlicense-grant",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring "
    "rights to this software to the public domain worldwide": "cc0-dedication",
    "licensed under cc by nc 4 0": "cc-by-nc-4-notice",
    "licensed under cc by 4 0": "cc-by-4-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the "
    "distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission": "bsd-names",
}

# Licence (SPDX identifier) and the sentence identifiers that make it, in order.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2-header", "apache-compliance")),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-later",)),
    ("LGPL-2.1-or-later", ("lgpl-2-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-domain", "unlicense-grant")),
    ("CC0-1.0", ("cc0-dedication",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
)

# A sentence speaks of licensing if it holds one of these; every known sentence does.
CUE = "licen[sc]e|copyright|permission|software|redistribut|licensed"

# A line break before a lower-case letter goes on with the sentence; closing signs before
# white space and all other line breaks may end it.
_GOES_ON = "\n(?=[a-z])"
_MAY_END = r"[.!?:;]\s+"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licensing sentences of a text, in order; "unknown" for others.

    A known sentence may hold places where one could end, such as a colon or the break of a
    wrapped or commented line, but it begins and ends at such places.
    """
    pieces = F.regexp_replace(F.regexp_replace(text, _GOES_ON, " "), _MAY_END, "\n")
    pieces = F.regexp_replace(F.lower(F.concat(F.lit("\n"), pieces, F.lit("\n"))), "[^a-z0-9\n]+", " ")
    pieces = F.regexp_replace(pieces, " ?\n[ \n]*", "\n")
    # Longer sentences first, as some begin like a shorter one.
    for sentence, name in sorted(SENTENCES.items(), key=lambda item: -len(item[0])):
        pieces = F.regexp_replace(pieces, "\n" + sentence.replace(" ", "[ \n]") + "(?=\n)", f"\n@{name}")
    about = F.filter(F.split(pieces, "\n"), lambda s: s.startswith("@") | s.rlike(CUE))
    return F.transform(about, lambda s: F.when(s.startswith("@"), F.substring(s, 2, 100)).otherwise("unknown"))


def matched_licenses(ids: Column) -> Column:
    """Licences whose sentence identifiers follow one another in ``ids``, sorted.

    A rule that begins like a longer one of another licence applies only where the
    longer one does not.
    """
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))

    def applies(name: str, rule: tuple[str, ...]) -> Column:
        longer = [other for licence, other in RULES
                  if licence != name and len(other) > len(rule) and other[:len(rule)] == rule]
        rest = reduce(lambda text, other: F.replace(text, F.lit(f" {' '.join(other)} "), F.lit(" ")), longer, line)
        return rest.contains(f" {' '.join(rule)} ")

    found = F.array(*(F.when(applies(name, rule), name) for name, rule in RULES))
    return F.array_sort(F.array_distinct(F.array_compact(found)))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licences and licensing sentences of every whole text.

    Adds ``sentence_ids``, ``licenses`` (both empty for a null or empty text) and
    ``n_unknown``, the number of licensing sentences that no rule knows.  Existing columns
    of these names are replaced.
    """
    found = docs.withColumn("sentence_ids", sentence_ids(F.coalesce(F.col(text), F.lit(""))))
    return (found.withColumn("licenses", matched_licenses(F.col("sentence_ids")))
            .withColumn("n_unknown", F.size(F.filter("sentence_ids", lambda s: s == "unknown"))))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document of the ``documents`` table for licences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
