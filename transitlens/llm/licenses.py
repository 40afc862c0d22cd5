"""Licence notices in texts.

Texts and licence notices are reduced to their words and compared by the Dice
coefficient of their word pairs. A notice may stand anywhere in a text, so
passages reach from any run of pairs that it shares with the text to any later
one near by: a passage that starts or ends elsewhere is never more like it.
Texts without the rarer words of all notices are left out first.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that many texts hold, so they are the last to tell whether a text can hold a notice.
COMMON = "a all and any are as be by for from in is it may not of on or that the this to under use with you".split()

# Licences whose notices differ in a few words only: each needs its own, or it goes by the name of another.
GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
GNU_NOTICES = (
    "This work is licensed under the GNU {kind} Public License, version {version}.",
    "Licensed under the GNU {kind} Public License v{version}.",
    *(f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {{kind}} "
      "Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
      "your option) any later version." for work in ("program", "library")),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                             ("4.0", "International"))
# The BSD licences share their start and are told apart by the clauses that follow.
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met:")
BSD_COPIES = (" Redistributions of source code must retain the above copyright notice, this list of conditions and the "
              "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
              "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
              "distribution.")
BSD_ADVERTISING = (" All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement: This product includes software developed by the organization.")
BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission.")

# Licence, and the notice with which its texts or their authors name it.
NOTICES = (
    *((name, notice.format(kind=kind, version=version)) for name, kind, version in GNU for notice in GNU_NOTICES),
    *((f"CC-{short}-{version}", notice) for short, long in CREATIVE_COMMONS for version, scope in CREATIVE_COMMONS_VERSIONS
      for notice in (f"Licensed under CC {short} {version}.",
                     f"This work is licensed under a Creative Commons {long} {version} {scope} License.")),
    ("BSD-2-Clause", BSD_START),
    ("BSD-2-Clause", BSD_START + BSD_COPIES),
    ("BSD-3-Clause", BSD_START + BSD_COPIES + BSD_NAMES),
    ("BSD-4-Clause", BSD_START + BSD_COPIES + BSD_ADVERTISING + BSD_NAMES),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
)


def word_pairs(words: list[str]) -> list[str]:
    """The distinct pairs of neighbouring words."""
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:], strict=False))))


def needed_words(words: list[str], least: float) -> set[str]:
    """Words of a notice of which any passage with a Dice coefficient of ``least`` holds one."""
    needed: set[str] = set()
    shared = least / (2 - least) * len(word_pairs(words)) - 1e-9
    for word in sorted(set(words), key=lambda w: (w in COMMON, -len(w), w)):
        if sum(needed.isdisjoint(pair.split()) for pair in word_pairs(words)) < shared:
            break
        needed.add(word)
    return needed


def once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passages(pairs: Column, hits: Column, notice: Column, least: float) -> Column:
    """The passages like a notice: margin, similarity, license, start, end.

    ``pairs`` are the text's word pairs, ``hits`` the places of those that are in
    any notice. The margin tells by how many pairs a passage exceeds ``least``,
    so a long notice goes before a shorter one that is a part of it.
    """
    own = notice["pairs"]

    def compare(start: Column, end: Column) -> Column:
        passage = F.array_distinct(F.slice(pairs, start + 1, end - start + 1))

        def rate(x: Column) -> Column:
            common, sizes = F.size(F.array_intersect(x, own)), F.size(x) + F.size(own)
            return F.struct((2 * common - least * sizes).alias("margin"), (2 * common / sizes).alias("similarity"),
                            notice["license"].alias("license"), start.alias("start"), end.alias("end"))

        return once(passage, rate)

    def spans(at: Column) -> Column:
        starts = F.filter(at, lambda x, k: F.coalesce(F.get(at, k - 1) < x - 1, F.lit(True)))
        ends = F.filter(at, lambda x, k: F.coalesce(F.get(at, k + 1) > x + 1, F.lit(True)))
        return once(F.struct(starts.alias("starts"), ends.alias("ends")), lambda runs: F.flatten(F.transform(
            runs["starts"], lambda a, k: F.transform(
                F.filter(F.slice(runs["ends"], k + 1, notice["longest"]), lambda b: b - a < notice["longest"]),
                lambda b: compare(a, b)))))

    found = once(F.filter(hits, lambda i: F.array_contains(own, F.get(pairs, i))), spans)
    return F.filter(found, lambda x: x["similarity"] >= least)


def without_overlaps(found: Column) -> Column:
    """The passages by falling margin, without those that overlap one before them."""
    kind = "array<struct<margin:double,similarity:double,license:string,start:int,end:int>>"
    return F.aggregate(F.sort_array(found.cast(kind), asc=False), F.array().cast(kind), lambda kept, x: F.when(
        F.exists(kept, lambda y: (y["start"] <= x["end"]) & (x["start"] <= y["end"])), kept)
        .otherwise(F.concat(kept, F.array(x))))


def find_licenses(documents: DataFrame, notices=NOTICES, least: float = 0.75) -> DataFrame:
    """The licences that documents name: doc_id, license, similarity, passages.

    A passage counts for the notice most like it, if their Dice coefficient is
    at least ``least``; similarity is the best of the document's different
    ``passages`` for that licence. Documents without a notice, null and empty
    texts have no row. Documents that repeat a doc_id are taken together.
    Columns other than doc_id and text are not looked at.
    """
    worded = [(name, re.sub(r"[\W_]+", " ", text.lower()).split()) for name, text in notices]
    needed = sorted(set().union(*(needed_words(words, least) for _, words in worded)))
    every = sorted({pair for _, words in worded for pair in word_pairs(words)})
    table = F.array(*(F.struct(
        F.lit(name).alias("license"), F.array(*map(F.lit, word_pairs(words))).alias("pairs"),
        F.lit(math.ceil(len(words) * (2 - least) / least)).alias("longest")) for name, words in worded))

    # Exploding arrays of one keeps each step's result, which later steps use several times.
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    rows = (documents.select("doc_id", F.explode(F.array(words)).alias("words"))
            .where(F.arrays_overlap("words", F.array(*map(F.lit, needed)))))
    rows = rows.select("doc_id", F.explode(F.array(F.transform(
        "words", lambda x, k: F.concat_ws(" ", x, F.get("words", k + 1))))).alias("pairs"))
    hits = F.filter(F.transform("pairs", lambda x, k: F.when(x.isin(every), k)), lambda k: k.isNotNull())
    rows = rows.select("doc_id", "pairs", F.explode(F.array(hits)).alias("hits")).where(F.size("hits") > 0)
    shared = F.transform("hits", lambda i: F.get("pairs", i))
    fitting = once(shared, lambda x: F.filter(table, lambda n: F.size(
        F.array_intersect(n["pairs"], x)) >= least / (2 - least) * F.size(n["pairs"]) - 1e-9))
    rows = rows.select("doc_id", "pairs", "hits", F.explode(F.array(fitting)).alias("fitting")).where(F.size("fitting") > 0)
    found = F.flatten(F.transform("fitting", lambda n: passages(F.col("pairs"), F.col("hits"), n, least)))
    rows = rows.select("doc_id", "pairs", F.explode(without_overlaps(found)).alias("found"))
    passage = F.array_join(F.slice("pairs", F.col("found.start") + 1, F.col("found.end") - F.col("found.start") + 1), " ")
    return (rows.select("doc_id", "found.license", "found.similarity", F.xxhash64(passage).alias("passage"))
            .groupBy("doc_id", "license")
            .agg(F.max("similarity").alias("similarity"), F.size(F.collect_set("passage")).cast("long").alias("passages")))
