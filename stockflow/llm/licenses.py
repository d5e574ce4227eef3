"""Find licence notices in documents by MinHash over text windows, as SQL expressions.

Notices are partitioned by their number of word shingles. Documents are cut into
windows of twice a partition's largest notice, overlapping by half, so that a
notice lies whole in one window and makes up a fifth of it or more. A window's
signature then shares a value with the notice's almost surely, and exact
containment of the notice's shingles confirms it.

Two steps leave out text that cannot match: a notice of which four fifths of the
shingles are present has at least one of its cue words, and an equal signature
value means a shared shingle.

Notices of related licences differ in a few words, so one passage can match
several. It counts for the licence with the largest containment there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: At a share of one fifth, 64 functions miss a notice once in 1.6 million times.
FUNCTIONS = 64
#: The notices' shingles are looked up by their remainder.
SLOTS = 4096

#: Matches are compared within stretches of so many words.
STRETCH = 64

_UNDER = ("Licensed", "Released", "Distributed")
#: (Name, what a version's name adds to it, title, version as written); the last of each kind has no version.
_GNU = [(name, f"-{v if '.' in v else v + '.0'}" if v else "", title, v) for name, title, versions in (
    ("GPL", "General", ("1", "2", "3", "")), ("LGPL", "Lesser General", ("2", "2.1", "3", "")),
    ("LGPL", "Library General", ("2", "")), ("AGPL", "Affero General", ("1", "3", ""))) for v in versions]
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_EDITIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices() -> list[tuple[str, str]]:
    """A header ends with its version, as what follows differs. Without a
    version it stands for texts that name none, or one not known here."""
    out = []
    for name, number, title, v in _GNU:
        license, terms = name + number, f"the GNU {title} Public License"
        out += [(license, f"{start} under {terms}{v and f', version {v}'}") for start in ("This work is licensed", *_UNDER)]
        out += [(license, f"This {kind} is free software: you can redistribute it and/or modify it under the terms of {terms} as published by "
                          f"the Free Software Foundation{v and f', either version {v}'}") for kind in ("program", "library")]
        if v:
            out += [(license, f"{start} under {terms} v{v if '.' in v else v + '.0'}") for start in _UNDER]
            out += [(license, f"{start} under the {form}") for start in _UNDER for form in (f"{name} v{v}", f"{name} version {v}", f"GNU {name} v{v}")]
            out.append((license, f"you can redistribute it and/or modify it under the terms of {terms}, version {v}, as published by the Free Software Foundation"))
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    out = []
    for kind, title in _CREATIVE.items():
        for version, edition in _EDITIONS.items():
            license, old = f"CC-{kind}-{version}", title.replace("NoDerivatives", "NoDerivs")
            out += [(license, f"{start} under CC {kind} {version}.") for start in _UNDER]
            out += [(license, f"This work is licensed under a Creative Commons {t} {version} {edition} License.") for t in sorted({title, old})]
            out += [(license, f"licensed under the Creative Commons {t} {version} {end}") for t in sorted({title, old}) for end in ("License", f"{edition} License")]
    return out


#: Opening statements and one-line notices of common public licences. "BSD"
#: stands for all licences that open with its statement.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
                "this file except in compliance with the License."),
    ("ECL-2.0", 'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in '
                "compliance with the License. You may obtain a copy of the License at"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             'granted. The software is provided "as is"'),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without "
                   "fee, and without a written agreement is hereby granted"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("CDDL", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("EUPL-1.1", "Licensed under the EUPL, Version 1.1"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *((license, f"{start} under the {title}") for start in _UNDER for license, title in (
        ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache License, Version 2.0"),
        ("Apache-2.0", "Apache 2.0 License"), ("BSD", "BSD License"), ("BSD", "BSD 2-Clause License"), ("BSD", "BSD 3-Clause License"),
        ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-2.0", "Mozilla Public License, Version 2.0"))),
    *_gnu_notices(),
    *_creative_commons_notices(),
]


def cue_words(text: str, containment: float) -> set[str]:
    """Words of which every text holding that share of the notice's shingles has
    one: they stand in more shingles than may be missing. Long words first."""
    words = re.findall(r"[^\W_]+", text.lower())
    shingles = [set(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]
    cues: set[str] = set()
    while sum(bool(s & cues) for s in shingles) <= (1 - containment) * len(shingles) + 1e-9:
        cues.add(max(set(words) - cues, key=lambda w: (any(w in s and not s & cues for s in shingles), len(w), w)))
    return cues


def _shingles(df: DataFrame) -> DataFrame:
    """``df`` with ``shingles``: hashes of the five words from each position of ``text`` on."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    last = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    windows = F.arrays_zip(*(F.slice("words", i + 1, last) for i in range(SHINGLE_WORDS)))
    return df.withColumn("words", words).withColumn("shingles", F.transform(windows, lambda w: F.xxhash64(w))).drop("words")


def _signature(shingles: str) -> Column:
    """The smallest hash of the shingles under each function."""
    def smallest(k: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(k))))
    return F.array(*map(smallest, range(FUNCTIONS)))


def _placed(matches: DataFrame) -> DataFrame:
    """``matches`` with ``found`` (how many of the window's shingles are the
    notice's, where they are densest) and ``start`` and ``end`` of that passage."""
    hits = F.filter(F.transform("window", lambda x, i: F.when(F.array_contains("notice", x), i)), lambda i: i.isNotNull())
    inside = lambda p: F.size(F.filter("places", lambda q: (q >= p) & (q < p + F.size("notice"))))
    return (matches.withColumn("places", hits)
            .withColumn("densest", F.array_max(F.transform("places", lambda p: F.struct(inside(p).alias("found"), (-p).alias("before")))))
            .withColumn("start", F.col("near_word") - F.col("densest.before"))
            .select("row", "doc_id", "license", "containment", "near_word", "start", (F.col("start") + F.size("notice")).alias("end"),
                    F.col("densest.found").alias("found")))


def _best_of_each_passage(matches: DataFrame) -> DataFrame:
    """``matches`` without those whose middle lies in a better match of another
    licence: one of larger containment, or as large and of more shingles. They
    are compared by stretches of a row, so a long text makes no large group."""
    middle = F.floor((F.col("start") + F.col("end")) / 2)
    stretches = F.sequence(F.floor(F.col("start") / STRETCH), F.floor(F.col("end") / STRETCH))
    match = F.struct("license", "containment", "found", "start", "end", "near_word", "middle",
                     (F.floor(F.col("middle") / STRETCH) == F.col("stretch")).alias("at_home"))

    def beaten(m: Column) -> Column:
        return F.exists("matches", lambda o: (o["license"] != m["license"]) & (o["start"] <= m["middle"]) & (m["middle"] < o["end"])
                        & (F.struct(o["containment"], o["found"]) > F.struct(m["containment"], m["found"])))
    return (matches.withColumn("middle", middle).withColumn("stretch", F.explode(stretches))
            .groupBy("row", "doc_id", "stretch").agg(F.collect_set(match).alias("matches"))
            .select("doc_id", F.inline(F.filter("matches", lambda m: m["at_home"] & ~beaten(m)))))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` (largest share of one of its
    notices' shingles found close together) and ``near_word`` (where the first
    window with a match begins), for each licence in each document. A passage
    that fits several licences counts for the one it fits best.

    ``notices`` are (licence, text) of five words or more each. Words are runs of
    letters and digits in lower case. Null and empty texts match nothing; rows
    that share a ``doc_id``, or have none, count as one document; other columns
    are ignored.
    """
    spark = docs.sparkSession
    known = _shingles(spark.createDataFrame(notices, "license string, text string")).withColumn("shingles", F.array_distinct("shingles"))
    size = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    known = known.select("license", F.col("shingles").alias("notice"), size.alias("size"), _signature("shingles").alias("notice_signature"))
    # One row per notice comes to the driver.
    rows = list({(r.license, *r.notice): r for r in known.collect()}.values())
    slots: list[list[int]] = [[] for _ in range(SLOTS)]
    for x in sorted({x for r in rows for x in r.notice}):
        slots[x % SLOTS].append(x)
    telling = F.from_json(F.lit(str(slots)), "array<array<bigint>>")
    tells = lambda x: F.array_contains(F.get(telling, F.pmod(x, F.lit(SLOTS)).cast("int")), x)
    sizes = F.array(*(F.lit(s) for s in sorted({r["size"] for r in rows})))
    cues = sorted(set().union(*(cue_words(text, containment) for _, text in notices)))

    marked = (_shingles(docs.select("doc_id", "text").where(F.lower("text").rlike("|".join(cues)))).drop("text")
              .withColumn("hits", F.filter(F.transform("shingles", lambda x, i: F.when(tells(x), i)), lambda i: i.isNotNull()))
              .where(F.size("hits") > 0).withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.explode(sizes)))
    numbers = F.flatten(F.transform("hits", lambda p: F.array((p / F.col("size")).cast("int"), F.greatest((p / F.col("size")).cast("int") - 1, F.lit(0)))))
    windows = (marked.withColumn("number", F.explode(F.array_distinct(numbers)))
               .select("row", "doc_id", "size", (F.col("number") * F.col("size")).alias("near_word"),
                       F.slice("shingles", F.col("number") * F.col("size") + 1, 2 * F.col("size")).alias("window"))
               .withColumn("signature", _signature("window")))
    # Some dozens of notices per size.
    share = F.size(F.array_intersect("notice", "window")) / F.size("notice")
    matches = (windows.join(F.broadcast(spark.createDataFrame(rows, known.schema)), "size")
               .where(F.exists(F.arrays_zip("signature", "notice_signature"), lambda s: s["signature"] == s["notice_signature"]))
               .withColumn("containment", share).where(F.col("containment") >= containment))
    return (_best_of_each_passage(_placed(matches))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("near_word").alias("near_word")))
