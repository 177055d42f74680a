"""Find license notices and license texts in documents: Dice similarity over word bigrams, in Spark SQL only."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# Notices, standard headers and the granting parts of license texts, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT_GRANT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", APACHE_HEADER),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU_HEADER.format(name="General Public License", version="3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", GNU_HEADER.format(name="General Public License", version="2")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", GNU_HEADER.format(name="Lesser General Public License", version="3")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", GNU_HEADER.format(name="Affero General Public License", version="3")),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_NAMES}"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("ISC", ISC_GRANT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", UNLICENSE),
]
KNOWN = "array<struct<license: string, pairs: array<string>, n: int, least: int>>"


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else divides them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words in their order; none for fewer than two words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _best_stretch(pairs: Column, notice: Column) -> Column:
    """The stretch of a text nearest to a notice: struct of dice, n (pairs of the notice), license, first and last."""
    places = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(notice["pairs"], p), i)), lambda i: i.isNotNull())

    def rated(s: Column) -> Column:
        stretch = F.array_distinct(F.slice(pairs, s["first"] + 1, s["last"] - s["first"] + 1))
        dice = 2 * F.size(F.array_intersect(stretch, notice["pairs"])) / (F.size(stretch) + notice["n"])
        return F.struct(dice.alias("dice"), notice["n"].alias("n"), notice["license"].alias("license"), s["first"].alias("first"), s["last"].alias("last"))

    def nearest(known: Column) -> Column:
        def measured(first: Column, place: Column) -> Column:
            near = F.filter(F.slice(known, place + 1, notice["n"]), lambda i: i < first + notice["n"])
            return F.struct(first.alias("first"), F.array_max(near).alias("last"))

        return F.array_max(F.transform(F.transform(known, measured), rated))

    # As the argument of a lambda, the places are found once, not again for each of them.
    return F.transform(F.array(places), nearest)[0]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_dice: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licenses that each document states, in a notice or by the license's own text.

    Line breaks and punctuation do not matter. Every word pair of a notice found in a text starts a
    stretch as long as the notice, cut after its last such pair; the stretch states the
    license if their Dice coefficient is at least ``min_dice``. A text is compared only with notices
    it holds enough pairs of: with n pairs, n * min_dice / (2 - min_dice). Where the best stretches of
    two licenses overlap, the nearer one counts; at equal distance that of the longer notice, then of the later name.

    Returns the id, license and dice, one row for each document and license. Documents without a
    notice, with a null or an empty text, have no row. Rows that repeat an id are
    taken as one document.
    """
    # The notices are an argument, so their pairs go into the plan as one constant.
    given = docs.sparkSession.createDataFrame(notices, "license string, notice string")
    given = given.select("license", F.array_distinct(bigrams(normal_words(F.col("notice")))).alias("pairs")).where(F.size("pairs") > 0)
    given = given.select("*", F.size("pairs").alias("n"), F.ceil(F.size("pairs") * min_dice / (2 - min_dice) - 1e-9).cast("int").alias("least"))
    known = [r.asDict() for r in given.collect()]
    vocabulary = sorted({p for k in known for p in k["pairs"]})

    texts = docs.select(F.col(doc_id), bigrams(normal_words(F.col(text))).alias("_pairs"))
    # Exploding a single value keeps later filters, and with them the splitting of the text, out of the lambdas.
    met = F.array_distinct(F.filter("_pairs", lambda p: p.isin(vocabulary))).alias("_met")
    texts = texts.select(doc_id, F.explode_outer(F.array(F.struct("_pairs", met))).alias("_text"))
    enough = F.filter(
        F.from_json(F.lit(json.dumps(known)), KNOWN),
        lambda k: (F.size("_text._met") >= k["least"]) & (F.size(F.array_intersect("_text._met", k["pairs"])) >= k["least"]),
    )
    near = texts.select(doc_id, F.col("_text._pairs").alias("_pairs"), enough.alias("_near")).where(F.size("_near") > 0)
    found = F.filter(F.transform("_near", lambda k: _best_stretch(F.col("_pairs"), k)), lambda s: s["dice"] >= min_dice)
    found = near.select(doc_id, found.alias("_found"))

    def beaten(s: Column) -> Column:
        return F.exists("_found", lambda o: (o["license"] != s["license"]) & (o["first"] <= s["last"]) & (s["first"] <= o["last"]) & (o > s))

    stated = found.select(doc_id, F.explode_outer(F.filter("_found", lambda s: ~beaten(s))).alias("_s")).where("_s IS NOT NULL")
    return stated.groupBy(doc_id, F.col("_s.license").alias("license")).agg(F.max("_s.dice").alias("dice"))
