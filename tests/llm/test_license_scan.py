"""License notices and texts in small made-up documents, against a plain search over all stretches."""

from __future__ import annotations

import re

from clickpath.llm.license_scan import BSD_CONDITIONS, BSD_NAMES, MIT_GRANT, NOTICES, scan_licenses

DOCS = "doc_id long, text string, license string"


def pairs_of(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(p) for p in zip(words, words[1:])]


def searched(text):
    """Licenses by comparing each stretch with each notice, one after another."""
    pairs, best = pairs_of(text), []
    for name, notice in NOTICES:
        known, rated = set(pairs_of(notice)), []
        for first, pair in enumerate(pairs):
            if pair in known:
                last = max(i for i in range(first, min(first + len(known), len(pairs))) if pairs[i] in known)
                stretch = set(pairs[first : last + 1])
                rated.append((2 * len(stretch & known) / (len(stretch) + len(known)), len(known), name, first, last))
        if rated and max(rated)[0] >= 0.8:
            best.append(max(rated))
    return {s[2] for s in best if not any(o[2] != s[2] and o[3] <= s[4] and s[3] <= o[4] and o > s for o in best)}


def test_licenses(spark):
    mit = MIT_GRANT.replace("\n", "\n * ")
    texts = {
        1: ("Some prose.\n  RELEASED under the MIT license\nmore", {"MIT"}),
        2: ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}),
        3: ("This work is licensed under the GNU Lesser General Public License, version 3.", {"LGPL-3.0"}),
        4: ("the license was granted by the mayor of the city", set()),
        5: ("Copyright (c) 2020 Jane Doe. Released under the MIT License. All the rest is prose.", {"MIT"}),
        6: ("This Source Code Form is subject to the\nterms of the Mozilla\nPublic License, v. 2.0.", {"MPL-2.0"}),
        7: (f"word {'and so on ' * 3000}\n{mit}\nTHE SOFTWARE IS PROVIDED AS IS", {"MIT"}),
        8: (f"{BSD_CONDITIONS}\n\n{BSD_NAMES}", {"BSD-3-Clause"}),
        9: (f"{BSD_CONDITIONS} Licensed under the Apache License, Version 2.0", {"BSD-2-Clause", "Apache-2.0"}),
        10: ("", set()),
        11: ("word", set()),
    }
    rows = [(i, text, "kept aside") for i, (text, _) in texts.items()]
    rows += [(1, texts[1][0], None), (12, None, None), (None, texts[2][0], None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = [(r.doc_id, r.license) for r in scan_licenses(docs).collect()]
    assert len(got) == len(set(got))
    for i, (text, want) in texts.items():
        assert {name for d, name in got if d == i} == want == searched(text), i
    assert {name for d, name in got if d is None} == {"CC-BY-NC-4.0"} and not [d for d, _ in got if d == 12]
    assert scan_licenses(docs.limit(0)).collect() == []
