"""URL verdicts and licence inheritance on small tables."""

import re

import pytest

from wareflow.llm.licenses import MAY_BE_NOTICE, NOTICES, TEXTS, file_licenses
from wareflow.llm.url_filter import Rule, judge_pages, spread_trust

PAGES = "page_id long, url string, html string, trust string"
RULES = [Rule("allow", "good.org"), Rule("block", "good.org", "/bad/"), Rule("block", "spam.net")]


def link(host):
    return f'<a HREF="https://{host}/x">x</a>'


def test_rules_then_links_decide(spark):
    rows = [(1, "https://www.GOOD.org/a?b", link("friend.com")), (2, "https://good.org/bad/1", ""), (3, "http://x.spam.net/", ""),
            (4, "http://friend.com/1#top", ""), (5, "http://farm.biz/1", link("spam.net") + link("x.spam.net")),
            (6, "http://alone.io", None), (7, None, None), (8, "no address", ""), (9, "http://notgood.org/a", ""), (10, "http://good.org", "")]
    got = {r["page_id"]: r for r in judge_pages(spark.createDataFrame([(*r, "x") for r in rows], PAGES), RULES).collect()}
    assert {i: (r["rule"], r["verdict"]) for i, r in got.items()} == {
        1: ("good.org/", "allow"), 2: ("good.org/bad/", "block"), 3: ("spam.net/", "block"), 4: (None, "allow"), 5: (None, "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"),
        10: (None, "block")}  # no path, so no rule; the only judged page of this very host is blocked
    assert (got[1]["host"], got[1]["path"], got[7]["host"], got[8]["path"]) == ("www.good.org", "/a", "", "")
    assert got[4]["trust"] > 0 and got[5]["distrust"] > 0
    assert judge_pages(spark.createDataFrame([], PAGES), RULES).count() == 0


def test_notices_and_nearest_directory(spark):
    mit, apache = "x\nReleased under the MIT license\ny", "# Licensed under the Apache License, Version 2.0"
    rows = [(1, "p/LICENSE", mit), (2, "p/a/b/c.txt", "code"), (3, "p/a/LICENSE.md", apache), (4, "p/d.txt", "word " * 9000),
            (5, "q/e.txt", "none"), (6, "p/f.txt", apache), (7, None, None), (8, None, mit), (9, "q/LICENSE", "License to thrill readers"), (10, "top", "")]
    got = {r["doc_id"]: (r["license"], r["found_in"]) for r in file_licenses(
        spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, license string")).collect()}
    assert got == {1: ("MIT", "file"), 2: ("Apache-2.0", "p/a"), 3: ("Apache-2.0", "file"), 4: ("MIT", "p"), 5: (None, None),
                   6: ("Apache-2.0", "file"), 7: (None, None), 8: ("MIT", "file"), 9: (None, None), 10: (None, None)}
    assert file_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_headers_and_licence_files(spark):
    texts = dict(enumerate([
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}", "# SPDX-License-Identifier: MIT", "GNU GENERAL PUBLIC LICENSE",
        "/*\n * x.c\n *\n * This program is free software: you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
        " * (at your option) any later version.\n *\n */\nint x;",
        "Redistribution and use in source and binary forms", "governed by a BSD-style license",
        *(f"Copyright (c) 2020 A. Person\n\n{text}" for _, text in TEXTS if len(text) > 900), "SPDX-License-Identifier: Unheard-of-7"]))
    expected = ["Apache-2.0", "MIT", "GPL-1.0-or-later", "GPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "BSD-2-Clause", "BSD-3-Clause", None]
    files = spark.createDataFrame([(i, f"{i}/LICENSE", t) for i, t in texts.items()], "doc_id long, path string, text string")
    got = {r["doc_id"]: r["license"] for r in file_licenses(files).collect()}
    assert [got[i] for i in range(len(texts))] == expected
    assert all(re.search(MAY_BE_NOTICE, text) for _, text in NOTICES + TEXTS)


def test_trust_equals_plain_pagerank_on_a_long_chain(spark):
    links = [(f"h{i}", f"h{i + 1}", 1) for i in range(12)] + [("h3", "h0", 2), ("h12", "good", 1), ("good", "h5", 3)]
    seeds = {"h12": (0, 4), "good": (1, 0), "h5": (3, 0)}
    got = {r["host"]: r for r in spread_trust(
        spark.createDataFrame(links, "source string, target string, links long"),
        spark.createDataFrame([(h, *n) for h, n in seeds.items()], "host string, allowed long, blocked long")).collect()}
    for kind, name in enumerate(["trust", "distrust"]):
        ways = [(b, a, n) if kind else (a, b, n) for a, b, n in links]
        out = {a: sum(n for x, _, n in ways if x == a) for a, _, _ in ways}
        start = {h: n[kind] / sum(m[kind] for m in seeds.values()) for h, n in seeds.items()}
        scores = start
        for _ in range(200):
            scores = {h: 0.15 * start.get(h, 0) + 0.85 * sum(scores.get(a, 0) * n / out[a] for a, b, n in ways if b == h)
                      for h in {x for way in ways for x in way[:2]}}
        assert {h: r[name] for h, r in got.items()} == pytest.approx({h: scores[h] for h in got}, abs=0.01)
    assert got["h0"]["distrust"] > 0  # twelve links away from the blocked host
