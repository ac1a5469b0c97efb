"""Finding the licence of files from notices in them and in directories above them.

Lines, paragraphs and whole licence files that may be notices are compared with known
notices, file headers and licence texts by the cosine of TF-IDF vectors.  A file without a notice of its own takes the licence of
the nearest directory above it that has a licence file.  All steps are DataFrame
operations, and a notice that many files share is compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.llm.shared import stored

# SPDX identifiers and the lines by which these licences are usually announced.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Licensed under the ISC License."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_NO_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
# Headers of source files and whole licence texts.
TEXTS = [
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms"),
    ("BSD-2-Clause", f"{_BSD}\n{_NO_WARRANTY}"),
    ("BSD-3-Clause", f"""{_BSD}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
{_NO_WARRANTY}"""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "governed by a BSD-style license"),
    ("GPL-1.0-or-later", "GNU General Public License"),  # without a version, any of them may be chosen
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
]
# Every passage to be compared has one of these, as every known notice does.
MAY_BE_NOTICE = r"(?i)licen[sc]e|permission is hereby granted|permission to use,\s+copy|redistribution and use"
NO_WORDS = r"\R[^\p{L}\p{N}]*\R"  # what parts paragraphs, also inside comments
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)(\.(txt|md|rst))?$"


def _terms(line: Column) -> Column:
    """Lower-case words and numbers of a line; ``by-nc`` and ``2.0`` are one term each."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _vectors(lines: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """A row per line and term with its weight in the line's vector of length 1."""
    counts = lines.select(key, F.explode(_terms(F.col("line"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
    weights = counts.join(idf, "term").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weights.join(lengths, key).select(key, "term", (F.col("weight") / F.col("length")).alias("weight"))


def match_notices(lines: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """The licence of each distinct passage: ``line_key``, ``license``, ``similarity`` and the
    ``words`` of the notice, for those of ``lines`` (``line_key``, ``line``) that reach ``least``."""
    known = lines.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(f"notice {i}").alias("notice"), F.lit(name).alias("license"), F.lit(line).alias("line"))
        for i, (name, line) in enumerate(notices)))))
    every = lines.select("line_key", "line").union(known.select("notice", "line"))
    size = every.count()
    seen = every.select(F.explode(F.array_distinct(_terms(F.col("line")))).alias("term")).groupBy("term").agg(F.count("*").alias("lines"))
    idf = stored(seen.select("term", (F.log(F.lit(1 + size) / (1 + F.col("lines"))) + 1).alias("idf")), "notice-terms")
    ours = _vectors(lines, "line_key", idf)
    theirs = _vectors(known, "notice", idf).withColumnRenamed("weight", "theirs")
    cosine = ours.join(F.broadcast(theirs), "term").groupBy("line_key", "notice").agg(
        F.sum(F.col("weight") * F.col("theirs")).alias("similarity")).where(F.col("similarity") >= least)
    named = cosine.join(F.broadcast(known.select("notice", "license", F.size(_terms(F.col("line"))).alias("words"))), "notice")
    return named.groupBy("line_key").agg(F.max(F.struct("similarity", "license", "words")).alias("best")).select(
        "line_key", "best.license", F.least("best.similarity", F.lit(1.0)).alias("similarity"), "best.words")


def directories_above(path: Column) -> Column:
    """All directories that hold ``path``, the root (an empty name) first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def file_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES + TEXTS, least: float = 0.7) -> DataFrame:
    """The licence of every file in ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``license``, ``similarity`` to the known notice, and
    ``found_in``: ``file``, or the directory that the licence comes from; all null if
    there is none.  Of several notices in a file, or in the licence files of a directory, the
    one with the most matching words counts (similarity times length), then the last name.

    Null and empty texts have no notice; a file without a path inherits nothing.
    Needs unique ``doc_id``; ignores other columns.
    """
    places = files.select("doc_id", "path")
    folder, name = F.regexp_extract("path", r"^(.*)/[^/]*$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    whole = F.when(name.rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = F.array_distinct(F.concat(F.split("text", r"\R"), F.split("text", NO_WORDS), whole))
    maybe = files.where(F.col("text").rlike(MAY_BE_NOTICE)).select("doc_id", "path", F.explode(F.filter(
        passages, lambda passage: passage.rlike(MAY_BE_NOTICE))).alias("line"))
    maybe = stored(maybe.withColumn("line_key", F.sha2("line", 256)), "notices")
    lines = maybe.groupBy("line_key").agg(F.any_value("line").alias("line"))
    matched = stored(match_notices(lines, notices, least), "matched-notices")
    own = maybe.join(matched, "line_key").groupBy("doc_id", "path").agg(
        F.max(F.struct((F.col("similarity") * F.col("words")).alias("matching"), "license", "similarity")).alias("own"))
    own = stored(own, "file-licences")

    granted = stored(own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max("own").alias("granted")),
                     "directory-licences")
    folders = places.where("path is not null").select(folder.alias("folder")).distinct()
    chains = folders.select("folder", F.explode(directories_above(F.concat("folder", F.lit("/x")))).alias("above"))
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", "granted")).alias("near")
    inherited = stored(chains.join(granted, "above").groupBy("folder").agg(nearest), "inherited-licences")

    placed = places.withColumn("folder", folder).join(own.select("doc_id", "own"), "doc_id", "left").join(inherited, "folder", "left")
    chosen = F.coalesce("own", "near.granted")
    source = F.when(F.col("own").isNotNull(), "file").otherwise(F.col("near.above"))
    return placed.select("doc_id", "path", chosen["license"].alias("license"), chosen["similarity"].alias("similarity"),
                         source.alias("found_in"))
