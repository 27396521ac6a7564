"""Licence texts and notices in documents.

MinHash bands find the documents and windows of text that may hold a known
wording; the word runs that both share then give the exact containment.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 5
"""Words in a shingle."""

MISS = 1e-6
"""Chance that no band finds a window that holds just enough of a wording."""

TEXTS = Path(__file__).parent / "licence_texts"
"""The full texts of licences, without title and copyright line where these vary."""

NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License", "Distributed under the MIT License", "available under the MIT License", "under the terms of the MIT License", "Licensed under the MIT licence"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License", "Distributed under the ISC License", "available under the ISC License", "under the terms of the ISC License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "version 2 of the GNU General Public License", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License", "GNU General Public License version 2 as published by the Free Software Foundation", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License, version 3", "GNU General Public License v3", "version 3 of the GNU General Public License", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "version 2.1 of the GNU Lesser General Public License", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "SPDX-License-Identifier: LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "version 3 of the GNU Lesser General Public License", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License", "SPDX-License-Identifier: LGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Creative Commons Attribution-ShareAlike 4.0", "Licensed under CC BY-SA 4.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
}
"""Usual short notices of five words or more.  The opening that all BSD licences
share names only their family."""


def known_licences() -> list[tuple[str, str, bool]]:
    """Licence, wording, and whether only the whole wording counts, as in a
    notice, where a single word such as the version makes another licence."""
    full = [(path.stem, path.read_text(encoding="utf-8"), False) for path in sorted(TEXTS.glob("*.txt"))]
    return full + [(licence, text, True) for licence, texts in NOTICES.items() for text in texts]


def _shingled(rows: DataFrame) -> DataFrame:
    """Turn ``text`` into ``shingles``, hashes of all runs of five words.

    Case and punctuation don't count.
    """
    split = rows.withColumn("words", F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - WIDTH), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WIDTH)]))
    return split.withColumn("shingles", F.when(F.size("words") >= WIDTH, runs)).drop("text", "words")


def band_count(containment: float) -> int:
    """Bands needed so that at most ``MISS`` of the matching windows stay unseen.

    A band is one MinHash value: the wording's least shingle in an order of the
    band's own.  A window that holds a share of the shingles holds that one with
    the same chance.
    """
    return 1 if containment >= 1 else math.ceil(math.log(MISS) / math.log(1 - containment))


def licence_templates(spark, wordings: list[tuple[str, str, bool]], bands: int) -> DataFrame:
    """One row per distinct shingle of each wording, with the wording's ``size`` in
    shingles and whether the shingle stands for a ``band``."""
    rows = spark.createDataFrame([(k, *x) for k, x in enumerate(wordings)], "template int, licence string, text string, whole boolean")
    trimmed = rows.withColumn("text", F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    split = _shingled(trimmed).withColumn("all", F.array_distinct("shingles"))
    least = lambda band: F.array_min(F.transform("all", lambda s: F.struct(F.xxhash64(s, F.lit(band)), s.alias("shingle"))))["shingle"]
    signed = split.withColumn("signature", F.array(*[least(band) for band in range(bands)]))
    each = signed.select("template", "licence", "whole", "signature", F.size("all").alias("size"), F.explode_outer("all").alias("shingle")).where("shingle is not null")
    return each.withColumn("band", F.array_contains("signature", F.col("shingle"))).drop("signature")


def find_licences(documents: DataFrame, wordings: list[tuple[str, str, bool]] | None = None, containment: float = 0.8) -> DataFrame:
    """Documents (doc_id, text) that hold a licence's text or notice.

    Each template (``known_licences`` unless given) is looked for in overlapping
    windows of twice its length.  Only windows that share a MinHash band with it
    are compared (see ``band_count``).  Such a window is a match if it contains
    ``containment`` of the template's shingles, or all of a notice's.  Licences
    quote each other and share passages, so a match goes if most of it belongs to
    a longer match of another licence.  Returns doc_id, licence, containment and first_word of the
    longest match, one row per document and licence.  Null texts and texts of
    fewer than five words match nothing.
    """
    templates = licence_templates(documents.sparkSession, known_licences() if wordings is None else wordings, band_count(containment))
    signatures = [row["shingle"] for row in templates.where("band").select("shingle").distinct().collect()]
    # a condition instead of a filter, and the outer form, since a filter would compute the arrays a second time
    retrieved = F.when(F.exists("shingles", lambda s: s.isin(signatures)), F.col("shingles"))
    placed = _shingled(documents.select("doc_id", "text")).withColumn("shingles", retrieved).select("doc_id", F.posexplode_outer("shingles").alias("place", "shingle"))
    met = placed.join(F.broadcast(templates), "shingle")  # as small as the list of wordings, however many documents
    window = F.floor(F.col("place") / F.col("size"))
    windows = met.withColumn("window", F.explode(F.array(window - 1, window)))
    held = windows.groupBy("doc_id", "licence", "template", "window").agg(
        F.max("band").alias("band"), F.max("whole").alias("whole"), F.max("size").alias("size"), F.size(F.collect_set("shingle")).alias("held"), F.min("place").alias("first_word"), F.collect_set("place").alias("places")
    )
    matched = held.where("band").where(F.col("held") >= F.when(F.col("whole"), 1.0).otherwise(containment) * F.col("size"))
    match = F.struct("licence", "held", (F.col("held") / F.col("size")).alias("containment"), "first_word", "places")
    best = matched.groupBy("doc_id", "licence").agg(F.min_by(match, F.struct(-F.col("held"), "first_word")).alias("match"))
    of_document = best.groupBy("doc_id").agg(F.collect_list("match").alias("matches"))  # at most one for each licence
    part_of = lambda m, o: (o["held"] > m["held"]) & (2 * F.size(F.array_intersect(m["places"], o["places"])) > F.size(m["places"]))
    own = F.filter("matches", lambda m: ~F.exists("matches", lambda o: part_of(m, o)))
    return of_document.select("doc_id", F.explode(own).alias("match")).select("doc_id", "match.licence", "match.containment", "match.first_word")
