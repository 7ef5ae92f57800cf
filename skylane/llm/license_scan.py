"""Licenses that texts name or quote, found by votes for diagonals.

Every run of two words of a text is hashed and joined with the places where the templates have
the same run. All runs that belong to one quotation lie on one diagonal (place in the text less
place in the template); words put in or left out move the rest to a neighbouring one. So votes
are counted by diagonal, neighbours are merged, and a span counts if enough of its template
stands there. A phrase needs all its votes on one diagonal, so each diagonal is a place of it.

Only built-in expressions run here. The templates are broadcast: their size doesn't depend on
the texts. Of a text, only runs that a template has are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Phrases that name a license, each found wherever its words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices by which texts come under a license. They also count when quoted with changes.
NOTICES = {
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at. Unless required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy
        of this license, visit""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: Two of these words in a row stand everywhere and have no vote for a notice.
COMMON = "a and any are be by for in is it of on or that the this to with".split()
#: Diagonals this many words apart belong to one quotation.
NEIGHBOURS = 5
#: Share of a notice's runs that must stand in a span, over at most twice the notice's length.
SHARE = 0.5


def _words(text: Column) -> Column:
    """Words in lower case (A-Z alone): what ASCII characters other than letters and digits separate."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs() -> Column:
    """The hash of each of ``words`` with the next; the last has no next one."""
    return F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each run of each template: its hash, its place, and the template."""
    texts = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    rows = F.array(*(F.struct(F.lit(n).alias("number"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                     for n, (text, label, exact) in enumerate(texts)))
    split = spark.range(1).select(F.inline(rows)).select("number", "label", "exact", _words(F.col("text")).alias("words"))
    common = lambda i: F.get("words", i).isin(COMMON)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.col("exact") | ~(common(i) & common(i + 1)))
    voting = split.where("size(words) > 1").select("*", _runs().alias("runs"), F.size("words").alias("length"), places.alias("places"))
    template = F.struct("number", "label", "exact", "length", F.size("places").alias("votes")).alias("template")
    return voting.select(template, "runs", F.explode("places").alias("place")).select("template", "place", F.get("runs", "place").alias("run"))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """doc_id, ``n_words`` and ``spans`` of every row. A span has its ``label``, whether it is an
    ``exact`` phrase, its first word and the one after its last (``start``, ``end``), and the
    ``share`` of its template that stands there.

    Phrases map texts of two words or more to labels, notices labels to texts. A null or empty
    text has no words. Equal rows get equal results, and all stay."""
    # The first run stands for the text itself, which so stays without any run in common.
    runs = F.concat(F.array(F.lit(None).cast("long")), _runs())
    words = docs.select(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"), _words(docs["text"]).alias("words"))
    placed = words.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.posexplode(runs).alias("at", "run"))
    document = ["doc_id", "text_hash", "n_words"]
    voted = placed.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "run", "left").where("at = 0 OR template IS NOT NULL")
    diagonals = voted.groupBy(*document, "template", (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))

    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along)
    parted = diagonals.select("*", (F.col("template.exact") | (apart > NEIGHBOURS)).cast("int").alias("new"))
    spans = parted.select("*", F.sum("new").over(along).alias("span")).groupBy(*document, "template", "span").agg(
        F.sum("votes").alias("votes"), F.min(F.col("diagonal") + F.col("first")).alias("start"),
        F.max(F.col("diagonal") + F.col("last") + 2).alias("end"))

    own = F.col("template").isNull()
    per_text = spans.groupBy(*document).agg(
        F.max(F.when(own, F.col("votes"))).alias("copies"),
        F.collect_list(F.when(~own, F.struct("template", "votes", "start", "end"))).alias("spans"))
    shared = F.expr("""transform(spans, s -> named_struct(
        'label', s.template.label, 'exact', s.template.exact, 'start', s.start, 'end', s.end,
        'share', least(1D, s.votes / copies / s.template.votes)))""")
    long = "s.`end` - s.start > 2 * s.template.length"
    short = f"s.votes < copies * s.template.votes * if(s.template.exact, 1, {SHARE})"
    verified = per_text.withColumn("spans", F.expr(f"filter(spans, s -> NOT ({long} OR {short}))"))
    return verified.select("doc_id", "n_words", shared.alias("spans"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
