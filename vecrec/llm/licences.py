"""Licence notices found by a trained paragraph classifier and confirmed against their templates.

A multinomial logistic regression over hashed one- and two-word features tells
licence families and ``unknown`` apart.  It learns from notice templates, alone
and followed by lines of the corpus, and from about ``TRAINING_LINES`` lines of
the corpus as they are, drawn by hash.  Two kinds of stretches are classified:
every line, and every line short enough to be wrapped text together with the
next ones of its paragraph, so that a notice is found across line breaks.

A family is believed from the probability that at most a share
``FALSE_ALARMS`` of all ordinary stretches reach.  A prediction stands only if the
stretch also holds most word pairs of one of the family's templates.

Result: one row per notice, at the line where it begins.  Edge cases: null and
empty texts hold no notices; lines without letters or digits end a paragraph;
equal notices at one line of documents with the same id count once; of a wrapped
notice that is repeated at once, the last copy counts; lines drawn that hold part
of a template are no examples of ordinary text.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecrec.llm.storage import drawn, stored, tidied

FEATURES = 1 << 14
TRAINING_LINES = 6000
FALSE_ALARMS = 0.001
# Predictions below this are ordinary text, whatever they share with a template.
LIKELY = 0.01
# Share of a template's word pairs that a notice holds, and below which a stretch is ordinary text.
OVERLAP = 0.6
ORDINARY = 0.2
# Wrapped text: the longest line in characters, the most lines of a notice and the characters after which it is long enough.
WRAPPED = 160
WRAPPED_LINES = 12
REACH = 400
UNKNOWN = "unknown"

# Usual short notices of each licence family, and the sentences with which full licence texts begin.
TEMPLATES = [
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Use of this source code is governed by a BSD-style license."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
]


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: str | Column) -> Column:
    """Pairs of neighbouring words."""
    follow = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), follow, lambda a, b: F.concat_ws(" ", a, b))


def _features(stretches: DataFrame) -> DataFrame:
    """Words, word pairs and their hashed vector; ``stretches`` holds ``text``."""
    terms = stretches.withColumn("words", _words("text")).withColumn("pairs", _pairs("words")).withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms)


def _stretches(docs: DataFrame) -> DataFrame:
    """Every line that holds a word, alone (``more`` = 0) and, if short, joined with the ``more`` next lines of its paragraph."""

    def state(text: Column, more: Column, within: Column) -> Column:
        return F.struct(text.alias("text"), more.alias("more"), within.alias("within"))

    def join(done: Column, line: Column) -> Column:
        wanted = done["within"] & (F.length(done["text"]) < REACH) & line.rlike(r"[\p{L}\p{N}]")
        longer = state(F.concat(done["text"], F.lit(" "), F.substring(line, 1, REACH)), done["more"] + 1, F.lit(True))
        return F.when(wanted, longer).otherwise(state(done["text"], done["more"], F.lit(False)))

    def both(line: Column, place: Column) -> Column:
        alone = state(line, F.lit(0), F.lit(True))
        joined = F.aggregate(F.slice("lines", place + 2, F.lit(WRAPPED_LINES - 1)), alone, join)
        return F.struct(line.alias("line"), F.when(F.length(line) <= WRAPPED, joined).alias("joined"))

    lines = docs.select(F.col("doc_id").cast("bigint"), F.split("text", "\n").alias("lines"))
    rows = lines.select("doc_id", F.posexplode(F.transform("lines", both)).alias("paragraph", "at")).where(F.col("at.line").rlike(r"[\p{L}\p{N}]"))
    alone = F.struct(F.col("at.line").alias("text"), F.lit(0).alias("more"), F.lit(0).alias("head"))
    joined = F.struct(F.col("at.joined.text").alias("text"), F.col("at.joined.more").alias("more"), F.size(_words("at.line")).alias("head"))
    return rows.select("doc_id", "paragraph", F.explode(F.when(F.col("at.joined.more") > 0, F.array(alone, joined)).otherwise(F.array(alone))).alias("s")).select("doc_id", "paragraph", "s.*")


def _overlap(pairs: str | Column, notices: Column) -> Column:
    """The largest share of one notice's distinct word pairs that is among ``pairs``."""
    return F.array_max(F.transform(notices, lambda wanted: F.size(F.array_intersect(pairs, wanted)) / F.size(wanted)))


@tidied
def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (line number from 0), ``family``, ``probability`` and template ``overlap`` of every confirmed notice."""
    spark = docs.sparkSession
    names = [UNKNOWN, *sorted({family for family, _ in TEMPLATES})]
    templates = spark.createDataFrame([(k, f, t) for k, (f, t) in enumerate(TEMPLATES)], "number bigint, family string, text string").coalesce(1)
    known = templates.withColumn("words", _words("text")).select("family", F.array_distinct(_pairs("words")).alias("wanted")).collect()
    notices = F.lit([[r.wanted for r in known if r.family == name] for name in names[1:]])

    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    total = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where("trim(text) <> ''")
    plain = drawn(lines, ["doc_id", "paragraph"], TRAINING_LINES, total).withColumn("words", _words("text"))
    ordinary = stored(plain.where(_overlap(_pairs("words"), F.flatten(notices)) < ORDINARY).select("text"), "licence-sample")
    # Each line drawn also follows one template, so notices are known inside longer stretches too.
    number = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(len(TEMPLATES)))
    within = ordinary.select(number.alias("number"), F.col("text").alias("line")).join(F.broadcast(templates), "number")
    examples = within.select("family", F.concat_ws(" ", "text", "line").alias("text")).union(ordinary.select(F.lit(UNKNOWN), "text")).union(templates.select("family", "text"))
    label = F.array_position(F.lit(names), F.col("family")).cast("double") - 1
    trained = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40).fit(_features(examples).select(label.alias("label"), "features"))

    chances = trained.transform(_features(_stretches(docs))).withColumn("chances", F.slice(vector_to_array("probability"), 2, len(names) - 1)).drop("probability")
    best = chances.withColumn("probability", F.array_max("chances")).withColumn("best", F.array_position("chances", F.col("probability")).cast("int"))
    own = F.element_at(notices, F.col("best"))
    # A joined stretch is a notice of its first line only if that line holds a part of it.
    rest = F.slice("words", F.col("head") + 1, F.size("words"))
    begins = (F.col("more") == 0) | (F.col("probability") < LIKELY) | (_overlap("pairs", own) > _overlap(_pairs(rest), own))
    judged = stored(
        best.select("doc_id", "paragraph", "more", F.element_at(F.lit(names[1:]), F.col("best")).alias("family"), "probability", F.when(F.col("probability") >= LIKELY, _overlap("pairs", own)).otherwise(0.0).alias("overlap"), begins.alias("begins")),
        "licence-stretches",
    )
    cutoff = (judged.where(F.col("overlap") < ORDINARY).approxQuantile("probability", [1 - FALSE_ALARMS], 0.0001) or [0.5])[0]
    likely = judged.where((F.col("probability") >= cutoff) & (F.col("overlap") >= OVERLAP) & F.col("begins"))
    # Joined lines count where none of them is a notice alone, from the first line on.
    place = Window.partitionBy("doc_id", "family").orderBy("paragraph")
    alone = F.min(F.when(F.col("more") == 0, F.col("paragraph"))).over(place.rangeBetween(0, WRAPPED_LINES))
    wrapped = likely.withColumn("alone", alone).where((F.col("more") == 0) | F.col("alone").isNull() | (F.col("alone") > F.col("paragraph") + F.col("more")))
    before = F.max(F.when(F.col("more") > 0, F.lit(1))).over(place.rangeBetween(-1, -1))
    first = wrapped.withColumn("before", before).where((F.col("more") == 0) | F.col("before").isNull())
    return first.groupBy("doc_id", "paragraph", "family").agg(F.max("probability").alias("probability"), F.max("overlap").alias("overlap"))
