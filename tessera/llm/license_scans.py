"""Licence phrases and notices in texts, found by voting on diagonals.

Every run of three words of a text is joined to the places where templates have the same run.
A hit at word i of the text and word j of a template votes for the diagonal i - j. A phrase
stands wherever a diagonal has all its votes. For a longer notice, neighbouring diagonals are
merged, since a few words may have been added or left out, and most of its runs must be there.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (label, phrase): a licence is named wherever the phrase's words stand one after another.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: (label, notice): standard wording that the licences ask to be kept with a work.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software",
    ),
    (
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)
RUN = 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Digits, letters and everything beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def template_words(text: str) -> list[str]:
    """Words of a template, cut as those of the texts."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(str.maketrans(UPPER, UPPER.lower())))


def word_runs(text: Column) -> Column:
    """Each word with the two after it, by the number of the first; the last two are shorter."""
    words = F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))
    # the list is bound to a name, or every run would cut the text into words again
    joined = F.transform(F.array(words), lambda w: F.transform(w, lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1), F.get(w, i + 2))))
    return joined[0]


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_share: float = 0.8,
) -> DataFrame:
    """Where each whole text names a licence or quotes its notice.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case. Returns
    doc_id, n_words and ``spans``, an array of (first, last, label, phrase, share) in order:
    the numbers of its first and last word, whether it is an exact phrase, and the share of the
    template's three-word runs found there. A notice needs ``min_share`` of them, in a span at
    most a quarter longer than itself. Templates need three words.

    One row per input row, repeated and null ids included; null and empty texts have no words
    and no spans. Other columns of ``docs`` are left out, whatever their names.
    """
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        words = template_words(text)
        if len(words) < RUN:
            raise ValueError(f"a template needs {RUN} words: {text!r}")
        slack = 0 if number < len(phrases) else len(words) // 10
        for at in range(len(words) - RUN + 1):
            rows.append((" ".join(words[at : at + RUN]), number, at, label, len(words), slack, number < len(phrases)))
    schema = "words string, template int, at int, label string, size int, slack int, phrase boolean"
    templates = docs.sparkSession.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("words"))

    # equal rows have equal spans, so the id and the text's hash are key enough
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    # the outer form keeps Spark from testing the list before it is made
    runs = keyed.select("doc_id", "text_hash", F.posexplode_outer(word_runs(F.col("text"))).alias("place", "run"))
    runs = runs.withColumn("run_hash", F.xxhash64("run"))
    # the templates come from a list in the driver's memory, which bounds what is broadcast
    same = (F.col("run_hash") == F.col("hash")) & (F.col("run") == F.col("words"))
    hits = runs.join(F.broadcast(templates), same).withColumn("diagonal", F.col("place") - F.col("at"))

    key = ["doc_id", "text_hash", "template"]
    along = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    grouped = hits.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("long"))
    grouped = grouped.withColumn("band", F.sum("apart").over(along.rangeBetween(Window.unboundedPreceding, 0)))
    spans = grouped.groupBy(*key, "label", "size", "phrase", "band").agg(
        F.min("place").alias("first"),
        (F.max("place") + RUN - 1).alias("last"),
        (F.count_distinct("at") / (F.col("size") - RUN + 1)).alias("share"),
    )
    spans = spans.where(
        F.when(F.col("phrase"), F.col("share") == 1).otherwise(
            (F.col("share") >= min_share) & (F.col("last") - F.col("first") < 1.25 * F.col("size"))
        )
    )
    ends = [F.col(c).cast("long").alias(c) for c in ("first", "last")]
    span = F.struct(*ends, "label", "phrase", "share")
    found = spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})

    n_words = F.regexp_count("text", F.lit(WORD.replace("a-z", "a-zA-Z"))).cast("long")
    sized = keyed.select("doc_id", "text_hash", n_words.alias("n_words"))
    at_doc = sized.doc_id.eqNullSafe(found.found_id) & (sized.text_hash == found.found_hash)
    empty = F.expr("cast(array() as array<struct<first: long, last: long, label: string, phrase: boolean, share: double>>)")
    return sized.join(found, at_doc, "left").select("doc_id", "n_words", F.coalesce("spans", empty).alias("spans"))


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """Places of phrases and labels of each text; takes the result of :func:`scan_licenses`.

    first_word and last_word are the first words of the first and last phrase, null without
    one. base_labels come from phrases alone, labels from notices too. ``score`` is the highest
    share of a template found, 0 without spans.
    """
    labels = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return scanned.withColumn("places", F.expr("filter(spans, s -> s.phrase)")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.expr("array_min(places.first)").alias("first_word"),
        F.expr("array_max(places.first)").alias("last_word"),
        F.expr(labels.format("places")).alias("base_labels"),
        F.expr(labels.format("spans")).alias("labels"),
        F.coalesce(F.expr("array_max(spans.share)"), F.lit(0.0)).alias("score"),
    )
