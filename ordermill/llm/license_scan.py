"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of every document is joined by its hash to the
places where that pair stands in a template. A match votes for the diagonal
"place in the document minus place in the template": a verbatim copy puts all
its votes on one diagonal, a copy with inserted or missing words spreads them
over neighbouring ones. Neighbouring diagonals are merged, and each merged span
is verified: enough different places of its template must have voted, however
often each did, and a word that tells the template from similar ones must stand
where it belongs.

All of it is one pass over the documents: votes are gathered before the shuffle,
so what moves is a few rows per document, whatever its length.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ordermill.llm.tables import ascii_words


class Template(NamedTuple):
    """A text to find. ``share`` of its word pairs must vote; diagonals up to
    ``slack`` words apart are merged. ``telling`` has the spellings of a word that
    similar texts lack, first the one in ``text``; one of them must stand within
    ``slack`` words of its place."""

    label: str
    text: str
    share: float = 1.0
    slack: int = 0
    telling: tuple[str, ...] = ()


#: Names of licenses; a place counts when the words stand there consecutively.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

#: License names in the machine-readable line of a source file.
IDENTIFIERS = tuple(
    Template(label, f"spdx license identifier {name}")
    for label, name in (
        ("mit", "mit"), ("apache", "apache"), ("gpl", "gpl"), ("lgpl", "lgpl"), ("agpl", "agpl"), ("bsd", "bsd"),
        ("isc", "isc"), ("mpl", "mpl"), ("cc-by-nc", "cc by nc"), ("cc-by-sa", "cc by sa"),
    )
)

#: Opening sentences of common licenses and notices, found with small changes too.
NOTICES = IDENTIFIERS + tuple(
    Template(label, text, 0.7, 3, tuple(telling))
    for label, text, *telling in (
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files to deal in the software without restriction"),
        ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
                   "license at http www apache org licenses license 2 0"),
        ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                "general public license as published by the free software foundation"),
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                "provided that the following conditions are met"),
        ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
        ("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
        ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
         "noncommercial", "non commercial"),
        ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
         "sharealike", "share alike"),
    )
)


def _places(templates: list[Template]) -> list[str]:
    """Names of the 64-bit columns that together have a bit for every word of the longest template."""
    longest = max((len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.text.lower())) for t in templates), default=0)
    return [f"places_{k}" for k in range(longest // 64 + 1)]


def _template_pairs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """One row per word pair of a template: a table as small as the templates."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(t.text).alias("text"), F.lit(t.slack).alias("slack"),
                 F.lit(t.share).cast("double").alias("share"),
                 F.lit(f" ({'|'.join(t.telling)}) " if t.telling else "").alias("telling"),
                 F.lit(t.telling[0] if t.telling else "").alias("told_first"))
        for i, t in enumerate(templates)
    ])
    words = spark.range(1).select(F.inline(rows)).withColumn("t_words", ascii_words("text"))
    told_at = F.array_position("t_words", F.col("told_first")) - 1
    at = words.select("template", "slack", "share", "telling", told_at.alias("told_at"), "t_words", (F.size("t_words") - 1).alias("n_pairs"),
                      F.posexplode("t_words").alias("t_at", "first"))
    second = F.get("t_words", F.col("t_at") + 1)
    return at.where(second.isNotNull()).select(
        "template", "slack", "share", "telling", "told_at", "n_pairs", "t_at", "first", second.alias("second"),
        F.xxhash64("first", second).alias("t_pair"),
        *[F.expr(f"if(t_at div 64 = {k}, shiftleft(1L, t_at % 64), 0L)").alias(c) for k, c in enumerate(_places(templates))])


def license_spans(docs: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """Spans of ``docs`` that match a template, and one row for each document without any.

    Columns: ``_row`` (one value per input row), ``_id`` (the document's
    ``doc_id``), ``n_words``, then ``template`` (index in ``templates``),
    ``first_word``, ``last_word`` and ``score`` (share of the template's word
    pairs found). The last four are null where nothing matched.
    """
    own = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").alias("_id"),
                      ascii_words(text).alias("_words"))
    # The outer form keeps documents without words.
    placed = own.select("_row", "_id", "_words", F.size("_words").cast("long").alias("n_words"),
                        F.posexplode_outer("_words").alias("_at", "_word"))
    following = F.get("_words", F.col("_at") + 1)
    hashed = placed.withColumn("_pair", F.xxhash64("_word", following))
    pairs = F.broadcast(_template_pairs(docs.sparkSession, templates))
    same_words = (F.col("_word") == F.col("first")) & (following == F.col("second"))
    # Words around the place where the diagonal expects the telling word.
    expected = F.col("_at") - F.col("t_at") + F.col("told_at")
    start = F.greatest(expected - F.col("slack"), F.lit(0))
    around = F.slice("_words", (start + 1).cast("int"), F.greatest(expected + F.col("slack") + 2 - start, F.lit(0)).cast("int"))
    near = F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" "))
    # A lambda here would end code generation, and every word's row would then hold a copy of its whole text.
    told = F.when(F.col("telling") != "", F.rlike(near, F.col("telling"))).otherwise(True)
    places = _places(templates)
    votes = (
        hashed.join(pairs, (F.col("_pair") == F.col("t_pair")) & same_words, "left")
        .groupBy("_row", "_id", "n_words", "template", "slack", "share", "n_pairs",
                 (F.col("_at") - F.col("t_at")).alias("diagonal"))
        .agg(*[F.bit_or(c).alias(c) for c in places], F.max(told).alias("told"),
             F.min("_at").alias("from"), F.max("_at").alias("to"))
    )
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    merged = (
        votes.withColumn("_span", F.sum(F.coalesce(far, F.lit(True)).cast("int")).over(along))
        .groupBy("_row", "_id", "n_words", "template", "slack", "share", "n_pairs", "_span")
        .agg(*[F.bit_or(c).alias(c) for c in places], F.max("told").alias("told"),
             (F.max("diagonal") - F.min("diagonal")).alias("shift"),
             F.min("from").alias("from"), F.max("to").alias("to"))
        .withColumn("voted", reduce(add, [F.bit_count(c) for c in places]))
    )
    # Places on diagonals close together rise as the template does; in scrambled text they drift away.
    in_order = F.col("shift") <= 2 * F.col("slack")
    found = F.col("told") & in_order & (F.col("voted") >= F.col("share") * F.col("n_pairs"))
    return merged.select(
        "_row", "_id", "n_words",
        F.when(found, F.col("template")).alias("template"),
        F.when(found, F.col("from").cast("long")).alias("first_word"),
        F.when(found, F.col("to").cast("long") + 1).alias("last_word"),
        F.when(found, F.col("voted") / F.col("n_pairs")).alias("score"),
    )


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (needs ``doc_id`` and ``text``) with its licenses.

    - ``n_words``: words of the text; ``n_base``: places of all ``phrases``;
      ``first_word`` and ``last_word``: the first word of the earliest and of
      the latest place, from 0, null without one.
    - ``base_labels``: labels of the phrases found; ``labels``: those and the
      labels of the notices; both distinct, sorted and comma-joined.
    - ``score``: the largest share of a template that was found.

    A null or empty text has no words and no labels. Repeated rows each give a
    row. A null ``doc_id`` stays null. Other columns are neither read nor kept.
    """
    templates = [*phrases, *notices]
    label = F.element_at(F.array(*[F.lit(t.label) for t in templates]), F.col("template") + 1)
    is_phrase = F.col("template") < len(phrases)
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (
        license_spans(docs, templates)
        .groupBy("_row", "_id", "n_words")
        .agg(
            F.count(F.when(is_phrase, True)).alias("n_base"),
            F.min(F.when(is_phrase, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_phrase, F.col("first_word"))).alias("last_word"),
            joined(F.when(is_phrase, label)).alias("base_labels"),
            joined(label).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        )
        .withColumnRenamed("_id", "doc_id")
        .drop("_row")
    )
