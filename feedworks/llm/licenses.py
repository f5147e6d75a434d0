"""License notices found by an exact set-similarity join, in DataFrame expressions only.

Every few neighbouring lines are a block of text, as notices are wrapped, and every notice template
is a set of words. Words are ordered by how often blocks hold them, rarest first. A block that holds enough of a template must share a word
with its rare prefix, be long enough, and have enough words left behind the shared one; what
passes these filters is compared in full, so no block above the threshold is missed.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import stored, table

CONTAINMENT = 0.9
# A template's sentence, wrapped at 70 columns and begun anywhere in a line, ends within so many lines.
BLOCK_LINES = 3

# Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Opening sentences of common license notices.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

_GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def phrase_pattern(phrases: list[str]) -> str:
    """Java pattern for whole phrases; its letter case option covers A-Z only."""
    spelled = "|".join(f"[{_GAP}]+".join(map(re.escape, phrase.split())) for phrase in phrases)
    return f"(?i)(?<![^{_GAP}])(?:{spelled})(?![^{_GAP}])"


def _words(text):
    return F.regexp_count(text, F.lit(_WORD)).cast("long")


def _strings(values: list[str]):
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licenses that each text names or quotes.

    A text has a template's label if ``BLOCK_LINES`` neighbouring lines hold at least
    ``containment`` of the template's distinct words. Returns one row per input row: ``doc_id``, ``n_words``, ``n_base``
    (places of ``phrases``), ``first_word`` and ``last_word`` (smallest and largest word number
    where a phrase starts, from 0), ``base_labels`` (array, from phrases), ``labels`` (array, from
    both) and ``score`` (largest containment found; 0.5 for a phrase alone). Null and empty texts
    have no words and no labels. Templates and phrases are few: their words are literals.
    """
    spark = docs.sparkSession
    sets = [(label, sorted(set(re.findall("[a-z0-9]+", text.lower())))) for label, text in templates]
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words in sets]
    vocabulary = sorted({word for _, words in sets for word in words})

    text, pattern = F.coalesce("text", F.lit("")), F.lit(phrase_pattern(list(phrases)))
    found = F.col("found")
    pieces = F.split("body", phrase_pattern(list(phrases)), -1)
    total = _words("body")
    label = F.create_map(*(F.lit(x) for phrase, name in phrases.items() for x in (phrase.replace(" ", ""), name)))
    names = F.transform("found", lambda m: F.get(F.map_values(F.map_filter(
        label, lambda k, _: k == F.lower(F.regexp_replace(m, f"[{_GAP}]+", "")))), F.lit(0)))
    own = F.transform(F.split("body", "\n"), lambda line: F.array_intersect(
        F.split(F.lower(line), "[^a-z0-9]+"), _strings(vocabulary)))
    blocks = F.filter(F.transform(F.sequence(F.lit(1), F.size("own")), lambda i: F.array_distinct(F.flatten(
        F.slice("own", i, BLOCK_LINES)))), lambda words: F.size(words) >= min(needed, default=1))
    scanned = stored(
        docs.select("doc_id", text.alias("body")).withColumns(
            {"found": F.regexp_extract_all("body", pattern, F.lit(0)), "own": own})
        .select("doc_id", total.alias("n_words"), F.size(found).cast("long").alias("n_base"),
                F.when(F.size(found) > 0, _words(F.get(pieces, F.lit(0)))).alias("first_word"),
                F.when(F.size(found) > 0, total - _words(F.element_at(pieces, -1)) - _words(F.element_at(found, -1))).alias("last_word"),
                F.array_sort(F.array_distinct(names)).alias("base_labels"), blocks.alias("blocks"),
                F.monotonically_increasing_id().alias("row")), "license-scan")

    lines = scanned.select("row", F.posexplode("blocks").alias("line", "words"))
    counts = {r["word"]: r["count"] for r in lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rank = {word: i for i, word in enumerate(order)}
    rare_first = [sorted(words, key=rank.get) for _, words in sets]
    prefixes = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(label).alias("label"), _strings(words).alias("template"), F.lit(least).alias("needed"),
                 F.lit(words[place]).alias("word"), F.lit(len(words) - place).alias("template_left"))
        for (label, _), words, least in zip(sets, rare_first, needed) for place in range(len(words) - least + 1)))))

    ordered = lines.withColumn("words", F.array_intersect(_strings(order), "words"))
    size = F.size("words")
    tokens = ordered.select("row", "line", "words", F.posexplode("words").alias("place", "word")).where(
        F.col("place") <= size - min(needed, default=1))
    close = tokens.join(F.broadcast(prefixes), "word").where(
        (size >= F.col("needed")) & (F.least(size - F.col("place"), "template_left") >= F.col("needed")))
    share = F.size(F.array_intersect("words", "template")) / F.size("template")
    quoted = close.select("row", "label", share.alias("share")).where(F.col("share") >= containment).groupBy("row").agg(
        F.collect_set("label").alias("quoted"), F.max("share").alias("share"))
    return scanned.drop("blocks").join(quoted, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("quoted", _strings([])))).alias("labels"),
        F.coalesce("share", F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and labels."""
    found = scan_licenses(table(spark, folder, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
