"""License statements in texts: named licenses, and statements that repeat the wording of known templates.

A template matches a block of text that holds at least a given share of the template's words. Finding all such pairs is a
join on set similarity. Words are ordered by how many blocks of the corpus hold them, rarest first, and three facts spare
nearly all comparisons without losing a pair:

- prefix: sets that share enough words share one among the first few of either;
- length: a block with fewer words than must be shared can't match;
- position: once sets meet at a word, what stands behind it bounds how many words they can share.

Pairs that are left are compared word by word. Blocks are overlapping windows of words, so statements match wherever lines
break. Everything runs as DataFrame operations; templates are the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import stored

#: Names of licenses and the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wordings of license statements, by label.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd", "licensed under the bsd license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons attribution"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)

#: What stands between words: all of ASCII but digits and small letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    words: list[str]
    least: int  # words that a block must share


def words(text: Column) -> Column:
    """The words of a text in order, lower-cased; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def phrase_starts(words: Column, phrase: str) -> Column:
    """Numbers of the words, from 0, where ``phrase`` starts."""
    wanted = phrase.split()
    found = F.filter(
        F.sequence(F.lit(0), F.size(words) - len(wanted)),
        lambda k: F.forall(F.array(*map(F.lit, range(len(wanted)))), lambda j: F.get(words, k + j) == F.get(F.array(*map(F.lit, wanted)), j)),
    )
    there = F.array_contains(words, max(wanted, key=len)) & (F.size(words) >= len(wanted))
    return F.when(there, found).otherwise(F.array().cast("array<int>"))


def blocks(words: Column, kept: Sequence[str], size: int) -> Column:
    """Windows of ``size`` words, each overlapping half of the one before: ``start`` and those of its words in ``kept``."""
    step = size // 2
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - step - 1, F.lit(0)), F.lit(step))
    vocabulary = F.array(*map(F.lit, kept))
    return F.transform(starts, lambda k: F.struct(k.alias("start"), F.array_intersect(vocabulary, F.slice(words, k + 1, size)).alias("shared")))


def matches(texts: DataFrame, templates: Sequence[tuple[str, str]], threshold: float) -> DataFrame:
    """All pairs of a block and a template where the block holds at least ``threshold`` of the template's words.

    ``texts`` has ``row``, which names a text, and ``blocks``. Returns ``row``, ``start``, ``label`` and ``containment``.
    """
    spark = texts.sparkSession
    held = texts.select("row", F.explode("blocks").alias("block")).select("row", "block.*")
    counts = held.select(F.explode("shared").alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}  # words of the templates only
    vocabulary = {w for _, text in templates for w in text.split()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    place = {w: k for k, w in enumerate(order)}
    known = [Template(label, sorted(set(text.split()), key=place.__getitem__), ceil(round(threshold * len(set(text.split())), 6))) for label, text in templates]

    index = [(w, i, k, t.label, t.words, t.least) for k, t in enumerate(known) for i, w in enumerate(t.words[: len(t.words) - t.least + 1])]
    prefixes = spark.createDataFrame(index, "word string, i int, template int, label string, words array<string>, least int")
    least = min(t.least for t in known)
    ordered = held.where(F.size("shared") >= least).withColumn("shared", F.array_intersect(F.array(*map(F.lit, order)), "shared"))
    first = F.slice("shared", 1, F.size("shared") - least + 1)
    met = ordered.select("row", "start", "shared", F.posexplode(first).alias("j", "word")).join(F.broadcast(prefixes), "word")
    behind = F.least(F.size("words") - F.col("i"), F.size("shared") - F.col("j"))  # words from the shared one on
    before = F.least("i", "j")
    common = F.size(F.array_intersect("shared", "words"))
    return (
        met.where((F.size("shared") >= F.col("least")) & (before + behind >= F.col("least")))
        .where(common >= F.col("least"))
        .select("row", "start", "template", "label", (common / F.size("words")).alias("containment"))
        .distinct()
        .drop("template")
    )


def scan(
    spark: SparkSession,
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    block_words: int = 64,
) -> DataFrame:
    """License statements in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_words``; ``n_base``, the places where a license of ``PHRASES`` is named, with the smallest and
    largest word number of these as ``first_word`` and ``last_word`` (else null); ``base_labels`` and ``labels``, the latter
    with those of matching templates, as sorted lists; and ``score``: 1 if a license is named, else the greatest share of a
    matching template's words, else 0.

    Templates longer than half of ``block_words`` could lie across blocks and aren't allowed. Null and empty texts have no
    words. Repeated rows and rows without an id are scanned like any others.
    """
    if any(len(text.split()) > block_words // 2 for _, text in templates):
        raise ValueError(f"templates can have up to {block_words // 2} words")
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    named = [(label, phrase_starts(F.col("words"), phrase)) for phrase, label in PHRASES.items()]
    read = docs.select(docs["doc_id"].alias("doc_id"), words(docs["text"]).alias("words")).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.array(*[F.struct(F.lit(label).alias("label"), starts.alias("starts")) for label, starts in named]).alias("named"),
        F.filter(blocks(F.col("words"), vocabulary, block_words), lambda b: F.size(b["shared"]) > 0).alias("blocks"),
    )
    texts = stored(spark, read.withColumn("row", F.monotonically_increasing_id()), "license-blocks")

    found = matches(texts, templates, threshold).groupBy("row").agg(F.collect_set("label").alias("matched"), F.max("containment").alias("best"))
    starts = F.flatten(F.transform("named", lambda x: x["starts"]))
    base = F.transform(F.filter("named", lambda x: F.size(x["starts"]) > 0), lambda x: x["label"])
    return (
        texts.select("row", "doc_id", "n_words", starts.alias("starts"), base.alias("base"))
        .join(found, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.size("starts").cast("bigint").alias("n_base"),
            F.array_min("starts").cast("bigint").alias("first_word"),
            F.array_max("starts").cast("bigint").alias("last_word"),
            F.array_sort(F.array_distinct("base")).alias("base_labels"),
            F.array_sort(F.array_union("base", F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
            F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        )
    )
