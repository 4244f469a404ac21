"""Licence notices in documents, by phrase and by an exact set-similarity join.

A text block matches a notice when it holds at least a given share of the notice's
distinct words. Blocks are the lines and, as notices are often wrapped, all runs of words
about as long as a notice, across line ends. The join finds every such pair: words are ordered by their
frequency over all blocks, rarest first; a matching block must share one of a notice's
first words in that order (prefix filter), hold enough notice words at all (length
filter), and have enough words left after the first shared one (positional filter). What
passes is counted exactly. Only DataFrame operations are used.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import keep

THRESHOLD = 0.8

# Phrases that name a licence or a reservation of rights by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence notices as they usually stand in files, by label.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under "
                  "the terms of the GNU General Public License as published by the Free Software "
                  "Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
           "or without fee is hereby granted",
    "mit": "Released under the MIT License",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                  "this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

# Words without which a notice would be that of another licence, or of none.
REQUIRED = {"apache-2.0": ["apache"], "cc-by-nc-4.0": ["by", "cc", "nc"], "gpl-3.0": ["3", "general", "public"],
            "gpl-notice": ["general", "public"], "mit": ["mit"], "mpl-2.0": ["mozilla"]}


def plain(text: Column) -> Column:
    """``text`` as words with single blanks between them: A-Z lower-cased; digits, letters
    and non-ASCII characters form words. Line breaks stay, as words of their own."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spread = F.replace(lower, F.lit("\n"), F.lit(" \n "))
    return F.trim(F.regexp_replace(spread, r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> Column:
    """How often ``phrase`` stands in ``words`` (single blanks between and around them), and
    the word numbers of its first and last place."""
    parts = F.split(words, f"(?<= ){phrase}(?= )", -1)
    n = F.size(parts) - 1
    last = _blanks(words) - _blanks(F.element_at(parts, -1)) - phrase.count(" ") - 1
    none = F.struct(F.lit(0).alias("n"), F.lit(None).cast("int").alias("first"),
                    F.lit(None).cast("int").alias("last"))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), F.struct(
        n.alias("n"), (_blanks(parts[0]) - 1).alias("first"), last.alias("last"))).otherwise(none)


def runs(words: Column, held: Column, notice: str, threshold: float) -> Column:
    """The distinct words of ``notice`` in every run of ``words`` (single blanks between
    them) that is about as long and holds enough of them. ``held`` has the notice words of
    the whole text: only texts with enough of them are looked through."""
    known = sorted(set(_words(notice)))
    need, span = ceil(len(known) * threshold - 1e-9), ceil(len(_words(notice)) / threshold)
    places = F.filter(F.transform(F.split(words, " "), lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda p: p["word"].isin(known))

    def run(places: Column, first: Column, i: Column) -> Column:
        near = F.filter(F.slice(places, i + 1, span), lambda p: p["at"] < first["at"] + span)
        return F.array_sort(F.array_distinct(F.transform(near, lambda p: p["word"])))

    # The outer array has one item, so that the places are found once and not for each run.
    found = F.flatten(F.transform(F.array(places), lambda all_places: F.transform(
        all_places, lambda first, i: run(all_places, first, i))))
    return F.when(F.size(F.array_intersect(held, F.array(*map(F.lit, known)))) >= need, F.filter(
        found, lambda r: F.size(r) >= need)).otherwise(F.array().cast("array<array<string>>"))


def match_notices(blocks: DataFrame, notices: dict[str, str] = NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Every (``words``, ``notice``, ``share``) where the block holds at least ``threshold``
    of the notice's words, with all that are ``REQUIRED``. ``blocks`` has the distinct notice words of each block as an
    array ``words``; equal arrays are joined once."""
    spark = blocks.sparkSession
    sets = keep(spark, blocks.groupBy("words").agg(F.count("*").alias("n")), "blocks")
    seen = {r.word: r.n for r in sets.select(F.explode("words").alias("word"), "n").groupBy("word")
            .agg(F.sum("n").alias("n")).collect()}  # at most the notices' own words
    templates = {k: sorted(set(_words(t)), key=lambda w: (seen.get(w, 0), w)) for k, t in notices.items()}
    order = sorted({w for t in templates.values() for w in t}, key=lambda w: (seen.get(w, 0), w))
    need = {k: ceil(len(t) * threshold - 1e-9) for k, t in templates.items()}
    prefixes = spark.createDataFrame(
        [(w, k, i, len(t), need[k], t) for k, t in templates.items()
         for i, w in enumerate(t[:len(t) - need[k] + 1])],
        "word string, notice string, notice_at int, notice_size int, need int, all array<string>")
    required = F.create_map(*[x for k in templates for x in (
        F.lit(k), F.array(*map(F.lit, REQUIRED.get(k, []))).cast("array<string>"))])
    complete = F.size(F.array_except(required[F.col("notice")], "words")) == 0
    ranks = F.array(*map(F.lit, order))
    ranked = sets.select("words", F.size("words").alias("size"), F.posexplode(F.array_sort(
        F.transform("words", lambda w: F.array_position(ranks, w)))).alias("at", "rank"))
    ranked = ranked.withColumn("word", F.element_at(ranks, F.col("rank").cast("int")))
    left = F.least(F.col("notice_size") - F.col("notice_at"), F.col("size") - F.col("at"))
    shared = F.size(F.array_intersect("words", "all"))
    # The first shared word leaves the most room, so a matching pair has a row that passes.
    return (ranked.join(F.broadcast(prefixes), "word")
            .where((F.col("size") >= F.col("need")) & (left >= F.col("need")))
            .where((shared >= F.col("need")) & complete)
            .select("words", "notice", (shared / F.col("notice_size")).alias("share")).distinct())


def find_licences(docs: DataFrame, notices: dict[str, str] = NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Licence phrases and notices of every document.

    One row per row of ``docs``: doc_id, n_words, n_base (places of the phrases), first_word
    and last_word (smallest and largest start, words counted from 0, else null),
    base_labels, labels (with those of the notices), score (the largest share of a notice
    found, 1 for a phrase, else 0). Null and empty texts have no words and no labels.
    Documents without an id, and repeated rows, are treated like any other.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in notices.values() for w in _words(t)})
    least = ceil(threshold * min(len(set(_words(t))) for t in notices.values()) - 1e-9)
    lines = F.split(F.col("plain"), "\n")
    by_line = F.transform(lines, lambda line: F.array_sort(F.array_distinct(F.filter(
        F.split(line, " "), lambda w: w.isin(vocabulary)))))
    text = docs.select("doc_id", plain(F.coalesce("text", F.lit(""))).alias("plain"))
    words = F.concat(F.lit(" "), F.trim(F.replace(F.replace("plain", F.lit("\n "), F.lit("")),
                                                  F.lit("\n"), F.lit(""))), F.lit(" "))
    text = text.select("doc_id", by_line.alias("by_line"), F.regexp_replace(
        words, "^ +$", " ").alias("words"))
    text = text.select("*", F.array_distinct(F.flatten("by_line")).alias("held"))
    text = text.select("doc_id", "words", F.concat(
        F.filter("by_line", lambda b: F.size(b) >= least),
        *[runs(F.col("words"), F.col("held"), t, threshold) for t in notices.values()]).alias("blocks"))
    places = [phrase_places(F.col("words"), p).alias(f"p{i}") for i, p in enumerate(PHRASES)]
    found = keep(spark, text.select(
        "doc_id", F.array_distinct("blocks").alias("blocks"), F.xxhash64("blocks").alias("one"),
        F.xxhash64(F.lit(1), "blocks").alias("two"),  # together, a 128-bit name of the blocks
        (_blanks(F.col("words")) - 1).cast("long").alias("n_words"), *places), "phrases")

    matches = match_notices(found.select(F.explode("blocks").alias("words")), notices, threshold)
    by_blocks = (found.where(F.size("blocks") > 0).select("one", "two", F.explode("blocks").alias("words"))
                 .join(matches, "words").groupBy("one", "two")
                 .agg(F.collect_set("notice").alias("notices"), F.max("share").alias("share")))
    ps = [F.col(f"p{i}") for i in range(len(PHRASES))]
    base = F.array_compact(F.array(*[F.when(p["n"] > 0, F.lit(v))
                                     for p, v in zip(ps, PHRASES.values())]))
    total = sum((p["n"] for p in ps[1:]), ps[0]["n"])
    return found.join(keep(spark, by_blocks, "notices"), ["one", "two"], "left").select(
        "doc_id", "n_words", total.cast("long").alias("n_base"),
        F.least(*[p["first"] for p in ps]).cast("long").alias("first_word"),
        F.greatest(*[p["last"] for p in ps]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(
            base, F.coalesce("notices", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(total > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _words(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
