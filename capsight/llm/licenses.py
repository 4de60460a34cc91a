"""Finds licence texts: named licences, and passages that contain a notice.

A notice may be wrapped over lines, so texts are searched as one sequence of
words. A template matches where a window of about its length has at least a given
share of its distinct words. Texts are cut into blocks that overlap so far that
every window lies in one of them. Blocks with enough words of a template
are found by an exact set-similarity join on built-in functions, and only their
windows are compared. Words are put in one global order, rarest first; a match
must have one of the template's first words (prefix filter), enough words
(length filter), and enough words left from the first common one on (positional
filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from capsight.functions.columns import cut_lineage

#: Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
#: Notices of common licences, each with its label.
TEMPLATES = (
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of "
             "the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
)
#: Share of a template's distinct words that a matching window has.
CONTAINMENT = 0.85
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, in
    lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _least(size: Column, containment: float) -> Column:
    """Common words that a match needs of a template of ``size`` words."""
    return F.ceil(size * F.lit(containment) - 1e-9)


def _given(spark, templates) -> DataFrame:
    return spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                                 "template int, label string, text string").select(
        "template", "label", F.array_distinct(text_words(F.col("text"))).alias("wanted"),
        F.size(text_words(F.col("text"))).alias("length"))


def possible_texts(docs: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, n_words, seen, text): the only step that reads all texts.

    ``seen`` has the words of templates and phrases that occur anywhere in the
    text. The text is kept where they suffice for some template or phrase, as
    they must if a part of it matches, and is null elsewhere.
    """
    wanted = [(r.wanted, containment) for r in _given(docs.sparkSession, templates).collect()]
    wanted += [(p.split(), 1.0) for p in PHRASES]
    known = F.array(*map(F.lit, sorted({w for words, _ in wanted for w in words})))
    enough = [F.size(F.array_intersect("seen", F.array(*map(F.lit, words))))
              >= _least(F.lit(len(words)), share) for words, share in wanted]
    some = enough[0]
    for x in enough[1:]:
        some = some | x
    words = docs.select("doc_id", "text", text_words(F.col("text")).alias("words"))
    seen = words.select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                        F.array_intersect("words", known).alias("seen"))
    return cut_lineage(seen.select("doc_id", "n_words", "seen", F.when(some, F.col("text")).alias("text")))


def named_licences(texts: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_named, first_word, last_word, named) of
    ``possible_texts``: how often a phrase of ``PHRASES`` stands in the text,
    where the first and the last one start in words from 0 (null without any),
    and the distinct labels, sorted."""
    some = "|".join(PHRASES)
    line = F.when(F.col("text").isNotNull(), F.concat(
        F.lit(" "), F.array_join(text_words(F.col("text")), " "), F.lit(" ")))

    def place(before: Column) -> Column:
        return F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))
    count = sum((F.regexp_count("line", F.lit(f" {p}(?= )")) for p in PHRASES), F.lit(0))
    first = F.regexp_extract("line", f"(?s)^(.*?) (?:{some}) ", 1)
    last = F.regexp_extract("line", f"(?s)^(.*) (?:{some}) ", 1)
    labels = F.array_sort(F.array_distinct(F.array_compact(F.array(
        *(F.when(F.contains("line", F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items())))))
    found = F.col("n_named") > 0
    return texts.select("doc_id", "n_words", line.alias("line")).withColumn(
        "n_named", F.coalesce(count, F.lit(0)).cast("long")).select(
        "doc_id", "n_words", "n_named", F.when(found, place(first).cast("long")).alias("first_word"),
        F.when(found, place(last).cast("long")).alias("last_word"),
        F.when(found, labels).otherwise(F.array().cast("array<string>")).alias("named"))


def notice_blocks(texts: DataFrame, templates=TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, block, template, label, containment) of every block of words in
    ``possible_texts`` with a window that has at least that share of a
    template's distinct words. A window has room for as large a share of other
    words. ``block`` counts the overlapping blocks from 0 and ``template`` the
    given templates, whose number is small. The order of words is by the
    documents that have them, over all documents."""
    given = _given(texts.sparkSession, templates).withColumn(
        "width", F.ceil(F.col("length") / F.lit(containment) - 1e-9).cast("int"))
    widest = given.agg(F.max("width")).first()[0]
    often = texts.select(F.explode("seen").alias("word")).groupBy("word").count()
    order = Window.partitionBy("template").orderBy(F.coalesce("count", F.lit(0)), "word")
    ranked = given.select("*", F.size("wanted").alias("size"), F.explode("wanted").alias("word")).join(
        F.broadcast(often), "word", "left")  # at most the words of all templates
    prefix = ranked.withColumn("least", _least(F.col("size"), containment)).withColumn(
        "rank", F.row_number().over(order)).where("rank <= size - least + 1").drop("count")
    words = text_words(F.col("text"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all"), F.lit(1)), F.lit(widest))
    blocks = texts.where("text is not null").select("doc_id", "seen", words.alias("all")).select(
        "doc_id", "seen", F.posexplode(F.transform(starts, lambda at: F.slice("all", at, 2 * widest - 1))).alias(
            "block", "passage")).select(
        "doc_id", "block", "passage", F.array_intersect("passage", "seen").alias("words"))
    near = blocks.select("*", F.explode("words").alias("word")).join(F.broadcast(prefix), "word").where(
        F.size("words") >= F.col("least"))
    # The first common word in the global order is the one of least rank; from
    # there on, the template must still have enough words.
    first = near.groupBy("doc_id", "block", "template").agg(
        F.min("rank").alias("rank"), *(F.any_value(c).alias(c) for c in (
            "label", "size", "least", "width", "passage", "words", "wanted"))).where("size - rank + 1 >= least")
    windows = F.sequence(F.lit(1), F.greatest(F.size("passage") - F.col("width") + 1, F.lit(1)))
    common = F.array_max(F.transform(windows, lambda at: F.size(
        F.array_intersect(F.slice("passage", at, F.col("width")), "wanted"))))
    return first.where(F.size(F.array_intersect("words", "wanted")) >= F.col("least")).withColumn(
        "common", common).where("common >= least").select(
        "doc_id", "block", "template", "label", (F.col("common") / F.col("size")).alias("containment"))


def scan_licences(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Per document: what ``named_licences`` returns, all ``labels`` (named or
    by a notice; distinct and sorted) and ``score``, 1 for a named licence and
    else the highest containment of a notice, 0 without any. Null texts have no
    words."""
    texts = possible_texts(docs, containment=containment)
    notices = notice_blocks(texts, containment=containment).groupBy("doc_id").agg(
        F.collect_set("label").alias("noticed"), F.max("containment").alias("most"))
    return named_licences(texts).join(notices, "doc_id", "left").withColumns({
        "labels": F.array_sort(F.array_union("named", F.coalesce("noticed", F.array().cast("array<string>")))),
        "score": F.when(F.col("n_named") > 0, 1.0).otherwise(F.coalesce("most", F.lit(0.0)))}).drop("noticed", "most")
