"""License notices in texts, by an exact set-similarity join with notice templates.

A text block is any run of consecutive words no longer than a template's words divided by its
threshold. It meets the template if it contains at least that share of the template's distinct
words. Words are ordered by how rare they are in the whole corpus. A block that meets the
template must hold one of its rarest words (prefix filter), so only places of those words are
looked at; around them, the words left must suffice (length filter), as must the template's
words from that place in the order on (positional filter), before blocks are compared. Words that tell licenses apart, such as a
version, must be in the block, and words of related licenses must not.

Every step is a DataFrame or SQL expression; what is joined to the words of the texts is the
table of templates, whose size is fixed here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.session import materialize


@dataclass(frozen=True)
class Template:
    """A notice. With ``exact`` all its words must follow each other as written. A block must hold
    all words of ``required`` and none of ``barred``."""

    label: str
    words: str
    threshold: float = 0.8
    exact: bool = False
    required: str = ""
    barred: str = ""


#: Phrases that name a license or claim by themselves.
PHRASES = (
    Template("cc-by", "cc by", 1.0, exact=True),
    Template("gpl", "general public license", 1.0, exact=True),
    Template("reserved", "all rights reserved", 1.0, exact=True),
)
_GNU = "licensed under the gnu {} license version {}"
_GNU_TERMS = ("under the terms of the gnu {} license as published by the free software foundation "
              "either version {} of the license")
_GNU_KINDS = "lesser library affero"


def _gnu(label: str, kind: str, version: str) -> tuple[Template, ...]:
    """The short and the long notice of a license of the GNU family."""
    own = " ".join(word for word in kind.split() if word in _GNU_KINDS)
    barred = " ".join(word for word in _GNU_KINDS.split() if word not in own)
    return tuple(Template(label, notice.format(kind, version), required=f"gnu {own} {version}",
                          barred=barred) for notice in (_GNU, _GNU_TERMS))


#: Customary notices of public licenses, as lower-case words.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", required="apache 2"),
    Template("boost-1.0", "distributed under the boost software license version 1 0",
             required="boost"),
    Template("bsd", "redistribution and use in source and binary forms with or without "
                    "modification are permitted provided that the following conditions are met"),
    Template("bsd", "redistributions of source code must retain the above copyright notice this "
                    "list of conditions and the following disclaimer"),
    Template("bsd", "redistributions in binary form must reproduce the above copyright notice "
                    "this list of conditions and the following disclaimer in the documentation "
                    "and or other materials provided with the distribution"),
    Template("cc-by-4.0", "licensed under cc by 4 0", required="cc by 4", barred="nc nd sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", required="cc by nc", barred="nd sa"),
    Template("cc-by-nc-sa", "licensed under cc by nc sa 4 0", required="cc by nc sa"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", required="cc by nd", barred="nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", required="cc by sa", barred="nc"),
    *_gnu("agpl-3.0", "affero general public", "3"),
    *_gnu("gpl-2.0", "general public", "2"),
    *_gnu("gpl-3.0", "general public", "3"),
    *_gnu("lgpl-2.1", "lesser general public", "2 1"),
    *_gnu("lgpl-3.0", "lesser general public", "3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose "
                    "with or without fee is hereby granted provided that the above copyright "
                    "notice and this permission notice appear in all copies"),
    Template("mit", "released under the mit license", required="mit"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
                    "of this software and associated documentation files"),
    Template("mit", "the above copyright notice and this permission notice shall be included in "
                    "all copies or substantial portions of the software"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public "
                        "license v 2 0", required="mozilla 2"),
)
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-case words (A-Z only) of a text: runs of letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _templates(words: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """One row per prefix word of each template: ``word`` and its ``place`` in the order of
    rarity, the template's columns, its distinct words in order, how many of them must match,
    and how many words a block has at most."""
    rows = [(n, t.label, t.words.split(), t.threshold, t.exact, t.required.split(),
             t.barred.split()) for n, t in enumerate(templates)]
    known = words.sparkSession.createDataFrame(
        rows, "template int, label string, phrase array<string>, threshold double, exact boolean, "
              "required array<string>, barred array<string>")
    vocabulary = known.select(F.explode("phrase").alias("word")).distinct()
    frequency = (words.select(F.explode("words").alias("word"))
                 .join(F.broadcast(vocabulary), "word").groupBy("word").count())
    ordered = (known.select("*", F.explode(F.array_distinct("phrase")).alias("word"))
               .join(frequency, "word", "left")
               .groupBy(*known.columns)
               .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)), "word")))
                    .getField("word").alias("ordered")))
    return materialize(
        ordered.withColumn("needed", F.expr("cast(ceil(size(ordered) * threshold - 1e-9) AS int)"))
        .withColumn("longest", F.expr("cast(floor(size(phrase) / threshold + 1e-9) AS int)"))
        .select("*", F.expr("posexplode(slice(ordered, 1, size(ordered) - needed + 1))")
                .alias("place", "word")))


def license_places(words: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Places where templates match, for rows of ``id`` and ``words``: ``id``, ``label``,
    ``exact``, ``start`` (in words from 0) and ``score``, the share of the template's words.

    An exact template gives a row per place. Another gives a row for each place of one of its
    rare words that stands in a block meeting the threshold, with the best such block's score.
    """
    known = _templates(words, templates)
    rare, longest = known.agg(F.collect_set("word"), F.max("longest")).first()
    listed = ", ".join(f"'{word}'" for word in rare)
    places = words.select("id", F.expr(f"""inline(transform(
        array_compact(transform(words, (w, i) -> if(w IN ({listed}), i, NULL))),
        i -> struct(i AS at, words[i] AS word, greatest(0, i - {longest - 1}) AS first,
                    slice(words, greatest(0, i - {longest - 1}) + 1,
                          least(i, {longest - 1}) + {longest}) AS near)))"""))
    blocks = (places.join(F.broadcast(known), "word")
              .withColumn("from", F.expr("greatest(0, at - longest + 1)"))
              .withColumn("near", F.expr("slice(near, from - first + 1, at - from + longest)"))
              .withColumn("rest", F.expr("slice(ordered, place + 1, size(ordered))"))
              .where("size(near) >= needed AND size(array_intersect(near, rest)) >= needed"))
    exact = (blocks.where("exact")
             .withColumn("start", F.expr("at + 1 - cast(array_position(phrase, word) AS int)"))
             .where("start >= from AND slice(near, start - from + 1, size(phrase)) = phrase")
             .select("id", "label", "exact", "start", F.lit(1.0).alias("score")))
    similar = (blocks.where("NOT exact")
               .where("size(array_except(required, near)) = 0")
               .withColumn("shared", F.expr(
                   "array_max(transform(transform(transform(sequence(0, at - from), "
                   "s -> slice(near, s + 1, longest)), "  # each run ends before a barred word
                   "run -> slice(run, 1, coalesce(array_min(transform(barred, "
                   "b -> nullif(array_position(run, b), 0))) - 1, longest))), "
                   "run -> if(size(array_except(required, run)) > 0, 0, "
                   "size(array_intersect(run, rest)))))"))
               .where("shared >= needed")
               .select("id", "label", "exact", F.col("at").alias("start"),
                       F.expr("shared / size(ordered)").alias("score")))
    return exact.unionByName(similar)


def scan_licenses(df: DataFrame, id_column: str, text_column: str,
                  phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """License findings per id: ``n_words``; ``n_base``, the places of phrases, and the
    ``first_word`` and ``last_word`` where one starts (null if none); ``base_labels`` of phrases
    and ``labels`` of phrases and notices, sorted and joined by commas; ``score``, the largest
    share of a template's words found, 0 if no template matches.

    A null text has no words. Rows that repeat an id are taken together as one document: words and
    places of all of them count, each row's from 0. So are rows without an id. An empty table gives an empty result. Other columns are left out.
    """
    words = df.select(df[id_column].alias("id"),
                      words_of(df[text_column].cast("string")).alias("words"))
    places = license_places(words, phrases + notices)
    counted = words.select("id", F.size("words").cast("long").alias("n_words"))
    base = F.when(F.col("exact"), F.col("start").cast("long"))
    return (counted.unionByName(places, allowMissingColumns=True).groupBy("id").agg(
        F.sum("n_words").alias("n_words"), F.count(base).alias("n_base"),
        F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",")
        .alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score")).withColumnRenamed("id", id_column))
