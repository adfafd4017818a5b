"""License statements in documents: fixed phrases, and text blocks that contain a known notice.

A notice is a set of words.  A block contains it when it holds at least the
asked share of these words; of short statements such as "MIT License" it must
hold every word.  A block is a line, or a run of words that may cross lines, so
that wrapped notices are found.  The notice's words are ordered by how many
documents have them; a text that contains enough of them must hold one of the
rarest few, so only such texts are compared.  All steps are column functions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.materialize import materialize
from tessera.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Opening words of common notices, by the label they give.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl": "this work is licensed under the gnu general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}
#: Short statements with their labels; all words must stand together.
STATEMENTS = {
    "apache license": "apache", "apache 2 0": "apache", "bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd",
    "cc by nc": "cc-by-nc", "gnu gpl": "gpl", "mit license": "mit", "mozilla public license": "mpl",
}
SHARE = 0.8
#: A notice may be spread over a run of this many times its own words.
ROOM = 2


def lower_words(text: Column) -> Column:
    """The words of a text, A-Z folded."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN), "")


def phrase_places(docs: DataFrame, keep: list[str], phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Columns ``keep``, ``n_words`` and ``places`` (``start`` and ``label``, by phrase) of every row.

    Null and empty texts have no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Only texts that show a phrase at all are cut into an array of words.
    shown = "|".join(BETWEEN.join(phrase.split()) for phrase in phrases)
    words = docs.select(*keep, F.size(F.array_remove(F.split(text, BETWEEN), "")).cast("long").alias("n_words"),
                        F.when(text.rlike(f"(?i){shown}"), lower_words(text)).alias("_words"))

    def starts(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def fits(at: Column) -> Column:
            same = F.get("_words", at) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (F.get("_words", at + k) == part)
            return F.coalesce(same, F.lit(False))

        return F.transform(F.filter(F.sequence(F.lit(0), F.size("_words") - 1), fits),
                           lambda at: F.struct(at.cast("long").alias("start"), F.lit(label).alias("label")))

    found = F.when(F.size("_words") > 0, F.concat(*(starts(*p) for p in phrases.items())))
    return words.select(*keep, "n_words", F.coalesce(found, F.array().cast("array<struct<start:bigint,label:string>>")).alias("places"))


def notice_blocks(docs: DataFrame, keep: list[str], notices: dict[str, str] = NOTICES, share: float = SHARE,
                  statements: dict[str, str] = STATEMENTS) -> DataFrame:
    """Every place that contains a notice: columns ``keep``, ``line`` (from 0), ``label`` and ``contained``.

    ``line`` is where the block begins, and ``contained`` the share of the
    notice's distinct words in it, ``share`` or more.  A wrapped notice that is
    still contained without its first line is found from the next one too.
    ``statements`` count only as a whole.  The notices' words become part of the plan, so there should be
    thousands of them at most.
    """
    templates = [(label, text.lower().split(), False) for label, text in notices.items()]
    templates += [(label, text.lower().split(), True) for text, label in statements.items()]
    vocabulary = F.array(*map(F.lit, sorted({w for _, words, _ in templates for w in words})))
    met = docs.select(F.explode(F.array_intersect(lower_words(F.col("text")), vocabulary)).alias("word"))
    documents = {word: count for word, count in met.groupBy("word").count().collect()}
    rare, known = set(), []
    for label, words, whole in templates:
        own = sorted(set(words), key=lambda word: (documents.get(word, 0), word))
        needed = len(own) if whole else ceil(share * len(own))
        rare.update(own[:len(own) - needed + 1])
        known.append(F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, own)).alias("own"), F.lit(needed).alias("needed"),
                              F.lit(len(words) * (1 if whole else ROOM)).alias("run"), F.lit(whole).alias("whole")))
    shown = r"(?i)(?<!\w)(" + "|".join(sorted(rare)) + r")(?!\w)"

    def common(words: Column, notice: Column) -> Column:
        return F.size(F.array_intersect(words, notice["own"]))

    # Each inline() keeps the arrays it makes from being computed again for every use.
    possible = (docs.where(F.col("text").rlike(shown.replace(r"\w", "[0-9a-z]")))
                .select(*keep, F.inline(F.array(F.struct("text", F.array_intersect(lower_words(F.col("text")), vocabulary).alias("held")))))
                .select(*keep, "text", F.filter(F.array(*known), lambda n: common(F.col("held"), n) >= n["needed"]).alias("notices"))
                .where(F.size("notices") > 0))
    by_line = F.transform(F.split("text", "\n"), lower_words)
    cut = possible.select(*keep, "notices", F.inline(F.array(F.struct(by_line.alias("lines")))))
    numbers = F.flatten(F.transform("lines", lambda words, at: F.array_repeat(at, F.size(words))))
    cut = cut.select(*keep, "notices", F.inline(F.array(F.struct("lines", F.flatten("lines").alias("words"), numbers.alias("numbers")))))
    notice = F.col("notice")

    def block(line: Column, words: Column) -> Column:
        return F.struct(line.alias("line"), common(words, notice).alias("common"))

    runs = F.transform("words", lambda word, at: F.when(
        F.array_contains(notice["own"], word), block(F.get("numbers", at), F.slice("words", at + 1, notice["run"]))))
    lines = F.transform("lines", lambda words, at: block(at, words))
    blocks = F.when(notice["whole"], runs).otherwise(F.concat(runs, lines))
    return (cut.select(*keep, "lines", "words", "numbers", F.explode("notices").alias("notice"))
            .select(*keep, "notice", F.explode(F.filter(blocks, lambda b: b["common"] >= notice["needed"])).alias("block"))
            .groupBy(*keep, "block.line", "notice.label")
            .agg(F.max(F.col("block.common") / F.size("notice.own")).alias("contained")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase places and license labels of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = ["doc_id", "text_hash"]
    blocks = materialize(notice_blocks(docs, same).distinct(), "license-blocks")
    notices = blocks.groupBy(*same).agg(F.collect_set("label").alias("more"), F.max("contained").alias("contained"))
    places = phrase_places(docs, same).alias("d")
    start = F.transform("places", lambda p: p["start"])
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    joined = places.join(notices.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")) & F.col("d.text_hash").eqNullSafe(F.col("n.text_hash")), "left")
    no_labels = F.array().cast("array<string>")
    return joined.select(
        "d.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", no_labels))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))
