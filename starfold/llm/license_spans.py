"""License statements found by diagonal voting.

Every pair of neighbouring words of a document is joined to the same pair in the template phrases. A match votes
for a diagonal: the document position minus the template position. All votes of a phrase that stands in the text
word for word fall on one diagonal; a phrase with a word added or left out splits over neighbouring diagonals,
which are merged. Spans with enough of the phrase's pairs are kept. Only matches are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word, and their labels.
EXACT_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names of licenses and longer passages of their texts, with their labels. A name without a version gets the label
#: of the family's current one.
LOOSE_PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "apache license": "apache-2.0",
    "apache licence": "apache-2.0",
    "apache software license": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "bsd license": "bsd",
    "bsd licence": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl-2.0",
    "mozilla public licence": "mpl-2.0",
    "lesser general public license": "lgpl",
    "lesser general public licence": "lgpl",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "placed in the public domain": "public-domain",
}
#: Phrases with so many word pairs may have one word changed, added or left out, which costs two pairs at most;
#: shorter ones are names, and must be whole.
EDIT_PAIRS = 7
#: Diagonals this close belong to one span: so many words may be added or missing.
SLACK = 2


def templates(spark: SparkSession, exact: dict[str, str], loose: dict[str, str]) -> DataFrame:
    """One row per neighbouring word pair of each phrase; the phrases are few, so this table is always small."""
    rows = [(p, label, rule, len(p.split()) - 1, i, *p.split()[i:i + 2])
            for rule, phrases in ((True, exact), (False, loose))
            for p, label in phrases.items() for i in range(len(p.split()) - 1)]
    return (spark.createDataFrame(rows, "phrase string, label string, exact boolean, pairs int, at int, a string, b string")
            .select("phrase", "label", "exact", "pairs", "at", F.xxhash64("a", "b").alias("pair"),
                    F.col("a").alias("first"), F.col("b").alias("second")))


def words_of(text: Column) -> Column:
    """Lower-cased words. The Kelvin sign is set aside first: lower-casing would turn it into a plain k."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    return F.filter(F.split(lowered, NOT_WORD), lambda w: w != "")


def find_licenses(docs: DataFrame, exact: dict[str, str] = EXACT_PHRASES, loose: dict[str, str] = LOOSE_PHRASES) -> DataFrame:
    """Spans (doc_id, label, exact, first_word, last_word, share), at most one per phrase, label and place.

    Phrases need two words or more. Null and empty texts have no spans. Rows that repeat a doc_id with the same
    text repeat its spans once.
    """
    known = templates(docs.sparkSession, exact, loose)
    pairs = (docs.select("doc_id", words_of(F.col("text")).alias("w"))
             .select("doc_id", F.posexplode(F.transform("w", lambda x, i: F.xxhash64(x, F.get("w", i + 1))))
                     .alias("place", "pair")))
    votes = (pairs.join(F.broadcast(known), "pair")
             .select("doc_id", "phrase", "label", "exact", "pairs", (F.col("place") - F.col("at")).alias("diagonal"), "at"))
    diagonals = (votes.groupBy("doc_id", "phrase", "label", "exact", "pairs", "diagonal")
                 .agg(F.collect_set("at").alias("found"))
                 .where(~F.col("exact") | (F.size("found") == F.col("pairs"))))
    by_phrase = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(by_phrase) > SLACK)
    merged = (diagonals.withColumn("new", apart.cast("int"))
              .withColumn("span", F.sum("new").over(by_phrase))
              .groupBy("doc_id", "phrase", "label", "exact", "pairs", "span")
              .agg(F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_start"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n")))
    lost = F.when(~F.col("exact") & (F.col("pairs") >= EDIT_PAIRS), 2).otherwise(0)
    return (merged.where(F.col("n") + lost >= F.col("pairs")).withColumn("share", F.col("n") / F.col("pairs"))
            .select("doc_id", "label", "exact", F.greatest(F.lit(0), "first_word").cast("long").alias("first_word"),
                    (F.col("last_start") + F.col("pairs")).cast("long").alias("last_word"), "share"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document with its word count, exact places, first and last of them, labels and best score."""
    spans = find_licenses(docs)
    per_doc = spans.groupBy("doc_id").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    counts = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
