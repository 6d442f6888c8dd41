"""The corpus pipeline: clean, de-duplicate, decontaminate and mix documents, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents it keeps, with the columns it was given; the
last returns the mix. ``run`` writes each stage's result as Parquet and hands the written table to the next, so a
lost executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.benchmark_leaks import find_leaks
from starfold.llm.groups import written
from starfold.llm.line_rules import keep_clean
from starfold.llm.near_documents import near_rows, row_name
from starfold.llm.repeated_passages import drop_repeats
from starfold.llm.source_mix import mix, word_count
from starfold.session import new_work_dir


#: Passages of so many words are cut out where they repeat.
PASSAGE_WORDS = 51
#: Texts whose words are longer than this on average are in a script without spaces; their passages go by bytes.
UNSPACED_BYTES = 20


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents' own columns, with the text of another column in place of the old one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns if c != text.split(".")[0]])


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that the quality rules reject."""
    return with_text(keep_clean(docs), "rules.clean_text")


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each id and text, also where the id is missing. Only rows that repeat are moved."""
    named = docs.withColumn("_name", row_name())
    again = named.groupBy("_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_name")
    again = written(again, new_work_dir(docs.sparkSession, "repeated-rows"))
    once = named.join(again, "_name", "left_semi").dropDuplicates(["_name"])
    return named.join(again, "_name", "left_anti").unionByName(once).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of a document given twice."""
    rows = without_repeated_rows(docs)
    gone = near_rows(rows).where("not kept").select(F.col("name").alias("_name"))
    return rows.withColumn("_name", row_name()).join(gone, "_name", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out long passages that also stand elsewhere; documents with nothing left go."""
    unspaced = F.coalesce(F.octet_length("text") > UNSPACED_BYTES * word_count(F.col("text")), F.lit(False))
    cut = drop_repeats(docs.where(~unspaced), PASSAGE_WORDS, words=True).unionByName(drop_repeats(docs.where(unspaced)))
    return with_text(cut, "kept_text").where("trim(text) != ''")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; a fingerprint of id and text names each row."""
    name = F.xxhash64("doc_id", "text")
    found = find_leaks(docs.select(name.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = found.where("n_hit > 0").select(F.col("doc_id").alias("_name"))
    return docs.withColumn("_name", name).join(leaks, "_name", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix(docs)


STAGES = [("quality rules", clean), ("near duplicates", one_of_each_group), ("repeated passages", drop_repeated_passages),
          ("benchmark leaks", decontaminate), ("source mix", mix_sources)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result of the last one."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{at}")
        docs = spark.read.parquet(f"{work}/{at}")
    return docs
