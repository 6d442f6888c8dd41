"""The training-data jobs over a folder of tables: each reads what it needs and returns its operator's report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.benchmark_leaks import find_leaks
from starfold.llm.collocations import collocations
from starfold.llm.hidden_states import score_texts
from starfold.llm.license_spans import license_report
from starfold.llm.line_rules import judge_lines
from starfold.llm.near_documents import near_duplicates
from starfold.llm.repeated_passages import find_repeats
from starfold.llm.site_quality import judge_quality
from starfold.llm.source_mix import mix
from starfold.llm.token_edits import count_after_edits
from starfold.llm.token_files import read_tokens, write_tokens
from starfold.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the line rules keep it."""
    return (judge_lines(table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines",
                    "rules.n_repeat_words", "rules.base_failed", "rules.kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to; the smallest id of a group stays."""
    return near_duplicates(table(spark, folder, "documents"), words=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in a benchmark item."""
    found = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"),
                        "longest")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases in each document, with their first and last place."""
    return license_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    return mix(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that occur more than once, and how much went."""
    return find_repeats(table(spark, folder, "documents"), texts=True)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after its personal data is masked."""
    return count_after_edits(table(spark, folder, "documents")).drop("edited_text")


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text and from what else its source and language hold."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under word counts and under the hidden Markov model."""
    return score_texts(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids as compressed files and report what the files hold for each document.

    The tokenizer file is by default the word-level one in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = new_work_dir(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), tokenizer, files)
    return read_tokens(spark, files).drop("ids")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(table(spark, folder, "documents"))
