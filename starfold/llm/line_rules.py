"""Line-first cleaning: judge every line by punctuation, navigation and boilerplate rules, drop the lines that
fail, and reject documents that lose too much of their text.

Everything is one projection of built-in functions over the text: no shuffle, no Python. Arrays that several
expressions need are bound to a lambda variable, so Spark computes them once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Marks that end or part sentences, in all scripts that have their own. Headings, list items, verse and Thai have none.
SENTENCE_MARKS = "[.!?;:…。｡．！？；：؟؛۔।॥։՜՞።፣፤፥፧፨၊။។៕៖།༎᠃᙮]"
#: A line without sentence marks is navigation if it has a separator of links, or only names of usual menu items.
LINK_SEPARATORS = r"[|»›]|\S > \S"
MENU = (r"(?i)^\s*(?:(?:home|news|sports?|shop|help|faq|login|register|menu|search|sitemap|next|previous|about us|"
        r"contact(?: us)?|my account|cart|checkout)\b\s*)+$")
#: Very short lines with one of these phrases, and short ones with several, are page furniture.
BOILERPLATE = ("cookie policy", "accept cookies", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "sign in", "log in", "subscribe to our", "share this", "read more",
               "back to top", "skip to content", "click here")
FURNITURE = rf"\b(?:{'|'.join(BOILERPLATE)})\b"
ONE_PHRASE_CHARS, BOILERPLATE_CHARS = 50, 200

WINDOW = 8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """Navigation (a separator for every fifth word or more), symbols for punctuation, menus, furniture."""
    spaced = F.size(F.split(line, " "))
    marks = F.regexp_count(line, F.lit(SYMBOLS))
    phrases = F.regexp_count(F.lower(line), F.lit(FURNITURE))
    return (((marks >= 3) & (marks * 5 >= spaced))
            | (~line.rlike(SENTENCE_MARKS) & (line.rlike(LINK_SEPARATORS) | line.rlike(MENU)))
            | ((F.length(line) < BOILERPLATE_CHARS)
               & (phrases >= F.when(F.length(line) < ONE_PHRASE_CHARS, 1).otherwise(2))))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight words that stands at two or more places of the text."""
    windows = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))

    def places(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return bound(ordered, lambda o: F.array_sort(F.transform(
            F.filter(F.transform(o, lambda x, i: F.struct(
                x["at"].alias("at"),
                ((x["h"] == F.get(o, i - 1)["h"]) | (x["h"] == F.get(o, i + 1)["h"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["at"])))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + WINDOW - F.greatest(F.lit(0), a["end"] - p)).cast("long").alias("n"),
                                  (p + WINDOW).alias("end")),
            lambda a: a["n"])

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                 .otherwise(covered(places(w))))


def line_rules(text: str = "text", least_words: int = 20, most_repeated_percent: int = 30,
               least_left_percent: int = 50) -> Column:
    """A struct of counts, verdicts and the cleaned text.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent`` of them in repeated
    runs. ``kept``: not base_failed and at least ``least_left_percent`` of the text's length is left after the
    failing lines are gone. Lines without a word are neither judged nor counted. Null and empty texts have no
    words and are rejected; their cleaned text is empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def lines(found: Column) -> Column:
        said = F.filter(found, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        left = F.filter(said, lambda x: ~line_fails(x))
        chars = lambda parts: F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a + F.length(x))
        return bound(said, lambda s: F.struct(
            (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
            chars(s).alias("chars"))), bound(left, lambda s: F.struct(
                chars(s).alias("chars_left"), F.array_join(s, "\n").alias("clean_text")))

    said, left = lines(F.split(whole, "\n"))
    counted = bound(words_of(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    symbols = F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols")
    found = bound(F.struct(counted.alias("w"), said.alias("said"), left.alias("left"), symbols), lambda r: F.struct(
        r["w"]["n_words"].alias("n_words"), r["w"]["word_chars"].alias("word_chars"), r["n_symbols"].alias("n_symbols"),
        r["said"]["n_dup_lines"].alias("n_dup_lines"), r["w"]["n_repeat_words"].alias("n_repeat_words"),
        ((r["w"]["n_words"] < least_words)
         | (100 * r["w"]["n_repeat_words"] > most_repeated_percent * r["w"]["n_words"])).alias("base_failed"),
        (100 * r["left"]["chars_left"] >= least_left_percent * r["said"]["chars"]).alias("enough_left"),
        r["left"]["clean_text"].alias("clean_text")))
    return bound(found, lambda r: r.withField("kept", ~r["base_failed"] & r["enough_left"]))


def judge_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """The documents with their ``line_rules`` in a column ``rules``; a column of that name is replaced."""
    return docs.withColumn("rules", line_rules(**limits))


def keep_clean(docs: DataFrame, **limits: int) -> DataFrame:
    """The documents that the rules keep, with ``rules``. As a generator's output the rules are computed only once;
    a plain filter would compute them again for the rows that pass.
    """
    passed = F.filter(F.array(line_rules(**limits)), lambda r: r["kept"])
    return docs.drop("rules").select("*", F.explode(passed).alias("rules"))
