"""Document quality by hierarchical empirical Bayes.

A small classifier reads each text. Its verdicts are pooled per site and per section of a site. How far a group is
trusted is learned from the data: the more groups of a level differ beyond chance, the fewer documents it takes to
move one away from its parent. Sparse sites so stay near the global mean and sparse sections near their site. A
document's quality combines its own evidence with its section's posterior.

Toxic texts can be well written, so a second classifier reads which words a text has. It knows a fixed number of
words, those that tell toxic from other labelled texts best, and its verdict is not pooled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm import textbytes as tb
from starfold.session import checkpoint_root

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000
MARKS = {"symbols": b"#*$%&<>|", "ends": b".!?", "digits": b"0123456789", "lines": b"\n", "capitals": bytes(range(65, 91))}
N_FEATURES = len(MARKS) + 4
#: Words that the toxicity classifier knows, at most; each stands in ``LEAST_TEXTS`` labelled texts or more.
TOXIC_WORDS, LEAST_TEXTS = 512, 4
#: How far a word's share of toxic texts must be from the mean, as a squared number of standard deviations.
LEAST_TELLING = 12.0
#: A longer word also counts by its first bytes, so that endings do not hide it.
STEM_BYTES = (4, 5, 6, 7, 8)


def words_and_stems(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words and their beginnings, without case and punctuation, and the row of each."""
    words = tb.Words(*tb.text_bytes(batch.column("text")), tb.LETTERS_DIGITS)
    sums, down = tb.prefix_sums(words.data), tb.powers(len(words.data) + 1)[1]
    found, rows, row = [words.fingerprints()], [words.row_of_word()], words.row_of_word()
    for n in STEM_BYTES:
        longer = words.ends - words.starts > n
        at = words.starts[longer]
        found.append(tb.mix((sums[at + n] - sums[at]) * down[at] + np.uint64(n)))
        rows.append(row[longer])
    return np.concatenate(found).view(np.int64), np.concatenate(rows)


def labelled_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's distinct words and stems."""
    for whole in batches:
        for batch in tb.pieces(whole):
            values, rows = words_and_stems(batch)
            order = np.lexsort((values, rows))
            values, rows = values[order], rows[order]
            fresh = np.ones(len(values), bool)
            fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
            ranges = np.searchsorted(rows[fresh], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ranges), pa.array(values[fresh]))], ["toxic", "words"])


def toxicity(batch: pa.RecordBatch, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic. ``known`` is sorted; ``weights`` has the constant first."""
    sums = np.full(batch.num_rows, weights[0])
    if len(known):
        values, rows = words_and_stems(batch)
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        hit = known[at] == values
        pairs = np.unique(rows[hit] * len(known) + at[hit])
        sums += np.bincount(pairs // len(known), weights[1 + pairs % len(known)], batch.num_rows)
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def features(batches: Iterable[pa.RecordBatch], toxic: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Shares of marks per word, word length, text length and the shares of distinct words and word pairs; toxicity."""
    for whole in batches:
        for batch in tb.pieces(whole):
            data, offsets = tb.text_bytes(batch.column("text"))
            words = tb.Words(data, offsets, tb.NOT_SPACE)
            n = np.maximum(words.counts, 1)
            found = []
            for marks in MARKS.values():
                flag = np.zeros(256, bool)
                flag[list(marks)] = True
                sums = np.concatenate([[0], np.cumsum(flag[data])])
                found.append(np.minimum((sums[offsets[1:]] - sums[offsets[:-1]]) / n, 3))
            found += [np.minimum(np.diff(offsets) / n, 20) / 10, np.log1p(words.counts) / 5]
            for k in (1, 2):
                found.append(np.diff(tb.shingles(words, k)[1]) / n)
            values = np.stack(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("site"), batch.column("section"),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * N_FEATURES), pa.array(values.ravel())),
                 pa.array(toxicity(batch, *toxic))],
                ["doc_id", "site", "section", "features", "toxic"])


def expand(x: np.ndarray) -> np.ndarray:
    """Features with their squares and a constant."""
    return np.concatenate([np.ones((len(x), 1)), x, x * x], axis=1)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def sampled(labels: DataFrame, target: str, sample: int) -> DataFrame:
    """At most ``sample`` documents that have the label, chosen by hash."""
    return (labels.where(F.col(target).isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), target)
            .orderBy(F.xxhash64("doc_id"), target).limit(sample))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that the classifier knows, and its weights. Without usable labels of both kinds no text is toxic.

    Words are counted where the texts are; the driver gets the chosen words, and which of them each text has.
    """
    none = np.zeros(0, np.int64), np.array([-30.0])
    if "toxic" not in labels.columns:
        return none
    held = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(sampled(labels, "toxic", sample)), "doc_id")
            .select(F.col("toxic").cast("double").alias("toxic"), "text")
            .mapInArrow(labelled_words, "toxic double, words array<long>").checkpoint())
    n, bad = held.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n or not 0 < bad < n:
        return none
    rate = bad / n
    telling = F.pow(F.col("bad") - F.col("n") * rate, 2) / (F.col("n") * rate * (1 - rate))
    known = (held.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TEXTS)
             .select("word", telling.alias("telling")).where(F.col("telling") >= LEAST_TELLING)
             .orderBy(F.desc("telling"), "word").limit(TOXIC_WORDS).toPandas()["word"].to_numpy(np.int64))
    known = np.sort(known)
    chosen = F.array_intersect("words", F.lit(known.tolist()).cast("array<bigint>"))
    rows = held.select("toxic", chosen.alias("words")).toPandas()
    x = np.zeros((len(rows), 1 + len(known)))
    x[:, 0] = 1
    for i, words in enumerate(rows["words"]):
        x[i, 1 + np.searchsorted(known, np.asarray(words, np.int64))] = 1
    return known, fit(x, rows["toxic"].to_numpy(float))


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def pooled(groups: DataFrame, parent: str) -> DataFrame:
    """Add ``prior``: each group's mean, drawn to its parent's as far as the groups' spread is no more than chance.

    With strength k a group counts k documents of its parent's mean besides its own. k is the variance inside
    groups over that between them, both from moments over all groups of the level.
    """
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("p") / F.col("n") - F.col(parent), 2)).alias("between"),
                        F.sum(F.col("n") * F.col(parent) * (1 - F.col(parent))).alias("inside"),
                        F.sum("n").alias("all"), F.count(F.lit(1)).alias("groups")).first()
    inside = (spread["inside"] or 0.0) / max(spread["all"] or 1, 1)
    between = ((spread["between"] or 0.0) - spread["groups"] * inside) / max(spread["all"] or 1, 1)
    k = float(np.clip(inside / max(between, 1e-9), 1, 1e6))
    return groups.withColumn("prior", (F.col("p") + k * F.col(parent)) / (F.col("n") + k))


def judge_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                  sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, evidence, site_prior, section_prior, quality (0 to 1), toxic (0 to 1) and kept.

    Kept are documents with a quality of 0.5 or more that are toxic with a probability under 0.5. ``labels`` has
    doc_id, quality (1 good, 0 bad) and, if known, toxic (1 or 0); at most ``sample`` are used, chosen by hash. Null
    sites and sections form groups of their own. Null texts count as empty. Without usable labels of both kinds all
    evidence is even and every document has quality 0.5.
    """
    checkpoint_root(docs.sparkSession)
    toxic = fit_toxicity(docs, labels, sample)
    read = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"))
            .mapInArrow(lambda b: features(b, toxic), "doc_id long, site string, section string, features array<double>, toxic double")
            .checkpoint())
    known = read.join(sampled(labels, "quality", sample), "doc_id").select("features", "quality").toPandas()
    weights = np.zeros(1 + 2 * N_FEATURES)
    if known["quality"].nunique() == 2:
        weights = fit(expand(np.stack(known["features"])), known["quality"].to_numpy(float))
    terms = F.lit(float(weights[0]))
    for i in range(N_FEATURES):
        x = F.get("features", F.lit(i))
        terms = terms + x * float(weights[1 + i]) + x * x * float(weights[1 + N_FEATURES + i])
    bounded = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), terms))
    scored = read.select("doc_id", "site", "section", "toxic", (1 / (1 + F.exp(-bounded))).alias("evidence"))

    sections = scored.groupBy("site", "section").agg(F.sum("evidence").alias("p"), F.count(F.lit(1)).alias("n")).checkpoint()
    mean = sections.agg(F.sum("p") / F.sum("n")).first()[0] or 0.5
    sites = pooled(sections.groupBy("site").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
                   .withColumn("mean", F.lit(float(mean))), "mean").select("site", F.col("prior").alias("site_prior"))
    sections = pooled(sections.join(sites, "site"), "site_prior").select(
        "site", "section", "site_prior", F.col("prior").alias("section_prior"))
    total = logit(F.col("evidence")) + logit(F.col("section_prior")) - logit(F.lit(float(mean)))
    return (scored.join(sections, ["site", "section"])
            .select("doc_id", "evidence", "site_prior", "section_prior", (1 / (1 + F.exp(-total))).alias("quality"), "toxic")
            .withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)))
