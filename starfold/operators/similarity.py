"""Near-duplicate review texts by MinHash with banding, verified by exact Jaccard.

Texts become sets of word 3-shingles (lower-cased runs of non-whitespace).
Each set is summarised by minimum hash values; the signature is cut into
bands, and two texts become a candidate pair when any band matches exactly.
Candidates are then checked with the exact Jaccard similarity of their shingle
sets, so no pair below the threshold is reported.

With 28 bands of 6 rows, a pair of similarity 0.9 is a candidate with
probability above 0.9999, 0.8 above 0.999. Texts that merely share a usual
opening rarely meet, however many there are.

Signatures are computed once, with numpy over Arrow batches, and kept as a
table of numbers. Only the texts of candidates are spelled out as shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.numbering import kept
from starfold.session import new_work_dir

#: Bands of a signature and values per band.
BANDS, ROWS = 28, 6

# word boundaries: runs of Unicode whitespace
_WHITESPACE = r"(?U)\s+"
# those of them that are not ASCII, for Arrow
_WIDE_SPACES = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def shingles(text: Column) -> Column:
    """Distinct word 3-shingles of a text; empty when it has fewer than three words.

    The word array is zipped with itself shifted by one and by two, so it is
    built a fixed number of times per text rather than once per position.
    """
    words = F.filter(F.split(F.lower(text), _WHITESPACE), lambda w: w != "")
    n = F.size(words)
    zipped = F.arrays_zip(words, F.slice(words, 2, F.greatest(n, F.lit(1))),
                          F.slice(words, 3, F.greatest(n, F.lit(1))))
    triples = F.filter(zipped, lambda t: t["2"].isNotNull())
    return F.array_distinct(F.transform(triples, lambda t: F.concat_ws(" ", t["0"], t["1"], t["2"])))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _shingle_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit value per 3-shingle, repeats included, and the text each belongs to; equal shingles have equal values."""
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, _WIDE_SPACES, " ")
    split = pc.ascii_split_whitespace(texts)
    row, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    full = pc.not_equal(words, "")
    row, coded = row[full.to_numpy(zero_copy_only=False)], words.filter(full).dictionary_encode()
    known = b"".join(hashlib.blake2b(w.encode(), digest_size=8).digest() for w in coded.dictionary.to_pylist())
    value = np.frombuffer(known, np.uint64)[coded.indices.to_numpy()]
    at = np.flatnonzero(row[2:] == row[:-2])
    return _mix(value[at] + value[at + 1] * np.uint64(0x9E3779B97F4A7C15) + value[at + 2] * np.uint64(0xD6E8FEB86659FD93)), row[at]


def sign(batches: Iterable[pa.RecordBatch], bands: int = BANDS, rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The band values of each text; texts of fewer than three words are left out."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            values, row = _shingle_values(batch.column("text"))
            if not len(row):
                continue
            first = np.flatnonzero(np.diff(row, prepend=-1))
            small = (values >> np.uint64(32)).astype(np.uint32)
            keys = np.empty((len(first), bands), np.uint64)
            for band in range(bands):
                key = np.full(len(first), band, np.uint64)
                for i in range(band * rows, (band + 1) * rows):
                    key = _mix(key + np.minimum.reduceat(small * factors[i] + shifts[i], first))
                keys[:, band] = key
            held = batch.select(["id", "text_key"]).take(pa.array(row[first]))
            ends = pa.array(np.arange(len(first) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [*held.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))], ["id", "text_key", "bands"])


def near_duplicates(docs: DataFrame, id_col: str = "review_id", text_col: str = "text",
                    threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (a < b) of different ids whose texts have shingle Jaccard >= threshold; best over each id's texts.

    Candidates and the exact check work on distinct texts; ids come in at the end, so copies of a text cost
    nothing but the pairs they are reported in.
    """
    work = new_work_dir(docs.sparkSession, "near-texts")
    texts = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
             .where("text is not null"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = kept(texts.withColumn("text", F.lower("text"))
                     .mapInArrow(lambda b: sign(b, bands, rows), f"id {id_type}, text_key long, bands array<long>"), f"{work}/signed")
    owners = signed.select("id", "text_key").distinct()
    distinct = kept(signed.select("text_key", "bands").dropDuplicates(["text_key"]), f"{work}/distinct")
    buckets = distinct.select("text_key", F.explode("bands").alias("bucket"))
    a, b = buckets.withColumnRenamed("text_key", "ka"), buckets.withColumnRenamed("text_key", "kb")
    candidates = kept(a.join(b.hint("merge"), "bucket").where("ka < kb").select("ka", "kb").distinct(), f"{work}/candidates")
    wanted = candidates.select(F.explode(F.array("ka", "kb")).alias("text_key")).distinct()
    sets = kept(texts.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
                   .select("text_key", shingles(F.col("text")).alias("sh")), f"{work}/sets")
    scored = (candidates.join(sets.select(F.col("text_key").alias("ka"), F.col("sh").alias("sha")), "ka")
              .join(sets.select(F.col("text_key").alias("kb"), F.col("sh").alias("shb")), "kb")
              .select("ka", "kb", (F.size(F.array_intersect("sha", "shb")) / F.size(F.array_union("sha", "shb")))
                      .alias("similarity"))
              .where(F.col("similarity") >= F.lit(threshold)))
    same = (owners.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(F.col("text_key").alias("ka"), F.col("text_key").alias("kb"), F.lit(1.0).alias("similarity")))
    return (scored.unionByName(same)
            .join(owners.select(F.col("text_key").alias("ka"), F.col("id").alias("ida")), "ka")
            .join(owners.select(F.col("text_key").alias("kb"), F.col("id").alias("idb")), "kb")
            .where((F.col("ka") != F.col("kb")) & (F.col("ida") != F.col("idb")) | (F.col("ida") < F.col("idb")))
            .groupBy(F.least("ida", "idb").alias("review_a"), F.greatest("ida", "idb").alias("review_b"))
            .agg(F.max("similarity").alias("similarity")))
