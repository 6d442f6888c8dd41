"""Cut out every passage of ``length`` bytes that also starts anywhere else in the corpus.

All suffixes that could share ``length`` bytes with another are sorted, one bucket at a time, and neighbours that
agree mark a repeat. A difference cover keeps that affordable. It is a set of offsets modulo a period such that
any two text positions both fall on it after one common step of less than the period. So two equal passages also
agree on a shorter window at a sampled position, and

1. only sampled positions (one in thirteen) are ranked first, by the fingerprint of that shorter window;
2. suffixes near a sampled tie are the only ones that can be part of a long tie; only they are put into buckets,
   by the fingerprint of their first ``length`` bytes, and each bucket is sorted on its own.

Texts stay in parts of bounded size. What travels is, per part and bucket, a sorted list of distinct fingerprints,
packed as differences. There are as many buckets as the session has shuffle partitions, so a larger corpus has more parts but
a part sends no more rows. A bucket is unpacked and sorted by Spark, which spills where memory is short, and read in
order; what comes back are the fingerprints that another part has too. Passages can also be measured in words; every position
and length then counts words, and a word's fingerprint stands for its bytes. Whole copies of a text are recognised in the first
step and send no suffixes of their own. Fingerprints have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm import textbytes as tb

LENGTH = 400
#: Text bytes that one task holds at a time.
PART_BYTES = 4 << 20
#: Fingerprints that a task of the comparison hands on at a time, at least.
CHUNK_KEYS = 1 << 18


@cache
def difference_cover(most: int) -> tuple[int, np.ndarray]:
    """A period of at most ``most`` (7 at least) and a smallest set of offsets whose differences give every remainder.

    For a prime q the zeros of a maximal linear recurrence of order three over the integers modulo q form such a
    set of q + 1 offsets with period q * q + q + 1.
    """
    primes = [q for q in range(2, 100) if all(q % d for d in range(2, q))]
    q = max(p for p in primes if p == 2 or p * p + p + 1 <= most)
    period = q * q + q + 1
    for code in range(q**3):
        a, b, c = code // (q * q), code // q % q, code % q
        x, zeros = (0, 0, 1), []
        for i in range(period):
            if x[0] == 0:
                zeros.append(i)
            x = (x[1], x[2], (a * x[2] + b * x[1] + c * x[0]) % q)
        if len(zeros) == q + 1 and len({(i - j) % period for i in zeros for j in zeros}) == period:
            return period, np.array(zeros)
    raise ValueError(f"no cover with period {period}")


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, one byte plane after the other, so that shuffle compression removes the high ones."""
    return np.ascontiguousarray(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(held: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    of_key = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(of_key, np.arange(buckets + 1, dtype=np.uint64))


def ask(part: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket that has keys of this part. ``keys`` are sorted and distinct."""
    cuts = bucket_bounds(keys, buckets)
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({"part": pa.array(np.full(len(used), part, np.int64)), "bucket": pa.array(used.astype(np.int32)),
                     "keys": pa.array([pack(keys[cuts[b]:cuts[b + 1]]) for b in used], pa.binary())})


_ASKED = "part long, bucket int, keys binary"
_TIED = "part long, step int, keys binary, earlier binary"


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each fingerprint of each part."""
    lists, parts, waiting = [], [], 0

    def rows() -> pa.RecordBatch:
        of_part = np.repeat(np.array(parts, np.int64), [len(x) for x in lists])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists).view(np.int64)), pa.array(of_part)], ["key", "part"])

    for batch in batches:
        for part, keys in zip(batch.column("part"), batch.column("keys"), strict=True):
            lists.append(unpack(keys.as_py()))
            parts.append(part.as_py())
            waiting += len(lists[-1])
            if waiting >= CHUNK_KEYS:
                yield rows()
                lists, parts, waiting = [], [], 0
    if lists:
        yield rows()


def packed_ties(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], step: int) -> pa.RecordBatch:
    """Tied fingerprints by part: packed, with a bit for each that an earlier part has too."""
    keys, parts, earlier = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((keys, parts))
    keys, parts, earlier = keys[order], parts[order], earlier[order]
    own, first = np.unique(parts, return_index=True)
    cuts = [*first, len(parts)]
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(own), pa.array(np.full(len(own), step, np.int32)), pa.array([pack(keys[x]) for x in spans], pa.binary()),
         pa.array([np.packbits(earlier[x]).tobytes() for x in spans], pa.binary())], ["part", "step", "keys", "earlier"])


def ties(batches: Iterable[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by fingerprint and part, those whose fingerprint another part has. One row is held back for its successor."""
    keys, parts, same = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    found, waiting = [], 0
    for batch in batches:
        keys = np.concatenate([keys, batch.column("key").to_numpy().view(np.uint64)])
        parts = np.concatenate([parts, batch.column("part").to_numpy()])
        if not len(keys):
            continue
        same = np.concatenate([same if len(same) else [False], keys[1:] == keys[:-1]])
        tied = np.flatnonzero(same[:-1] | same[1:])
        found.append((keys[tied], parts[tied], same[tied]))
        keys, parts, same = keys[-1:], parts[-1:], same[-1:]
        waiting += len(tied)
        if waiting >= 4 * CHUNK_KEYS:
            yield packed_ties(found, step)
            found, waiting = [], 0
    found.append((keys[same], parts[same], same[same]))
    if waiting or same.any():
        yield packed_ties(found, step)


def compare(asked: DataFrame, step: int, buckets: int) -> DataFrame:
    """Sort each bucket and tell the parts which of their fingerprints others have."""
    return (asked.repartitionById(buckets, "bucket").mapInArrow(unpacked, "key long, part long").sortWithinPartitions("key", "part")
            .mapInArrow(lambda rows: ties(rows, step), _TIED))


class Part:
    """The texts of one part, and what is known of their windows so far."""

    def __init__(self, rows: pa.Table, length: int, words: bool = False):
        self.length, self.words = length, words
        self.period, cover = difference_cover(length // 2)
        self.window = length - self.period + 1
        batches = rows.combine_chunks().to_batches()
        self.pieces = [p for b in batches for p in tb.pieces(b)]
        longest = max((int(np.diff(self.units(p)[1]).max(initial=0)) for p in self.pieces), default=0)
        self.pattern = np.zeros(longest + self.period, bool)
        for c in cover:
            self.pattern[c::self.period] = True
        self.read = [self._read(p) for p in self.pieces]
        keys = np.concatenate([np.zeros(0, np.uint64), *[k for _, k, _ in self.read], *[w for _, _, w in self.read]])
        self.samples, self.counts = np.unique(keys, return_counts=True)

    def units(self, piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums over the piece's bytes or words, and where each text's begin and end."""
        data, offsets = tb.text_bytes(piece.column("text"))
        if not self.words:
            return tb.prefix_sums(data), offsets
        words = tb.Words(data, offsets, tb.NOT_SPACE, lower=False)
        prints = words.fingerprints()
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(prints * tb.powers(len(prints))[0], dtype=np.uint64)]), words.rows

    def bytes_of(self, piece: pa.RecordBatch, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that go with the units, and the texts' offsets. A word takes the space after it along."""
        data, offsets = tb.text_bytes(piece.column("text"))
        if not self.words:
            return gone, offsets
        words = tb.Words(data, offsets, tb.NOT_SPACE, lower=False)
        until = np.minimum(np.append(words.starts[1:], len(data))[:len(words.starts)], offsets[1:][words.row_of_word()])
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, words.starts[gone], 1)
        np.add.at(edge, until[gone], -1)
        return np.cumsum(edge)[:-1] > 0, offsets

    def _read(self, piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled positions with their windows' fingerprints, and a fingerprint of each whole text."""
        sums, offsets = self.units(piece)
        sizes, none = np.diff(offsets), np.zeros(self.window, bool)
        flags = [x for n in sizes for x in ((self.pattern[:n - self.window + 1], none[1:]) if n >= self.length else (np.zeros(n, bool),))]
        at = np.flatnonzero(np.concatenate([np.zeros(0, bool), *flags]))
        whole = (sums[offsets[1:]] - sums[offsets[:-1]]) * tb.powers(len(sums))[1][offsets[:-1]]
        whole = tb.mix(whole + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        whole[sizes < self.length] = 0
        return at, self.prints(sums, at, self.window), whole

    @staticmethod
    def prints(sums: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        return tb.mix((sums[at + length] - sums[at]) * tb.powers(len(sums))[1][at])

    def learn(self, answers: pa.Table, step: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of this part's keys another part has too, and which an earlier one has."""
        elsewhere, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        rows = answers.filter(pa.compute.equal(answers.column("step"), step))
        for held, bits in zip(rows.column("keys"), rows.column("earlier"), strict=True):
            at = np.searchsorted(keys, unpack(held.as_py()))
            elsewhere[at] = True
            earlier[at] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=len(at))
        return elsewhere, earlier

    def candidates(self, answers: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each piece: which texts have a whole copy, and the suffixes near a sampled tie with their fingerprints."""
        elsewhere, earlier = self.learn(answers, 1, self.samples)
        tied, seen, out = elsewhere | (self.counts > 1), set(), []
        for piece, (at, keys, whole) in zip(self.pieces, self.read, strict=True):
            sums, offsets = self.units(piece)
            place = np.searchsorted(self.samples, whole)
            copied = tied[place] & (whole != 0)
            silent = copied & earlier[place]
            for i in np.flatnonzero(copied & ~silent):
                silent[i] = whole[i] in seen
                seen.add(whole[i])
            at = at[tied[np.searchsorted(self.samples, keys)]]
            text = np.searchsorted(offsets, at, "right") - 1
            at, text = at[~silent[text]], text[~silent[text]]
            near = np.zeros(len(sums), np.int32)
            first = np.maximum(at - self.period + 1, offsets[text])
            last = np.minimum(at, offsets[text + 1] - self.length) + 1
            good = last > first
            np.add.at(near, first[good], 1)
            np.add.at(near, last[good], -1)
            places = np.flatnonzero(np.cumsum(near))
            out.append((copied, places, self.prints(sums, places, self.length)))
        return out

    def repeats(self, answers: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each piece: which bytes are covered by a repeated passage, and the texts' offsets."""
        found = self.candidates(answers)
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *[k for _, _, k in found]]), return_counts=True)
        again = self.learn(answers, 2, keys)[0] | (counts > 1)
        out = []
        for piece, (copied, places, own) in zip(self.pieces, found, strict=True):
            sums, offsets = self.units(piece)
            edge = np.zeros(len(sums), np.int32)
            starts = places[again[np.searchsorted(keys, own)]]
            edge[starts] += 1
            edge[starts + self.length] -= 1
            np.add.at(edge, offsets[:-1][copied], 1)
            np.add.at(edge, offsets[1:][copied], -1)
            out.append(self.bytes_of(piece, np.cumsum(edge)[:-1] > 0))
        return out


def report(part: Part, answers: pa.Table, texts: bool) -> pa.Table:
    columns = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")}
    for piece, (gone, offsets) in zip(part.pieces, part.repeats(answers), strict=True):
        data, _ = tb.text_bytes(piece.column("text"))
        total = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
        runs = np.concatenate([[0], np.cumsum(begins)])
        columns["n_bytes"].append(np.diff(offsets))
        columns["n_removed"].append(total[offsets[1:]] - total[offsets[:-1]])
        columns["n_spans"].append(runs[offsets[1:]] - runs[offsets[:-1]])
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            left = data[a:b][~gone[a:b]].tobytes()
            columns["kept_sha256"].append(hashlib.sha256(left).hexdigest())
            columns["kept_text"].append(left.decode("utf-8", "ignore") if texts else None)
    numbers = {k: pa.array(np.concatenate([np.zeros(0, np.int64), *columns[k]]).astype(np.int64)) for k in ("n_bytes", "n_removed", "n_spans")}
    ids = pa.chunked_array([p.column("row") for p in part.pieces]) if part.pieces else pa.chunked_array([], pa.int64())
    return pa.table({"row": ids, **numbers, "kept_sha256": pa.array(columns["kept_sha256"], pa.string()),
                     "kept_text": pa.array(columns["kept_text"], pa.string())})


def find_repeats(docs: DataFrame, length: int = LENGTH, part_bytes: int = PART_BYTES, texts: bool = False,
                 words: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and kept_text if ``texts`` is true.

    Passages are judged on the whole input: each byte of every copy is removed, in all documents and within one.
    With ``words``, ``length`` counts words. A null text counts as empty. Texts shorter than ``length`` lose nothing. Where a cut falls inside a
    character of several bytes, the digest covers the bytes that are left and kept_text leaves them out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = size // part_bytes + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_part = (docs.select(F.col("doc_id").cast("long").alias("row"), "text")
               .withColumn("part", F.pmod(F.xxhash64("row", F.octet_length("text")), F.lit(parts)).cast("long")).groupBy("part"))
    number = lambda rows: rows.column("part")[0].as_py()

    def first(rows: pa.Table) -> pa.Table:
        return ask(number(rows), Part(rows, length, words).samples, buckets)

    def second(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys = [k for _, _, k in Part(rows, length, words).candidates(answers)]
        return ask(number(rows), np.unique(np.concatenate(keys)), buckets)

    sampled = compare(by_part.applyInArrow(first, _ASKED), 1, buckets).repartition("part")  # one shuffle serves both later steps
    ranked = compare(by_part.cogroup(sampled.groupBy("part")).applyInArrow(second, _ASKED), 2, buckets)
    found = by_part.cogroup(sampled.unionByName(ranked).groupBy("part")).applyInArrow(
        lambda rows, answers: report(Part(rows, length, words), answers, texts),
        "row long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    found = found.withColumnRenamed("row", "doc_id")
    return found if texts else found.drop("kept_text")


def drop_repeats(docs: DataFrame, length: int = LENGTH, words: bool = False) -> DataFrame:
    """The documents with a column ``kept_text``: their text without repeated passages.

    Rows are matched by a fingerprint of id and text, so repeated and null ids keep their own texts and no row is
    multiplied. A column ``kept_text`` of the input is replaced.
    """
    name = F.xxhash64("doc_id", "text")
    found = find_repeats(docs.select(name.alias("doc_id"), "text"), length, texts=True, words=words).where("n_removed > 0")
    cut = found.select(F.col("doc_id").alias("_name"), F.col("kept_text").alias("_left")).dropDuplicates(["_name"])
    columns = [c for c in docs.columns if c != "kept_text"]
    return (docs.withColumn("_name", name).join(cut, "_name", "left")
            .select(*columns, F.coalesce("_left", "text").alias("kept_text")))
