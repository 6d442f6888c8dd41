"""Near-duplicate documents: MinHash bands propose, a sequential Bayesian test prunes, full shingle sets decide.

1. Each text becomes the set of its distinct word shingles and a MinHash signature of it. Texts with the same
   set collapse into one representative, so thousands of copies cost one row each and no pairs.
2. Representatives that agree on a band of the signature meet. Their signatures are compared batch by batch;
   a pair is dropped as soon as the posterior probability that its similarity reaches the threshold falls under
   the chosen miss probability. What survives is kept as trees, written as stars: fewer pairs than documents.
3. Each tree of surviving pairs is a family. Inside a family the full shingle sets are intersected exactly, and
   each linked part is written as a star around its first document.
4. Components of the links give each document the smallest id it can reach.

A fingerprint of id and text names each row, so ids may repeat with other texts or be missing.

Large buckets and families are dealt out as pairs of blocks, so no task holds one whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm import textbytes as tb
from starfold.llm.groups import block_pairs, linked_groups, possibly_in, together, whole_groups, written
from starfold.session import new_work_dir

#: Bands times rows is the length of the signature. At similarity 0.8 no band agrees once in 20 million pairs.
BANDS, ROWS = 32, 4
#: Signature values compared at a time.
BATCH = 32
#: A pair is given up when it reaches the threshold with less than this posterior probability.
MISS = 1e-6
#: Members of a bucket, and texts of a family, that meet in one unit of work.
BUCKET_ROWS, FAMILY_ROWS = 4000, 500

_SIGNED = "doc_id long, name long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def sign(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingle count, set fingerprint, signature and band keys of each text."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
    band_factors = tb.mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for whole in batches:
        for batch in tb.pieces(whole):
            values, ranges = tb.shingles(tb.Words(*tb.text_bytes(batch.column("text")), tb.NOT_SPACE), words)
            counts = np.diff(ranges)
            full = np.flatnonzero(counts)
            least = np.zeros((batch.num_rows, BANDS * ROWS), np.uint32)
            sums = np.zeros((batch.num_rows, 2), np.uint64)
            if len(full):
                at, small = ranges[:-1][full], (values >> np.uint64(32)).astype(np.uint32)
                for i in range(BANDS * ROWS):
                    least[full, i] = np.minimum.reduceat(small * factors[i] + shifts[i], at)
                sums[full, 0] = np.add.reduceat(values, at)
                sums[full, 1] = np.add.reduceat(tb.mix(values + np.uint64(11)), at)
            bands = least.reshape(-1, BANDS, ROWS).astype(np.uint64) @ band_factors
            bands = tb.mix(bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("name"), pa.array(counts.astype(np.int64)),
                pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS),
                                         pa.array(bands.ravel()))],
                ["doc_id", "name", "n_shingles", "set_a", "set_b", "signature", "bands"])


@cache
def least_matches(compared: int, threshold: float, miss: float) -> int:
    """The fewest agreeing values, of so many compared, that keep a pair in the race.

    Values agree with probability s = J + (1 - J) / 256, as one byte of each is kept. Under a uniform prior the
    posterior chance of s >= s0 after m of n agree equals that of at most m successes in n + 1 draws at s0.
    """
    s0, below = threshold + (1 - threshold) / 256, 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * s0**m * (1 - s0) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def agreeing(one: np.ndarray, others: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """How many values each of the others shares with the one; -1 for those given up on the way."""
    found, alive = np.full(len(others), -1, np.int64), np.arange(len(others))
    shared = np.zeros(len(others), np.int64)
    for at in range(0, one.shape[-1], BATCH):
        first = one[..., at:at + BATCH]
        shared = shared + (others[alive, at:at + BATCH] == (first if first.ndim == 1 else first[alive])).sum(axis=1)
        keep = shared >= least_matches(min(at + BATCH, one.shape[-1]), threshold, miss)
        alive, shared = alive[keep], shared[keep]
        if not len(alive):
            break
    found[alive] = shared
    return found


def forest(signatures: np.ndarray, threshold: float, miss: float) -> Iterator[tuple[int, int]]:
    """Trees of the pairs that survive the comparison, each given as pairs of its first row and another."""
    rest = np.arange(1, len(signatures))
    best, node, root = np.full(len(rest), -1), 0, 0
    while len(rest):
        score = agreeing(signatures[node], signatures[rest], threshold, miss)
        best = np.maximum(best, score)
        k = int(best.argmax())
        node = int(rest[k])
        if best[k] >= 0:
            yield root, node
        else:
            root = node
        keep = np.arange(len(rest)) != k
        rest, best = rest[keep], best[keep]


def propose(batches: Iterable[pa.RecordBatch], threshold: float, miss: float) -> Iterator[pa.RecordBatch]:
    """Surviving pairs of each band bucket."""
    for rows, bounds in whole_groups(batches, ["band", "left", "right"]):
        ids = rows.column("id").to_numpy()
        held = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        sizes = np.diff(bounds)
        twos = bounds[:-1][sizes == 2]
        good = twos[agreeing(held[twos], held[twos + 1], threshold, miss) >= 0] if len(twos) else twos
        a, b = [ids[good]], [ids[good + 1]]
        for at, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            order = at + np.argsort(ids[at:at + size])
            pairs = order[np.array(list(forest(held[order], threshold, miss)), np.int64).reshape(-1, 2)]
            a.append(ids[pairs[:, 0]])
            b.append(ids[pairs[:, 1]])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def confirm(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Linked parts of each family, from full shingle sets, as pairs of the part's smallest id and another."""
    for rows, bounds in whole_groups(batches, ["family", "left", "right"], 500):
        ids, own = rows.column("id").to_numpy(), rows.column("own").to_numpy()
        side = own != rows.column("left").to_numpy()
        across = rows.column("left").to_numpy() != rows.column("right").to_numpy()
        values, sizes = [], []
        for piece in tb.pieces(rows):
            found, ranges = tb.shingles(tb.Words(*tb.text_bytes(piece.column("text")), tb.NOT_SPACE), words)
            values.append(found)
            sizes.append(np.diff(ranges))
        values, sizes = np.concatenate(values), np.concatenate(sizes)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        first = ids.copy()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            part = _parts(values[starts[a]:starts[b]], starts[a:b + 1] - starts[a], side[a:b], across[a], percent)
            least = np.full(b - a, np.iinfo(np.int64).max)
            np.minimum.at(least, part, ids[a:b])
            first[a:b] = least[part]
        linked = first != ids
        yield pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(ids[linked])], ["a", "b"])


def _parts(values: np.ndarray, starts: np.ndarray, side: np.ndarray, across: bool, percent: int) -> np.ndarray:
    """A number for each text, equal for texts that links join; across two blocks only texts of different sides meet."""
    names = np.unique(values, return_inverse=True)[1]
    sizes, part = np.diff(starts), np.arange(len(starts) - 1)
    inside = np.zeros(len(values) + 1, bool)
    for i in range(len(sizes) - 1):
        open_ = part[i + 1:] != part[i]
        if across:
            open_ &= side[i + 1:] != side[i]
        if not open_.any():
            continue
        own = names[starts[i]:starts[i + 1]]
        inside[own] = True
        both = np.add.reduceat(inside[names[starts[i + 1]:]].astype(np.int64), starts[i + 1:-1] - starts[i + 1])
        inside[own] = False
        for j in np.flatnonzero(open_ & (100 * both >= percent * (sizes[i] + sizes[i + 1:] - both))) + i + 1:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
    return part


def row_name() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """``near_rows`` without the names of the rows."""
    return near_rows(docs, words, percent, miss).drop("name")


def near_rows(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """One row per input row: name, doc_id, n_shingles, component_id and kept (the component's smallest id stays).

    Two texts are linked when 100 * shared shingles >= percent * all their shingles. A text of fewer than
    ``words`` words is one shingle; a null or empty text has none and is linked with nothing. Rows with a null
    id stay only where no row of their component has one; then component_id is null. Of an id's linked texts one
    stays. Rows that repeat id and text are all kept or all not. An empty table gives an empty result.
    """
    work = new_work_dir(docs.sparkSession, "near")
    signed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_name().alias("name"), "text")
              .mapInArrow(lambda b: sign(b, words), _SIGNED).checkpoint())
    named = signed.where("n_shingles > 0")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "name"))
    sets = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("name").alias("id"), best.alias("best"))
    first = (named.join(sets.select(F.col("id").alias("name")), "name", "left_semi")
             .select(F.col("name").alias("id"), "signature", "bands").dropDuplicates(["id"]))
    met = first.select("id", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = met.join(shared, "band").join(first.select("id", "signature"), "id")
    threshold = percent / 100
    proposed = (together(block_pairs(members, "band", "id", BUCKET_ROWS), "band", "left", "right")
                .mapInArrow(lambda b: propose(b, threshold, miss), "a long, b long").distinct())
    proposed = written(proposed, f"{work}/proposed")
    families = written(linked_groups(proposed).withColumnRenamed("label", "family"), f"{work}/families")
    texts = possibly_in(docs.select(row_name().alias("id"), "text"), families)
    dealt = block_pairs(families, "family", "id", FAMILY_ROWS).join(texts, "id")
    links = (together(dealt, "family", "left", "right")
             .mapInArrow(lambda b: confirm(b, words, percent), "a long, b long"))
    reached = linked_groups(written(links, f"{work}/links"))
    of_label = sets.join(reached, "id").groupBy("label").agg(F.min("best").alias("first"))
    sets = (sets.join(reached.join(of_label, "label"), "id", "left")
            .select("set_a", "set_b", "n_shingles", F.coalesce("first", "best").alias("first")))
    return (signed.select("name", "doc_id", "n_shingles", "set_a", "set_b").join(sets, ["set_a", "set_b", "n_shingles"], "left")
            .select("name", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                    F.coalesce(F.col("name") == F.col("first.name"), F.lit(True)).alias("kept")))
