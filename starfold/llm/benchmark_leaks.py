"""Benchmark passages in training text, found by binary search in suffix arrays of the training words.

Each piece of the corpus is a shard with its own suffix array: the order of its word positions by the words that
follow, up to ``WINDOW`` and more. Every benchmark suffix is searched in every shard; where it stands, the matches
are followed to their full length. Shards are built and searched inside tasks and never moved. The benchmark is
searched in blocks of bounded size, one pass over the documents per block, so it may be of any size too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm import textbytes as tb

WINDOW = 10
#: Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 32 << 20

_FOUND = "doc_id long, n_words long, hits binary, items array<string>, longest long"


def suffix_array(names: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` or more names that follow them. Names are small positive integers.

    Starts from three names at a time and then doubles the sorted length, ordering by (own rank, rank further on).
    """
    n = len(names)
    padded = np.concatenate([names, np.zeros(3, np.int64)])
    bits = int(names.max(initial=1)).bit_length()
    step = 3 if bits <= 21 else 2 if bits <= 31 else 1
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = (key << bits) | padded[i:n + i] if bits < 63 else padded[:n]
    while True:
        order = np.argsort(key)
        if step >= depth:
            return order
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        after = np.zeros(n, np.int64)
        after[:-step or None] = rank[step:] if step < n else 0
        key = (rank << 32) | after
        step *= 2


def search(order: np.ndarray, names: np.ndarray, asked: np.ndarray, lengths: np.ndarray,
           upper: bool) -> np.ndarray:
    """For each asked row of names, where its block of equal prefixes begins (or ends) in the suffix array."""
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(order), np.int64)
    reach = np.arange(asked.shape[1])
    unused = reach >= lengths[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = names[np.minimum(order[np.minimum(middle, len(order) - 1)][:, None] + reach, len(names) - 1)]
        differs = (there != asked) & ~unused
        first = differs.argmax(axis=1)
        row = np.arange(len(asked))
        any_ = differs[row, first]
        less = np.where(any_, there[row, first] < asked[row, first], upper)
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


class Benchmark:
    """The words of a block of benchmark items, and the windows to be searched."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        words = tb.Words(*tb.text_bytes(pa.array(texts, pa.string())), tb.LETTERS_DIGITS)
        self.ids, self.window = np.array(ids, object), window
        self.words = np.concatenate([words.fingerprints(), np.zeros(window, np.uint64)])
        item = words.row_of_word()
        left = words.rows[1:][item] - np.arange(len(item))
        starts = (left >= window) | ((np.arange(len(item)) == words.rows[:-1][item]) & (left > 0))
        self.starts = np.flatnonzero(starts)
        self.item = item[self.starts]
        self.lengths = np.minimum(left[self.starts], window)
        self.left = left[self.starts]


def find(batches: Iterable[pa.RecordBatch], bench: Benchmark) -> Iterator[pa.RecordBatch]:
    """Add this block's hits to those that the rows carry from earlier blocks."""
    reach = np.arange(bench.window)
    for whole in batches:
        for batch in tb.pieces(whole):
            words = tb.Words(*tb.text_bytes(batch.column("text")), tb.LETTERS_DIGITS)
            prints, n_docs = words.fingerprints(), batch.num_rows
            known, names = np.unique(prints, return_inverse=True)
            # a separator that no benchmark word equals stands after each document
            text = np.zeros(len(names) + n_docs + bench.window, np.int64)
            row = words.row_of_word()
            text[np.arange(len(names)) + row] = names + 2
            first = words.rows[:-1] + np.arange(n_docs)
            text[words.rows[1:] + np.arange(n_docs)] = 1
            hit = np.zeros(len(text) + 1, np.int64)
            longest = np.zeros(n_docs, np.int64)
            found_items = np.zeros((0, 2), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, bench.words), len(known) - 1)
                asked_names = np.where(known[at] == bench.words, at + 2, 0)
                asked = asked_names[bench.starts[:, None] + reach]
                use = np.flatnonzero(((asked > 0) | (reach >= bench.lengths[:, None])).all(axis=1))
                if len(use):
                    order = suffix_array(text, bench.window)
                    low = search(order, text, asked[use], bench.lengths[use], False)
                    high = search(order, text, asked[use], bench.lengths[use], True)
                    use, low, high = use[high > low], low[high > low], high[high > low]
                    which = np.repeat(use, high - low)
                    inside = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                    place = order[np.repeat(low, high - low) + inside]
                    np.add.at(hit, place, 1)
                    np.add.at(hit, place + bench.lengths[which], -1)
                    doc = np.searchsorted(first, place, "right") - 1
                    length = bench.lengths[which].copy()
                    going = np.flatnonzero(length < bench.left[which])
                    while len(going):
                        same = (text[np.minimum(place[going] + length[going], len(text) - 1)]
                                == asked_names[bench.starts[which[going]] + length[going]])
                        going = going[same]
                        length[going] += 1
                        going = going[length[going] < bench.left[which[going]]]
                    np.maximum.at(longest, doc, length)
                    found_items = np.unique(np.stack([doc, bench.item[which]], axis=1), axis=0)
            covered = np.cumsum(hit)[:-1] > 0
            cuts = np.searchsorted(found_items[:, 0], np.arange(n_docs + 1))
            hits, items = [], []
            for d, (old, old_items) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True)):
                own = np.packbits(covered[first[d]:first[d] + words.counts[d]]) if cuts[d + 1] > cuts[d] else None
                if own is not None and old:
                    own = own | np.frombuffer(old, np.uint8)
                hits.append(own.tobytes() if own is not None else old)
                items.append((old_items or []) + list(bench.ids[found_items[cuts[d]:cuts[d + 1], 1]]))
            before = batch.column("longest").to_numpy(zero_copy_only=False)
            out = {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": pa.array(words.counts.astype(np.int64)),
                   "hits": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string())),
                   "longest": pa.array(np.maximum(longest, before))}
            yield pa.RecordBatch.from_pydict(out)


def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the hit bits by their number and the items by a digest of their ids."""
    for b in batches:
        hits = [int(np.unpackbits(np.frombuffer(x, np.uint8)).sum()) if x else 0 for x in b.column("hits").to_pylist()]
        items = [sorted(set(x)) for x in b.column("items").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": b.column("doc_id"), "n_words": b.column("n_words"), "n_hit": pa.array(hits, pa.int64()),
            "n_items": pa.array([len(x) for x in items], pa.int64()),
            "items_sha256": pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
            "longest": b.column("longest"), "items": pa.array(items, pa.list_(pa.string()))})


def benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list[str], list[str | None]]]:
    """The items in blocks of about ``limit`` characters; one block is on the driver at a time."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // limit) or 1
    for k in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).select("item_id", "text").collect()
        yield [str(r["item_id"]) for r in rows], [r["text"] for r in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a benchmark passage), n_items, items_sha256,
    longest (words of the longest verbatim match) and items (their ids).

    A passage is ``window`` consecutive words of an item, or all its words if it has fewer. Items with null or
    empty texts match nothing; null and empty documents have no words and no hits. Other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
                       F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"),
                       F.lit(0).cast("long").alias("longest"))
    context = docs.sparkSession.sparkContext
    for ids, texts in benchmark_blocks(benchmark.where(F.col("text").isNotNull()), block_chars):
        block = context.broadcast(Benchmark(ids, texts, window))
        rows = rows.mapInArrow(lambda b, block=block: find(b, block.value),
                               "doc_id long, text string, n_words long, hits binary, items array<string>, longest long")
    return rows.mapInArrow(summed, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                                   "longest long, items array<string>")
