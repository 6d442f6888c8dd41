"""Token ids of a corpus as compressed files that give access to single documents.

Three Parquet tables in one folder:

* ``blocks``: runs of documents in ascending order of their ids. A block has the ids of its documents, their token
  counts, one zstandard frame per document, and the offsets at which the frames start.
* ``parts``: for each sorted part of the corpus, how many tokens and documents stand before it.
* ``dictionary``: the compression dictionary that all frames share, with its SHA-256; every block names that hash.

A frame holds a document's ids as little-endian unsigned 32-bit integers. To read one document, a reader skips the
blocks whose range of ids does not hold it, cuts one frame out at its offset and decompresses nothing else.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.llm.textbytes import pieces

END = 1
#: A block closes once it has so many tokens; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 18
#: The dictionary is trained on at most so many short documents, the first that the table gives.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 1 << 16
#: Spellings whose ids a task remembers, at most.
MOST_KNOWN = 1 << 20

BLOCKS = ("part int, block int, first_id long, last_id long, before long, dictionary string, doc_ids array<long>, "
          "n_tokens array<int>, offsets array<long>, frames binary")


class Encoder:
    """Ids of texts by a tokenizer whose tokens never hold white space, so that each spelling is encoded once.

    The tokenizer file is given as text. Spellings are what stands between ASCII white space.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), {}
        self.lowers = "Lowercase" in str(self.tokenizer.normalizer)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and where each text's ids begin and end."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = split.flatten().dictionary_encode()
        spellings = coded.dictionary
        if self.lowers:  # special tokens are matched before letters are lowered
            spellings = pc.if_else(pc.match_substring(spellings, "<"), spellings, pc.ascii_lower(spellings))
        once = spellings.dictionary_encode()
        codes = once.indices.take(coded.indices).to_numpy()
        known = [self.known.get(s) for s in once.dictionary.to_pylist()]
        new = [i for i, found in enumerate(known) if found is None]
        texts_of_new = once.dictionary.take(pa.array(new, pa.int64())).to_pylist()
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        for i, s, found in zip(new, texts_of_new, self.tokenizer.encode_batch(texts_of_new, add_special_tokens=False), strict=True):
            known[i] = self.known[s] = array("I", found.ids).tobytes()
        sizes = np.array([len(x) // 4 for x in known], np.int64)
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])),
                                              pa.array(np.frombuffer(b"".join(known), np.uint32)))
        ids = lists.take(pa.array(codes)).flatten().to_numpy()
        words = np.concatenate([[0], np.cumsum(sizes[codes])])
        bounds = words[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(ids, bounds[1:], END), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """One encoder per worker process, which remembers spellings from task to task."""
    return Encoder(tokenizer)


def train(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; where they are too few to train one, their plain text serves."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def blocks_of(batches: Iterable[pa.RecordBatch], tokenizer: str, dictionary: bytes, most: int) -> Iterator[pa.RecordBatch]:
    import zstandard
    from pyspark import TaskContext

    encoder, part = encoder_of(tokenizer), TaskContext.get().partitionId()
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
    name = hashlib.sha256(dictionary).hexdigest()
    number, before, size, docs, counts, frames = 0, 0, 0, [], [], []

    def block() -> pa.RecordBatch:
        held = [d for d in docs if d is not None]
        row = {"part": part, "block": number, "first_id": min(held, default=None), "last_id": max(held, default=None),
               "before": before, "dictionary": name, "doc_ids": docs, "n_tokens": counts,
               "offsets": [0, *np.cumsum([len(f) for f in frames]).tolist()], "frames": b"".join(frames)}
        return pa.RecordBatch.from_pylist([row], schema=kind)

    kind = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                      ("before", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                      ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])
    for batch in batches:
        for piece in pieces(batch, limit=8 << 20):
            ids, bounds = encoder.ids(piece.column("text"))
            raw = ids.astype("<u4").tobytes()
            for doc, a, b in zip(piece.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                docs.append(doc)
                counts.append(b - a)
                frames.append(pack.compress(raw[4 * a:4 * b]))
                size += b - a
                if size >= most:
                    yield block()
                    number, before, size, docs, counts, frames = number + 1, before + size, 0, [], [], []
    if docs:
        yield block()


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode whole texts and write the files to ``folder``, which must be new and reachable by all executors.

    ``tokenizer`` is the path of a tokenizer file whose tokens hold no white space. Null texts count as empty and
    have the end id only. Rows without an id come first; repeated ids stay apart, in order of their texts.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = texts.where(F.length("text").between(1, SAMPLE_CHARS)).select("text").take(SAMPLE_DOCUMENTS)
    ids, bounds = encoder_of(spec.value).ids(pa.array([r.text for r in sample], pa.string()))
    dictionary = train([ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))], "sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)
    # equal ids are dealt by text and place, so that many of them don't end up in one task
    order = ["doc_id", F.xxhash64("text"), "_place"]
    ordered = texts.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    (ordered.select("doc_id", "text").mapInArrow(lambda b: blocks_of(b, spec.value, shared.value, block_tokens), BLOCKS)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))
    sizes = spark.read.parquet(f"{folder}/blocks").select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, n: s + n).alias("n"),
                                                          F.size("doc_ids").alias("docs"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.groupBy("part").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .select("part", *[F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(x) for c, x in (("n", "start"), ("docs", "first"))])
     .write.parquet(f"{folder}/parts"))


def dictionary_of(spark: SparkSession, folder: str) -> bytes:
    """The dictionary, after a check of its hash."""
    name, data = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(data).hexdigest() != name:
        raise ValueError(f"the dictionary in {folder} is damaged")
    return bytes(data)


def frames_of(batches: Iterable[pa.RecordBatch], dictionary: bytes, wanted: frozenset[int] | None) -> Iterator[pa.RecordBatch]:
    import zstandard

    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    name = hashlib.sha256(dictionary).hexdigest()
    for batch in batches:
        for row in range(batch.num_rows):
            b = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
            if b["dictionary"] != name:
                raise ValueError(f"block {b['block']} of part {b['part']} was written with another dictionary")
            counts = np.array(b["n_tokens"], np.int64)
            starts = b["start"] + b["before"] + np.cumsum(counts) - counts
            at = [i for i, d in enumerate(b["doc_ids"]) if wanted is None or d in wanted]
            frames = [unpack.decompress(b["frames"][b["offsets"][i]:b["offsets"][i + 1]]) for i in at]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b["doc_ids"][i] for i in at], pa.int64()), pa.array(starts[at] if at else [], pa.int64()),
                 pa.array([len(f) // 4 for f in frames], pa.int64()), pa.array([zlib.crc32(f) for f in frames], pa.int64()),
                 pa.array(frames, pa.binary())], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_tokens(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and ids (little-endian 32-bit integers).

    ``start`` counts the ids of all documents before it. With ``doc_ids``, only blocks that may hold one of them
    are read, and only their frames are decompressed.
    """
    dictionary = spark.sparkContext.broadcast(dictionary_of(spark, folder))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    if wanted is not None:
        span = (min(wanted), max(wanted)) if wanted else (1, 0)
        blocks = blocks.where((F.col("last_id") >= span[0]) & (F.col("first_id") <= span[1]))
        blocks = blocks.where(F.exists("doc_ids", lambda d: d.isin(list(wanted))))
    return (blocks.join(spark.read.parquet(f"{folder}/parts").select("part", "start"), "part")
            .mapInArrow(lambda b: frames_of(b, dictionary.value, wanted),
                        "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))
