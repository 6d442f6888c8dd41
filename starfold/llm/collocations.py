"""Collocations: word sequences that occur more often than their parts would by chance.

Words are counted by text. A phrase can only be frequent if its words are, so the frequent words get numbers. From each
place in the texts one row goes out: the chain of numbers of the words from there on, as far as a phrase may reach. Once
the chains are sorted, those that begin with the same phrase stand together, which gives the count of phrases of every
length. The rows grow with the text, whatever share of its phrases is frequent. Only frequent phrases are spelled out.
A word's number is looked up by its 64-bit fingerprint.

Every task holds the numbers. If a corpus has too many frequent words for that, phrases are counted by text instead,
after two passes that count pairs and triples by fingerprint. Of three words in a row only those are counted whose pairs
both pass a small filter of frequent pairs, and of longer phrases those whose pairs and triples all pass. The filters
have a bounded size; where one is too full, more phrases are counted, and the result stays the same.

The count streams are then merged in step. One copy of the phrases is in the order of their first parts, one in that
of their last parts, and each is merged with the sorted counts. That gives the left and right counts of every cut,
and, from the longest parts, which phrases are as frequent as one that extends them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.groups import written
from starfold.llm.textbytes import Words, mix, pieces, powers, prefix_sums, text_bytes
from starfold.session import new_work_dir

UNKNOWN = "und"
#: Texts are counted in pieces of about this many bytes; larger pieces send fewer rows and take more memory.
COUNTED_BYTES = 2 << 20
#: Bits of a filter per frequent pair or triple, and its bits at most (16 MB).
BITS_PER_VALUE = 64
MOST_BITS = 1 << 27
#: A chain packs three numbers of words, of so many bits each, into one column.
NUMBER_BITS, IN_COLUMN = 21, 3

Filter = Callable[[np.ndarray], np.ndarray]

BREAKS = np.zeros(256, bool)
BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
IN_WORD = ~BREAKS
IN_WORD[[0x20, 0x09]] = False


def spelling_fingerprints(spellings: pa.Array) -> np.ndarray:
    """One 64-bit value per spelling; equal ones have equal values in every task."""
    data, bounds = text_bytes(spellings)
    sums, down = prefix_sums(data), powers(len(data) + 1)[1]
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]])


class Phrases:
    """The words of a piece of texts as numbers, with those that stand together."""

    def __init__(self, piece: pa.RecordBatch):
        data, offsets = text_bytes(piece.column("text"))
        words = Words(data, offsets, IN_WORD)
        ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
        spelled = pa.LargeStringArray.from_buffers(
            len(words.starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words.data[IN_WORD[words.data]])))
        coded = spelled.dictionary_encode()
        self.spellings = coded.dictionary.cast(pa.string())
        self.codes = coded.indices.to_numpy().astype(np.int64)
        langs = piece.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        row = words.row_of_word()
        self.lang = langs.indices.to_numpy()[row].astype(np.int64)
        part = np.cumsum(BREAKS[words.data], dtype=np.int32)[words.starts] if len(row) else row
        self.joined = np.zeros(len(row), bool)
        self.joined[:-1] = (row[1:] == row[:-1]) & (part[1:] == part[:-1])
        names = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs.to_pylist()]
        self.lang_values = np.array(names, np.uint64)
        self.word_values = spelling_fingerprints(self.spellings)

    def fingerprints(self, at: np.ndarray, length: int) -> np.ndarray:
        """One 64-bit value for each phrase of ``length`` words that begins at one of these places."""
        factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
        whole = self.lang_values[self.lang[at]]
        for i in range(length):
            whole += self.word_values[self.codes[at + i]] * factors[i]
        return mix(whole)

    def frequent_pairs(self, frequent: Filter) -> np.ndarray:
        """For each word, whether it and the next one form a pair that passes the filter."""
        passed, at = np.zeros(len(self.codes), bool), np.flatnonzero(self.joined)
        passed[at] = frequent(self.fingerprints(at, 2))
        return passed

    def counted(self, runs: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, one place of every phrase and how often it occurs; from a word on, ``runs`` more belong to phrases."""
        at, size = np.arange(len(self.codes)), max(1, len(self.spellings))
        ids = self.lang
        for length in range(1, longest + 1):
            keep = runs[at] >= length - 1
            at, ids = at[keep], ids[keep]
            if not len(at):
                return
            _, first, ids, n = np.unique(ids * size + self.codes[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
            yield length, at[first], n

    def text(self, at: np.ndarray, length: int) -> pa.Array:
        parts = [self.spellings.take(pa.array(self.codes[at + i])) for i in range(length)]
        return pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]


def phrase_counts(p: Phrases, at: np.ndarray, length: int, n: np.ndarray) -> pa.RecordBatch:
    lang = p.langs.take(pa.array(p.lang[at])).cast(pa.string())
    return pa.RecordBatch.from_arrays([lang, p.text(at, length), pa.array(n.astype(np.int64))], ["lang", "phrase", "n"])


def value_counts(values: np.ndarray) -> pa.RecordBatch:
    value, n = np.unique(values, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n.astype(np.int64))], ["value", "n"])


def single_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of single words and of all words of a language (the phrase '')."""
    for batch in batches:
        for piece in pieces(batch, limit=COUNTED_BYTES):
            p = Phrases(piece)
            for _, at, n in p.counted(np.zeros(len(p.codes), np.int8), 1):
                yield phrase_counts(p, at, 1, n)
            total = np.bincount(p.lang, minlength=len(p.langs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([p.langs.cast(pa.string()), pa.array([""] * len(total), pa.string()), pa.array(total)],
                                             ["lang", "phrase", "n"])


def word_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, by fingerprint, of two words in a row."""
    for batch in batches:
        for piece in pieces(batch, limit=COUNTED_BYTES):
            p = Phrases(piece)
            yield value_counts(p.fingerprints(np.flatnonzero(p.joined), 2))


def word_triples(batches: Iterable[pa.RecordBatch], pairs: Filter) -> Iterator[pa.RecordBatch]:
    """Counts, by fingerprint, of three words in a row whose pairs both pass the filter."""
    for batch in batches:
        for piece in pieces(batch, limit=COUNTED_BYTES):
            p = Phrases(piece)
            passed = p.frequent_pairs(pairs)
            yield value_counts(p.fingerprints(np.flatnonzero(passed[:-1] & passed[1:]), 3))


def long_phrases(batches: Iterable[pa.RecordBatch], pairs: Filter, triples: Filter, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrases of two words and more whose pairs and triples all pass the filters."""
    for batch in batches:
        for piece in pieces(batch, limit=COUNTED_BYTES):
            p = Phrases(piece)
            pair = p.frequent_pairs(pairs)
            passed, at = np.zeros(len(pair), bool), np.flatnonzero(pair[:-1] & pair[1:])
            passed[at] = triples(p.fingerprints(at, 3))
            runs, chain = pair.astype(np.int8), passed.copy()
            for step in range(1, longest - 1):
                runs += chain
                chain[:-step] &= passed[step:]
                chain[-step:] = False
            for length, at, n in p.counted(runs, longest):
                if length > 1:
                    yield phrase_counts(p, at, length, n)


def numbers_of(words: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Gives fingerprints of single words their numbers, from 1 on; a word that is not among ``words`` has 0."""
    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Phrases(batch).fingerprints(np.arange(batch.num_rows), 1)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["value"])

    found = words.mapInArrow(values, "value long").toArrow().column("value").to_numpy().view(np.uint64)
    sent = words.sparkSession.sparkContext.broadcast(np.concatenate([np.zeros(1, np.uint64), np.sort(found)]))

    def number(asked: np.ndarray) -> np.ndarray:
        at = np.searchsorted(sent.value, asked, "right") - 1
        return np.where(sent.value[at] == asked, at, 0)
    return number


def chain_columns(longest: int) -> list[str]:
    return [f"words_{i}" for i in range(-(-longest // IN_COLUMN))]


def slot(length: int) -> tuple[int, int]:
    """Which column has the last number of a chain of this length, and how many bits come after it."""
    column, before = divmod(length - 1, IN_COLUMN)
    return column, NUMBER_BITS * (IN_COLUMN - 1 - before)


def runs_of(columns: list[np.ndarray]) -> np.ndarray:
    """Where rows begin that differ from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def word_chains(batches: Iterable[pa.RecordBatch], number: Callable[[np.ndarray], np.ndarray], longest: int) -> Iterator[pa.RecordBatch]:
    """From each place on, the numbers of up to ``longest`` frequent words in a row, two at least, and how often a piece has them."""
    names = chain_columns(longest)
    for batch in batches:
        for piece in pieces(batch, limit=COUNTED_BYTES):
            p = Phrases(piece)
            size = len(p.codes)
            numbers, joined = np.zeros(size + longest, np.int64), np.zeros(size + longest, bool)
            numbers[:size], joined[:size] = number(p.fingerprints(np.arange(size), 1)), p.joined
            at = np.flatnonzero(joined[:-1] & (numbers[:-1] > 0) & (numbers[1:] > 0))
            if not len(at):
                continue
            columns, goes_on = [np.zeros(len(at), np.int64) for _ in names], np.ones(len(at), bool)
            for length in range(1, longest + 1):
                here = numbers[at + length - 1]
                if length > 2:
                    goes_on &= joined[at + length - 2] & (here > 0)
                column, bits = slot(length)
                columns[column] |= np.where(goes_on, here, 0) << bits
            order = np.lexsort(columns[::-1])
            columns = [c[order] for c in columns]
            first = runs_of(columns)
            yield pa.RecordBatch.from_arrays([*[pa.array(c[first]) for c in columns], pa.array(np.diff(first, append=len(at)))], [*names, "n"])


def chain_beginnings(batches: Iterable[pa.RecordBatch], fewest: int, longest: int) -> Iterator[pa.RecordBatch]:
    """From sorted chains, the frequent phrases that they begin with.

    The first and the last phrase of a batch may go on in the next one, so their counts are handed on even if small.
    """
    names = chain_columns(longest)
    for batch in batches:
        if not batch.num_rows:
            continue
        chains, n, found = [batch.column(c).to_numpy() for c in names], batch.column("n").to_numpy(), []
        for length in range(2, longest + 1):
            column, bits = slot(length)
            begun = [*chains[:column], chains[column] >> bits << bits]
            first = runs_of(begun)
            total = np.add.reduceat(n, first)
            enough = total >= fewest
            enough[[0, -1]] = True
            enough &= (begun[column][first] >> bits) % (1 << NUMBER_BITS) > 0
            rest = [np.zeros(enough.sum(), np.int64)] * (len(names) - column - 1)
            found.append([*[c[first][enough] for c in begun], *rest, total[enough]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], [*names, "n"])


def spelled_out(chains: DataFrame, words: DataFrame, number: Callable[[np.ndarray], np.ndarray], longest: int) -> DataFrame:
    """The text of each chain of numbers."""
    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = number(Phrases(batch).fingerprints(np.arange(batch.num_rows), 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["lang", "text", "number"])

    names = chain_columns(longest)
    places = [slot(length) for length in range(1, longest + 1)]
    numbers = F.array(*[F.shiftright(names[column], bits).bitwiseAND((1 << NUMBER_BITS) - 1) for column, bits in places])
    return (chains.select("*", F.posexplode(numbers).alias("at", "number")).where("number > 0")
            .join(words.mapInArrow(numbered, "lang string, text string, number long"), "number")
            .groupBy(*names, "n", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("words"))
            .select("lang", F.array_join("words.text", " ").alias("phrase"), "n"))


def filter_of(values: DataFrame) -> Filter:
    """Tells which fingerprints may be among ``values``: one bit for each, at most ``MOST_BITS`` whatever their number."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(16, (values.count() * BITS_PER_VALUE).bit_length()))
    place = F.col("value").bitwiseAND(bits - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    set_ = values.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    held = np.zeros(bits // 64, np.uint64)
    held[set_.column("at").to_numpy()] = set_.column("bits").to_numpy().view(np.uint64)
    sent = values.sparkSession.sparkContext.broadcast(held)

    def passes(asked: np.ndarray) -> np.ndarray:
        at = asked & np.uint64(64 * len(sent.value) - 1)
        return (sent.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return passes


def count_phrases(docs: DataFrame, fewest: int, longest: int) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``longest`` words with n >= ``fewest``; '' has all words of a language."""
    work = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    by_text, by_value = "lang string, phrase string, n long", "value long, n long"

    def summed(counts: DataFrame, name: str) -> DataFrame:
        keys = [c for c in counts.columns if c != "n"]
        enough = (F.col("n") >= fewest) | (F.col("phrase") == "") if "phrase" in keys else F.col("n") >= fewest
        return written(counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(enough), f"{work}/{name}")

    words = summed(texts.mapInArrow(single_words, by_text), "words")
    frequent = words.where("phrase != ''").select("lang", F.col("phrase").alias("text"))
    if frequent.count() < min(MOST_BITS // 64, 1 << NUMBER_BITS):
        number, names = numbers_of(frequent), chain_columns(longest)
        by_number = ", ".join(f"{c} long" for c in [*names, "n"])
        chains = (texts.mapInArrow(lambda b: word_chains(b, number, longest), by_number)
                  .repartition(F.shiftright(names[0], slot(2)[1])).sortWithinPartitions(*names))
        found = summed(chains.mapInArrow(lambda b: chain_beginnings(b, fewest, longest), by_number), "chains")
        return words.unionByName(written(spelled_out(found, frequent, number, longest), f"{work}/phrases"))
    pairs = filter_of(summed(texts.mapInArrow(word_pairs, by_value), "pairs"))
    triples = filter_of(summed(texts.mapInArrow(lambda b: word_triples(b, pairs), by_value), "triples"))
    return words.unionByName(summed(texts.mapInArrow(lambda b: long_phrases(b, pairs, triples, longest), by_text), "phrases"))


def cut_counts(counts: DataFrame) -> DataFrame:
    """Each phrase of two words and more at each of its cuts, with the counts of both parts."""
    words = F.split("phrase", " ")
    cuts = (counts.where(F.contains("phrase", F.lit(" "))).withColumn("length", F.size(words))
            .select("lang", "phrase", F.col("n").alias("a"), "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ")))
    by_first = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    by_last = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    return cuts.join(by_first.hint("merge"), ["lang", "left"]).join(by_last.hint("merge"), ["lang", "right"])


def score_cuts(cuts: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut; the products are exact, however large the counts."""
    def exact(c: str) -> str:
        return f"cast({c} as decimal(19, 0))"

    total = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    score = F.expr(f"({exact('1000 * a')} * {exact('words')}) div ({exact('l')} * {exact('r')})")
    return (cuts.join(total, "lang").withColumn("score", score)
            .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "words")).alias("cut")))


def collocations(docs: DataFrame, fewest: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words counts if it occurs at least ``fewest`` times. Its score is 1000 times the
    number of times it occurs over the number expected from its two parts, at the cut that makes it lowest. Phrases
    that never occur outside a longer one are left out. Ties go to the more frequent phrase, then by text. Letters A
    to Z count as lower-case; ``.,;:!?`` and line ends part phrases. Rows without a language form the language
    ``und``; null texts count as empty, repeated rows count each time, and an empty table gives no rows.
    """
    counts = count_phrases(docs, fewest, longest)
    cuts = written(cut_counts(counts), f"{new_work_dir(docs.sparkSession, 'phrase-cuts')}/cuts")
    within = (cuts.where("k = length - 1 and l <= a").select("lang", F.col("left").alias("phrase"))
              .unionByName(cuts.where("k = 1 and r <= a").select("lang", F.col("right").alias("phrase"))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_cuts(cuts, counts).join(within, ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.words").alias("n"), "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
