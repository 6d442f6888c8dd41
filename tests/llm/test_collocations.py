"""Collocations against counts kept in plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starfold.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string, pair long, n long"


def expected(rows, fewest, longest, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        held = {p: n for p, n in seen.items() if n >= fewest}
        within = {p[i:j] for p, n in held.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and n >= held[p[i:j]]}
        scored = []
        for p, a in held.items():
            if len(p) > 1 and p not in within:
                score, k = min((1000 * a * total[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def texts():
    rng = random.Random(5)
    words = ["Sea", "sea", "port", "of", "call", "été", "\x01x", "a", "b"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(40)), rng.choice(["en", "fr", None, "und"]))
            for _ in range(120)]
    # null, empty, blank and one-word texts, punctuation alone, a repeated row and one long text
    return rows + [(None, "en"), ("", None), (" \t\n", "fr"), ("sea", "en"), ("...", "de"), rows[0], rows[0], ("port of call " * 3000, "en")]


@pytest.mark.parametrize("bits", [C.MOST_BITS, 64])
def test_matches_plain_counts(spark, monkeypatch, bits):
    """Also with a filter so small that every pair passes it, and with many small pieces."""
    monkeypatch.setattr(C, "MOST_BITS", bits)
    rows = texts()
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = C.collocations(docs, fewest=4, most=60).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 4, 5, 60)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 4 * 10**12  # made-up counts, as of a very large corpus
    counts = spark.createDataFrame([("en", "a b", big), ("en", "a", big + 1), ("en", "b", big + 3), ("en", "", 10**15)], "lang string, phrase string, n long")
    row = C.score_cuts(C.cut_counts(counts), counts).select("cut.score").first()
    assert row.score == 1000 * big * 10**15 // ((big + 1) * (big + 3))


def test_spells_out_only_chains_of_frequent_triples():
    """Pairs grow frequent with the corpus; a longer phrase costs text only if all its triples are frequent too."""
    def passing(*wanted):
        phrases = C.Phrases(pa.record_batch({"lang": ["en"] * len(wanted), "text": list(wanted)}))
        values = phrases.fingerprints(np.flatnonzero(phrases.joined[:-1] & phrases.joined[1:]), 3)
        return lambda asked: np.isin(asked, values)

    texts = pa.record_batch({"lang": ["en"], "text": ["a b c d e f, a b c"]})
    found = C.long_phrases([texts], lambda asked: np.ones(len(asked), bool), passing("a b c", "b c d", "d e f"), 5)
    counted = dict(pair for batch in found for pair in zip(batch["phrase"].to_pylist(), batch["n"].to_pylist(), strict=True))
    assert counted == {"a b": 2, "b c": 2, "c d": 1, "d e": 1, "e f": 1, "a b c": 2, "b c d": 1, "d e f": 1, "a b c d": 1}


def number_letters(text):
    """Numbers words of one letter from 1 on, as if all of them were frequent."""
    letters = sorted(set(text) - set(" ,"))
    values = C.Phrases(pa.record_batch({"lang": ["en"] * len(letters), "text": letters})).fingerprints(np.arange(len(letters)), 1)
    return lambda asked: (asked[:, None] == values) @ np.arange(1, len(letters) + 1)


def test_a_place_sends_one_row_however_many_phrases_are_frequent():
    text = "a b c d e f, a b c"
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    (sent,) = C.word_chains([batch], number_letters(text), 5)
    chains = {}
    for row in sent.to_pylist():
        numbers = [(row[f"words_{i}"] >> bits) % (1 << C.NUMBER_BITS) for i, bits in map(C.slot, range(1, 6))]
        chains["".join("-abcdef"[i] for i in numbers)] = row["n"]
    assert chains == {"abcde": 1, "bcdef": 1, "cdef-": 1, "def--": 1, "ef---": 1, "abc--": 1, "bc---": 1}


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_phrases_are_counted_across_batches(size):
    text = "a b a b c a b, b a b a b a c c c a b"
    chains = list(C.word_chains([pa.record_batch({"lang": ["en"], "text": [text]})], number_letters(text), 5))
    got = Counter()
    for found in C.chain_beginnings(pa.Table.from_batches(chains).to_batches(max_chunksize=size), 2, 5):
        for row in found.to_pylist():
            numbers = [(row[f"words_{i}"] >> bits) % (1 << C.NUMBER_BITS) for i, bits in map(C.slot, range(1, 6))]
            got["".join("-abc"[i] for i in numbers).strip("-")] += row["n"]
    pieces = [x.replace(" ", "") for x in text.split(",")]
    wanted = Counter(x[i:i + k] for x in pieces for k in range(2, 6) for i in range(len(x) - k + 1))
    assert {p: n for p, n in got.items() if n > 1} == {p: n for p, n in wanted.items() if n > 1}
