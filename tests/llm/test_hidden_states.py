"""The language model against plain sums: word counts, all paths through the states, and what training counts."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starfold.llm import hidden_states as H
from tests.llm.test_operators import odd_texts, table


def test_base_scores_are_those_of_plain_word_counts(spark):
    texts = [(i, t) for i, t in odd_texts() if i != 8] + [(20, "New words\x0bhere"), (21, "É é e")]
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")) + [None]
    out = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in texts if not out(i) for w in words(t))
    n, v = counts.total(), len(counts)
    expected = sorted((i, out(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), n,
                       sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words(t))) for i, t in texts)
    for part_bytes in (300, 1 << 20):
        rows = sorted(H.score_texts(table(spark, texts), rounds=1, part_bytes=part_bytes).drop("score").collect())
        assert [tuple(r[:5]) for r in rows] == [e[:5] for e in expected]
        assert np.allclose([r[5] for r in rows], [e[5] for e in expected])


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = H.Model(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(H.CLASSES), 3))
    rows = [rng.integers(0, H.CLASSES, n) for n in (1, 4, 6, 2)]
    got = H.log10_forward(np.concatenate(rows), np.cumsum([0, *map(len, rows)]), model)
    for seen, value in zip(rows, got, strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(seen)):
            p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in itertools.pairwise(path))
            total += p * math.prod(model.emit[s, c] for s, c in zip(path, seen, strict=True))
        assert math.isclose(value, math.log10(total))


@pytest.mark.parametrize("sizes", [(1,), (64, 65, 1), (63, 127, 500, 2)])
def test_training_counts_every_start_move_and_token_once(sizes):
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, H.CLASSES, n).astype(np.uint8) for n in sizes]
    batch = pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in texts], pa.binary())], ["classes"])
    sums = next(H.expected([batch], H.Model.guess(4))).column("value").to_numpy()
    start, move, emit = np.split(sums[:-1], [4, 20])
    assert np.isclose(start.sum(), len(sizes), rtol=1e-4) and np.isclose(move.sum(), sum(sizes) - len(sizes), rtol=1e-4)
    assert np.allclose(emit.reshape(4, -1).sum(axis=0), np.bincount(np.concatenate(texts), minlength=H.CLASSES), rtol=1e-3)
