"""A hidden Markov language model: text log probabilities from latent states.

Words are grouped into 255 classes by their endings; the end of a text is a class of its own. Latent states move
from word to word and emit classes; within its class, a word has its share of the training counts. States are
trained by Baum-Welch: each task sums expected counts over its texts, the sums of all tasks make the next model.
A text is scored by the exact scaled forward recursion over its whole length.

Word counts cover the whole training part of the corpus and are never held in one place. Texts lie in parts of
bounded size. Each part counts its distinct words, these counts are summed by word, and the sums joined back to the parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm import textbytes as tb
from starfold.llm.groups import written
from starfold.session import checkpoint_root, new_work_dir

CLASSES = 256
STATES = 8
ROUNDS = 12
#: Texts are trained on in stretches of this many tokens, side by side; each begins with the last token of the one before.
STRETCH = 64
#: Part of a count that a word seen nowhere in training gets.
UNSEEN = 0.1
PART_BYTES = 8 << 20
_END = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def guess(cls, states: int, seed: int = 5) -> Model:
        rng = np.random.default_rng(seed)
        move = np.full((states, states), 0.1 / states) + np.eye(states) * 0.9
        emit = rng.dirichlet(np.full(CLASSES, 2.0), states)
        return cls(np.full(states, 1 / states), move, emit)

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int) -> Model:
        start, move, emit = np.split(counts, [states, states + states * states])
        share = lambda x, few: (x + few) / (x + few).sum(axis=-1, keepdims=True)
        return cls(share(start, 1e-3), share(move.reshape(states, states), 1e-3), share(emit.reshape(states, CLASSES), 1e-2))


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and classes of each row's words and closing end token, and where each row's begin."""
    words = tb.Words(*tb.text_bytes(batch.column("text")), tb.NOT_SPACE)
    ends = words.rows[1:] + np.arange(batch.num_rows)
    prints, classes = np.full(len(words.starts) + batch.num_rows, _END), np.zeros(len(words.starts) + batch.num_rows, np.uint8)
    at = np.arange(len(words.starts)) + words.row_of_word()
    prints[at] = words.fingerprints()
    last = words.data[words.ends - 1].astype(np.uint32)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint32)
    classes[at] = 1 + (last * 31 + before * 17) * np.uint32(2654435761) % (CLASSES - 1)
    return prints, classes, np.concatenate([[0], ends + 1])


def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in tb.pieces(whole):
            _, classes, bounds = tokens(batch)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(classes)]).cast(pa.binary())],
                ["classes"])


def expected(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Expected starts, moves and emissions of this task's sequences, and their log likelihood at the end."""
    k = len(model.start)
    emit = np.concatenate([model.emit, np.ones((k, 1))], axis=1).T.astype(np.float32)
    total = np.zeros(k + k * k + k * CLASSES + 1)
    for batch in batches:
        data, offsets = tb.text_bytes(batch.column("classes"))
        sizes = np.maximum(1, -(-(np.diff(offsets) - 1) // (STRETCH - 1)))
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begin = np.repeat(offsets[:-1], sizes) + inside * (STRETCH - 1)
        stop = np.minimum(begin + STRETCH, np.repeat(offsets[1:], sizes))
        for at in range(0, len(begin), 4096):
            place = begin[at:at + 4096] + np.arange(STRETCH)[:, None]
            real = place < stop[at:at + 4096]
            seen = np.where(real, data[np.minimum(place, len(data) - 1)].astype(np.int32), CLASSES)
            total += _stretches(seen, real, inside[at:at + 4096] == 0, emit, model, k)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])


def _stretches(seen: np.ndarray, real: np.ndarray, opens: np.ndarray, emit: np.ndarray, model: Model, k: int) -> np.ndarray:
    """Forward and backward over stretches side by side, in single precision; places past an end emit nothing.

    A stretch that doesn't open its text begins in the states' long-run shares. Its first token was counted before.
    """
    steps, n = seen.shape
    begin = np.where(opens[:, None], model.start, np.linalg.matrix_power(model.move, 64)[0])
    move, one = model.move.astype(np.float32), np.ones(k, np.float32)
    shown = emit[seen]
    state, scale = np.empty((steps, n, k), np.float32), np.empty((steps, n, 1), np.float32)
    np.multiply(begin.astype(np.float32), shown[0], out=state[0])
    for t in range(steps):
        now = state[t]
        if t:
            np.matmul(state[t - 1], move, out=now)
            now *= shown[t]
        scale[t, :, 0] = now @ one
        now /= scale[t]
    shown /= scale
    back, moves = np.ones((n, k), np.float32), np.zeros((k, k))
    for t in range(steps - 1, 0, -1):
        coming = shown[t]
        coming *= back
        moves += state[t - 1].T @ (coming * real[t][:, None])
        np.matmul(coming, move.T, out=back)
        state[t - 1] *= back
    seen[0, ~opens], real[0, ~opens] = CLASSES, False
    flat, by_state = seen.ravel(), state.reshape(-1, k).T.astype(np.float64)
    emitted = [np.bincount(flat, x, CLASSES + 1)[:CLASSES] for x in by_state]
    return np.concatenate([state[0][opens].sum(axis=0), (moves * model.move).ravel(), *emitted, [np.log(scale[..., 0][real]).sum()]])


def train(texts: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts. What comes to the driver is one model's worth of sums per round."""
    held = texts.select("text").mapInArrow(sequences, "classes binary").checkpoint()
    model, before = Model.guess(states), -np.inf
    for _ in range(rounds):
        sums = (held.mapInArrow(lambda b, m=model: expected(b, m), "at long, value double")
                .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy())
        if not len(sums) or not sums[:-1].any():
            break
        model = Model.from_counts(sums[:-1], states)
        if sums[-1] - before < 1e-4 * abs(sums[-1]):
            break
        before = sums[-1]
    return model


def log10_forward(classes: np.ndarray, bounds: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 probability of each row's class sequence; rows advance side by side, longest first."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes, emit = bounds[:-1][order], sizes[order], model.emit.T.copy()
    total, now = np.zeros(len(order)), np.broadcast_to(model.start, (len(order), len(model.start)))
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    for t, n in enumerate(running):
        now = (now if t == 0 else now[:n] @ model.move) * emit[classes[starts[:n] + t]]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """One document in ten, by the checksum of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0


def count_words(rows: pa.Table) -> pa.Table:
    """A part's distinct words with their classes and training counts."""
    keys, counts, kinds = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    for batch in rows.combine_chunks().to_batches():
        for piece in tb.pieces(batch):
            prints, classes, bounds = tokens(piece)
            used = np.repeat(~piece.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds))
            own, first, back = np.unique(prints, return_index=True, return_inverse=True)
            keys.append(own)
            kinds.append(classes[first])
            counts.append(np.bincount(back, used, len(own)).astype(np.int64))
    own, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    n = np.bincount(back, np.concatenate(counts), len(own)).astype(np.int64)
    return pa.table({"part": pa.array(np.full(len(own), rows.column("part")[0].as_py(), np.int64)), "word": pa.array(own.view(np.int64)),
                     "class": pa.array(np.concatenate(kinds)[first].astype(np.int32)), "n": pa.array(n)})


def score(rows: pa.Table, answers: pa.Table, model: Model, by_class: np.ndarray) -> pa.Table:
    """Base and model log10 probability of each text of a part."""
    batches = rows.combine_chunks().to_batches()
    read = [(p, *tokens(p)) for b in batches for p in tb.pieces(b)]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[x[1] for x in read]]))
    counts = answers.column("total").to_numpy()[np.argsort(answers.column("word").to_numpy().view(np.uint64))]
    n, v = by_class[:CLASSES], by_class[CLASSES:]
    out = {name: [] for name in ("n_tokens", "n_known", "base_score", "word_score")}
    for _, prints, classes, bounds in read:
        c = counts[np.searchsorted(known, prints)]
        seen = np.log10(c + UNSEEN)
        add = lambda x, bounds=bounds: np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else np.zeros(0)
        out["n_tokens"].append(np.diff(bounds))
        out["n_known"].append(add((c > 0).astype(np.int64)))
        out["base_score"].append(add(seen) - np.diff(bounds) * np.log10(n.sum() + UNSEEN * (v.sum() + 1)))
        out["word_score"].append(add(seen - np.log10(n + UNSEEN * (v + 1))[classes]))
    shift = np.cumsum([0, *[len(x[2]) for x in read]])
    bounds = np.concatenate([[0], *[x[3][1:] + s for x, s in zip(read, shift[:-1], strict=True)]])
    states = log10_forward(np.concatenate([np.zeros(0, np.uint8), *[x[2] for x in read]]), bounds, model)
    joined = {k: np.concatenate(x) for k, x in out.items()}
    column = lambda name: pa.chunked_array([x[0].column(name) for x in read])
    return pa.table({"doc_id": column("doc_id"), "held_out": column("held_out"),
                     "n_tokens": pa.array(joined["n_tokens"].astype(np.int64)), "n_known": pa.array(joined["n_known"].astype(np.int64)),
                     "train_tokens": pa.array(np.full(len(states), int(n.sum()), np.int64)),
                     "base_score": pa.array(joined["base_score"]), "score": pa.array(states + joined["word_score"])})


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents that are not held out. A token is a word or the end of a text; ``n_known``
    counts those seen in training. ``base_score`` is the log10 probability under word counts alone, ``score`` that
    under the hidden Markov model. A null or empty text is one end token.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    model = train(rows.where("not held_out"), states, rounds)
    parts = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1)
    by_part = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(parts)).cast("long")).groupBy("part")
    words = written(by_part.applyInArrow(count_words, "part long, word long, class int, n long"), new_work_dir(docs.sparkSession, "word-counts"))
    totals = words.groupBy("word").agg(F.sum("n").alias("total"), F.min("class").alias("class"))
    by_class = np.zeros(2 * CLASSES)
    for r in totals.groupBy("class").agg(F.sum("total").alias("n"), F.count_if(F.col("total") > 0).alias("v")).collect():
        by_class[r["class"]], by_class[CLASSES + r["class"]] = r.n, r.v
    answers = words.select("part", "word").join(totals.select("word", "total"), "word").select("part", "word", "total")
    return by_part.cogroup(answers.groupBy("part")).applyInArrow(
        lambda t, answers: score(t, answers, model, by_class),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
