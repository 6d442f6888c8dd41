"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at places where its tokens can never cross: a space between two other characters always
begins a new word for the tokenizer. A segment tree over the leaves holds character and token sums. An edit
touches the leaves it overlaps and the two characters around it, which decide whether the neighbouring cuts still
hold; only those leaves are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 400
_CUT = re.compile(r"(?<=\S) (?=\S)")

#: Personal data that is masked, and what takes its place.
MASKS = ((re.compile(r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+"), "<email>"),
         (re.compile(r"(?<![\w.])\+?\d[\d ()-]{7,16}\d(?![\w.])"), "<phone>"))

Edit = tuple[int, int, str]


class TokenTree:
    """Leaves of a text with a segment tree of their lengths and token counts."""

    def __init__(self, leaves: list[str], count: Callable[[str], int], tokens: list[int] | None = None):
        self.leaves, self.count, self.encoded = leaves, count, 0
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        none = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(x) for x in leaves] + none
        self.tokens = [0] * self.width + (tokens if tokens is not None else [self._encode(x) for x in leaves]) + none
        for sums in (self.chars, self.tokens):
            for i in range(self.width - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        leaves, at = [], 0
        while cut := _CUT.search(text, at + LEAF_CHARS):
            leaves.append(text[at:cut.start()])
            at = cut.start()
        return cls([*leaves, text[at:]], count)

    def _encode(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.leaves)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
            self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from start up to end."""
        first, base = self.find(max(0, start - 2))
        last, _ = self.find(min(self.chars[1] - 1, end + 1)) if self.chars[1] else (first, 0)
        old = "".join(self.leaves[first:last + 1])
        text = old[:start - base] + new + old[end - base:]
        for leaf in range(first + 1, last + 1):
            self._put(leaf, "", 0)
        self._put(first, text, self._encode(text))


def counter(ranks: bytes) -> Callable[[str], int]:
    """Token counts by a vocabulary of base64 tokens and their ranks, one per line."""
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in (x.split() for x in ranks.splitlines() if x)}
    encode = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def masks_in(text: str) -> list[Edit]:
    """Replacements for the personal data in a text, in order and apart from each other."""
    found = sorted((m.start(), m.end(), new) for pattern, new in MASKS for m in pattern.finditer(text))
    out: list[Edit] = []
    for e in found:
        if not out or e[0] >= out[-1][1]:
            out.append(e)
    return out


def recount(batches: Iterable[pa.RecordBatch], ranks: bytes, edits_of: Callable[[str], list[Edit]]) -> Iterator[pa.RecordBatch]:
    count = counter(ranks)
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            tree = TokenTree.of(text or "", count)
            before, tree.encoded = tree.total(), 0
            edits = edits_of(text or "")
            for start, end, new in reversed(edits):
                tree.edit(start, end, new)
            rows.append((before, len(edits), tree.encoded, tree.total(), tree.text() if edits else text))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                                         ["doc_id", "n_tokens", "n_edits", "n_chars_encoded", "n_tokens_after", "edited_text"])


def vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file's bytes; by default that of the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def count_after_edits(docs: DataFrame, edits_of: Callable[[str], list[Edit]] = masks_in, path: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_edits, n_chars_encoded (again, for the edits), n_tokens_after, edited_text.

    ``edits_of`` names a text's edits as (start, end, replacement), in order and without overlap. Null texts count
    as empty: no tokens, no edits.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary(path))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: recount(b, ranks.value, edits_of),
        "doc_id long, n_tokens long, n_edits long, n_chars_encoded long, n_tokens_after long, edited_text string")
