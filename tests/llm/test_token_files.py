"""Token files read back against direct encoding of whole texts."""

import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from starfold.llm import token_files
from starfold.session import new_work_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start long, ids string, part string"
TEXTS = {7: "Plain words, don't split.", 3: None, 5: "", 1: " \n\t ", 12: "É́té ΣΑΣ  wide space 12345", 4: "again and again " * 3000,
         9: "<|endoftext|>x y<|endoftext|>", 10: "́ lone mark", 2: "Plain words, don't split."}


def encoded(texts):
    plain, start, out = Tokenizer.from_file(VOCABULARY), 0, []
    for doc, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END]
        data = struct.pack(f"<{len(ids)}I", *ids)
        out.append((doc, start, len(ids), zlib.crc32(data), data))
        start += len(ids)
    return out


def write(spark, rows, block=token_files.BLOCK_TOKENS):
    folder = new_work_dir(spark, "token-test")
    docs = spark.createDataFrame([(d, t, 1, "x", "y") for d, t in rows], SCHEMA)
    token_files.write_tokens(docs.repartition(3), VOCABULARY, folder, block)
    return folder


def read(spark, folder, ids=None):
    return sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in token_files.read_tokens(spark, folder, ids).collect())


@pytest.mark.parametrize("block", [token_files.BLOCK_TOKENS, 8])
def test_whole_texts_come_back(spark, block):
    folder = write(spark, TEXTS.items(), block)
    expected = encoded(sorted(TEXTS.items()))
    assert read(spark, folder) == expected
    assert read(spark, folder, [4, 12, 99]) == [r for r in expected if r[0] in (4, 12)]
    assert read(spark, folder, []) == []


def test_repeated_and_missing_ids_stay_apart(spark):
    rows = [(None, "b"), (None, "a"), (2, "one"), (2, "one"), (2, "two words"), (5, "end")]
    found = token_files.read_tokens(spark, write(spark, rows)).collect()
    assert len(found) == len(rows) and max(r.start + r.n_tokens for r in found) == sum(r.n_tokens for r in found)
    assert {r.start for r in found if r.doc_id is None} == {0, 2}
    assert next(r.start for r in found if r.doc_id == 5) == max(r.start for r in found)


def test_no_documents(spark):
    assert read(spark, write(spark, [])) == []


def test_dictionary_is_shared_and_shrinks_short_documents(spark):
    """Short texts on one subject: frames with the dictionary take less room than each on its own."""
    import zstandard
    rows = [(i, f"the harbour office opens at {i % 24} and the ferry number {i} leaves from quay {i % 7}") for i in range(600)]
    folder = write(spark, rows)
    blocks = spark.read.parquet(f"{folder}/blocks").collect()
    assert {b.dictionary for b in blocks} == {spark.read.parquet(f"{folder}/dictionary").first().sha256}
    alone = sum(len(zstandard.compress(data)) for *_, data in encoded(rows))
    assert sum(len(b.frames) for b in blocks) < 0.7 * alone
