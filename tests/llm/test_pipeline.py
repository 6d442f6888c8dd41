"""The corpus pipeline from the documents table to the mix."""

import corpus_pipeline as pipeline
from tests.frames import broadcast_keys


def test_stages_keep_columns_and_shrink(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:2]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() < docs.count()
        docs = kept


def test_run_returns_the_mix(spark, data_root):
    rows = pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(0 <= r.taken <= 3 * r.size for r in rows)


def test_mixing_sends_nothing_but_sources_to_every_task(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"w{i} " * 300, "ab"[i % 2]) for i in range(30)], "doc_id long, text string, source string")
    assert set(broadcast_keys(pipeline.mix_sources(spark, docs, str(tmp_path)))) <= {"key"}


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    """Made-up rows: one given twice, one id with two texts, a leak without an id."""
    words = [f"w{i}" for i in range(400)]
    leak, other, plain = (" ".join(words[a:a + 120]) for a in (0, 120, 240))
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, other), (1, other), (2, plain), (2, "short"), (None, leak)], "doc_id long, text string")
    kept = pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([leak, other, plain, "short"])
    uncut = pipeline.drop_repeats(kept)
    assert uncut.where("kept_text = text").count() == 4
    assert sorted(r.text for r in pipeline.decontaminate(spark, kept, str(tmp_path)).collect()) == sorted([other, plain, "short"])


def test_short_words_do_not_hide_a_repeated_passage(spark, tmp_path):
    """Made-up texts that share 51 short words, 50 words, or a long passage without spaces."""
    own = [" ".join(f"{a}{i}" for i in range(60)) for a in "abcdef"]
    shared, less, unspaced = " ".join(f"s{i}" for i in range(51)), " ".join(f"t{i}" for i in range(50)), "".join(map(chr, range(0x4E00, 0x4E00 + 200)))
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared}", f"{own[3]} {less}", f"{less} {own[4]}", unspaced + "\u3042" * 9, "\u3044" * 9 + unspaced]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.strip() for r in pipeline.drop_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert got == {0: f"{own[0]} {own[1]}", 1: own[2], 2: texts[2], 3: texts[3], 4: "\u3042" * 9, 5: "\u3044" * 9}


def test_copies_go_by_row_not_by_id(spark, tmp_path):
    """Made-up rows: an id with a copy and an unrelated text, and copies without an id."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(90)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, b + " end"), (None, c), (None, c), (None, c + " end"), (None, d), (4, d)]
    kept = pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    found = sorted((r.text[0], r.doc_id) for r in kept)
    assert found == [("a", 1), ("b", 2), ("c", None), ("d", 4)]
