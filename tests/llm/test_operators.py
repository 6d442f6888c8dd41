"""Each training-data operator against a plain computation, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starfold.llm import hidden_states, jobs, token_edits
from starfold.llm import repeated_passages as passages
from starfold.llm.benchmark_leaks import find_leaks
from starfold.llm.groups import linked_groups
from starfold.llm.license_spans import find_licenses, license_report
from starfold.llm.line_rules import judge_lines, keep_clean
from starfold.llm.near_documents import near_duplicates
from starfold.llm.repeated_passages import difference_cover, drop_repeats, find_repeats
from starfold.llm.site_quality import judge_quality
from starfold.llm.source_mix import Mix, golden_grid, mix, slot_at
from starfold.llm.url_lists import Rule, canonical, judge_urls
from tests.frames import broadcast_keys

#: Columns beyond those needed, some with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, part string, rules string"
WORDS = "amber birch cedar dune ember fjord grove heath islet jetty knoll larch marsh north ocean plain quay ridge".split()


def table(spark, texts, sources=None):
    rows = [(i, t, "en" if i % 3 else None, (sources or {}).get(i, "s"), None, 7, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_texts():
    """Null, empty, blank and very long texts, copies, a near copy, and ids that repeat with their whole row."""
    base = prose(1, 200)
    return [(1, base), (2, base), (3, base.replace("amber", "ambre", 1)), (4, None), (5, ""), (6, " \n\t "), (7, "é" * 50),
            (8, prose(2, 20000)), (9, "one two"), (10, "One two"), (11, prose(3, 90)), (11, prose(3, 90))]


OPERATORS = {
    "lines": judge_lines, "clean": keep_clean, "near": near_duplicates, "repeats": find_repeats,
    "cut": drop_repeats, "licenses": license_report,
    "mix": mix, "leaks": lambda d: find_leaks(d, d.selectExpr("doc_id as item_id", "text")),
    "tokens": token_edits.count_after_edits, "scores": lambda d: hidden_states.score_texts(d, rounds=2),
    "quality": lambda d: judge_quality(d, d.selectExpr("doc_id", "doc_id % 2 as quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(spark, name):
    assert OPERATORS[name](table(spark, [])).count() == 0
    n = OPERATORS[name](table(spark, odd_texts())).count()
    assert n == (6 if name == "clean" else 12)  # six of the made-up texts have 20 words or more


def test_near_duplicates_join_copies_and_small_edits(spark):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(table(spark, odd_texts()), words=4).collect()}
    assert {i for i, (c, _) in got.items() if c == 1} == {1, 2, 3}
    assert got[10] == (9, False) and all(got[i] == (i, True) for i in (1, 4, 5, 6, 7, 8, 9, 11))


def test_linked_groups_reach_the_smallest_id(spark):
    """A chain in shuffled order, a star, a pair with itself, and pairs given twice, against a plain search."""
    chain = random.Random(5).sample(range(100, 130), 30)
    pairs = [*zip(chain, chain[1:]), *[(7, i) for i in range(8, 20)], (3, 3), (9, 7)]
    least = {i: i for p in pairs for i in p}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(4)
    shared = ["".join(rng.choice("abcdéf ") for _ in range(60)) for _ in range(4)]
    texts = [(i, "".join(rng.choice([*shared, prose(rng.random(), 6)]) for _ in range(rng.randrange(6)))) for i in range(60)]
    texts += [(60, None), (61, "z" * 300), (62, shared[0]), (63, shared[0])]
    length, seen = 40, Counter()
    data = {i: (t or "").encode() for i, t in texts}
    for b in data.values():
        seen.update(b[k:k + length] for k in range(len(b) - length + 1))
    docs = table(spark, texts)
    kept = {r.doc_id: r.kept_text for r in drop_repeats(docs, length).collect()}
    for r in find_repeats(docs, length, part_bytes=2000).collect():
        b = data[r.doc_id]
        gone = {j for k in range(len(b) - length + 1) if seen[b[k:k + length]] > 1 for j in range(k, k + length)}
        left = bytes(x for j, x in enumerate(b) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(b), len(gone), spans, hashlib.sha256(left).hexdigest())
        assert kept[r.doc_id] in (None if not gone and not b else left.decode("utf-8", "ignore"), left.decode("utf-8", "ignore"))


def test_repeated_passages_report_what_is_left(spark, tmp_path):
    passage = prose(7, 90) + "."  # over 400 bytes
    rows = [(1, f"First: {passage} One."), (2, f"{passage}"), (3, prose(4, 90)), (4, None), (5, f"{passage}Two.")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r.kept_text for i, r in got.items()} == {i: (t or "").replace(passage, "") for i, t in rows}
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got.values())


def test_ties_are_found_across_batches_and_rows_follow_the_parts(monkeypatch):
    """Any cut into batches gives the same ties; a part sends at most one row for each bucket, however many parts there are."""
    monkeypatch.setattr(passages, "CHUNK_KEYS", 5)
    rng = np.random.default_rng(3)
    own = {part: np.unique(rng.integers(0, 60, 25).astype(np.uint64) << np.uint64(58)) + np.uint64(part % 2) for part in range(6)}
    asked = [passages.ask(part, keys, 4) for part, keys in own.items()]
    assert all(t.num_rows <= 4 for t in asked)
    rows = pa.Table.from_batches(passages.unpacked(b for t in asked for b in t.to_batches())).sort_by([("key", "ascending"), ("part", "ascending")])
    for size in (1, 3, 1000):
        got = {}
        for batch in passages.ties(rows.combine_chunks().to_batches(max_chunksize=size), 1):
            for r in batch.to_pylist():
                bits = np.unpackbits(np.frombuffer(r["earlier"], np.uint8))
                got |= {(r["part"], int(k)): bool(b) for k, b in zip(passages.unpack(r["keys"]), bits)}
        assert got == {(p, int(k)): any(k in own[q] for q in range(p)) for p in own for k in own[p] if any(k in own[q] for q in own if q != p)}


@pytest.mark.parametrize("most", [7, 20, 200])
def test_any_two_positions_meet_on_the_cover(most):
    period, cover = difference_cover(most)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_line_rules_drop_lines_and_reject_documents(spark):
    good = "\n".join(f"{prose(i, 9).capitalize()}." for i in range(5))
    menu = "Home | News | Sport | Shop | Help"
    rows = [(1, good), (2, f"{menu}\n{good}\nPlease enable JavaScript."), (3, good.split("\n")[0] + "\n" + "\n".join([menu] * 9)),
            (4, " ".join(["again"] * 60) + "."), (5, None)]
    got = {r.doc_id: r.rules for r in judge_lines(table(spark, rows)).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, True, False, False, False]
    assert got[2].clean_text == good and got[3].n_dup_lines == 8 and got[4].n_repeat_words == 59


def test_clean_lines_stay(spark):
    clean = ["The design in the hall was new.", "They spread more butter on it.", "A History of the Northern Lighthouses",
             "- two cups of flour", "And all the air a solemn stillness holds", "นี่คือข้อความภาษาไทย", "Սա հայերեն է։", "ይህ አማርኛ ነው።",
             "Readers who want to know how the lamp was built may read more about it in the second chapter."]
    furniture = ["Home | About us", "Home News Sport", "Please sign in", "Read our privacy policy and our terms of use before you go on to the next page."]
    row = judge_lines(table(spark, [(1, "\n".join([*clean, *furniture]))])).select("rules.clean_text").first()
    assert row.clean_text.split("\n") == clean


def test_leaks_are_found_word_for_word(spark):
    item = prose(9, 14)
    passage = " ".join(item.split()[2:13]).upper().replace(" ", ", ")
    docs = table(spark, [(1, f"{prose(5, 30)} {passage}! {prose(6, 5)}"), (2, " ".join(item.split()[:9])), (3, "short item here"), (4, None)])
    bench = spark.createDataFrame([("a", item), ("b", "Short item"), ("c", None), ("d", "")], "item_id string, text string")
    for chars in (1 << 20, 40):
        got = {r.doc_id: (r.n_hit, r["items"], r.longest) for r in find_leaks(docs, bench, block_chars=chars).collect()}
        assert got == {1: (11, ["a"], 11), 2: (0, [], 0), 3: (2, ["b"], 2), 4: (0, [], 0)}


def test_licenses_by_diagonals(spark):
    text = "All rights reserved. licensed under the very Apache License, Version 2.0! all rights are reserved; CC-BY"
    got = {(r.label, r.exact, r.first_word) for r in find_licenses(table(spark, [(1, text)])).collect()}
    assert {("reserved", True, 0), ("cc-by", True, 16)} <= got and {x[0] for x in got if not x[1]} == {"apache-2.0"}


def test_reworded_licenses_are_found_and_prose_is_not(spark):
    texts = {"Licensed under the MIT license": "mit", "Released under the terms of the MIT License.": "mit",
             "Licensed under the Apache License 2.0": "apache-2.0", "Mozilla Public License 2.0": "mpl-2.0",
             "Permission is hereby given, free of charge, to any person": "mit",
             "Redistribution and use in both source and binary forms": "bsd",
             "The park is dedicated to the public. A license to fish costs nothing, free of charge to any person.": ""}
    got = {r.doc_id: r.labels for r in license_report(table(spark, list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_mix_meets_capped_targets(spark):
    texts = [(i, prose(i, 300 if i % 4 else 40)) for i in range(80)]
    source = {i: None if i % 9 == 0 else f"s{i % 4}" for i in range(80)}
    docs = table(spark, texts, source)
    rows = sorted(mix(docs, block=16).collect())
    assert rows == sorted(mix(docs, block=16).collect())
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
    assert all(abs(taken[k] - t) <= 16 for k, t in target.items())
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-3


def test_small_sources_meet_their_targets(spark):
    sizes = [1, 2, 40, 128, 255, 256, 257, 260, 300, 511, 513, 1000, 30000]
    docs = table(spark, [(i, prose(i, n)) for i, n in enumerate(sizes)], {i: f"s{i}" for i in range(len(sizes))})
    rows = mix(docs).collect()
    assert len(rows) == len(sizes) and all(abs(r.taken - r.target) <= 0.5 for r in rows)
    assert {r.taken for r in rows if r.size == 40} == {120}


def test_no_schedule_of_a_mix_is_broadcast(spark):
    """Only the table of sources may go to every task whole: schedule and documents grow with the texts."""
    plan = Mix(table(spark, [(i, prose(i, 90)) for i in range(40)], {i: f"s{i % 3}" for i in range(40)}), block=16)
    assert set(broadcast_keys(plan.report())) <= {"key"}
    assert broadcast_keys(plan.sequence()) == []


def test_every_stretch_of_the_mix_has_the_target_proportions(spark):
    """Read in order, the sequence gives each source its share early and late, and whole documents in each round."""
    sizes = {i: 20 + i * 37 % 400 for i in range(240)}
    source = {i: "abc"[min(2, i * 7 % 5)] for i in sizes}
    plan = Mix(table(spark, [(i, prose(i, n)) for i, n in sizes.items()], source), block=16)
    rows = sorted(plan.sequence().collect())
    report = {r.doc_id: r for r in plan.report().collect()}
    target = {source[i]: r.target for i, r in report.items()}
    total, seen, used = sum(target.values()), Counter(), Counter()
    assert len({r.slot for r in rows}) >= total / 16
    stretch = len(rows) // 20
    for at in range(0, len(rows) - stretch, stretch):
        part = Counter()
        for r in rows[at:at + stretch]:
            part[r.source] += r.words
        assert all(abs(part[k] / part.total() - t / total) < 0.05 for k, t in target.items()), part
    for r in rows:
        seen[r.doc_id] += r.words
        used.update((r.doc_id, r["round"], w) for w in range(r.first_word, r.first_word + r.words))
        assert r.source == source[r.doc_id]
    assert set(used.values()) == {1} and all(seen[i] == r.taken for i, r in report.items())


@pytest.mark.parametrize("least", [1, 50, 1 << 39])
def test_slots_and_golden_points_name_each_other(spark, least):
    size, step = golden_grid(least)
    assert size >= least and abs(step / size - 0.618) < 0.12
    slots = [*range(min(size, 50)), size - 1]
    rows = spark.createDataFrame([(i, i * step % size) for i in slots], "slot long, place long")
    assert all(r.slot == r.back for r in rows.withColumn("back", slot_at(F.col("place"), size, step)).collect())


def test_urls_by_rule_then_list(spark):
    urls = ["http://A.example.org/es/x", "https://www.shop.net/a/?utm_source=q#top", "http://shop.net/b", None, "no scheme", "http://shop.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://shop.net/a",), ("https://shop.net/a/",), (None,)], "url string")
    rules = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"))
    for blocks in (1, 1 << 17):
        got = {r.page_id: r.verdict for r in judge_urls(pages, listed, rules, blocks).collect()}
        assert got == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block"}
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0
    assert pages.where(canonical(pages.url).isNull()).count() == 2


def test_token_tree_follows_any_edits(monkeypatch):
    count, rng = token_edits.counter(token_edits.vocabulary()), random.Random(3)
    for _ in range(400):
        monkeypatch.setattr(token_edits, "LEAF_CHARS", rng.randint(1, 9))
        tree = token_edits.TokenTree.of("".join(rng.choice("ab '\n .1é") for _ in range(rng.randrange(60))), count)
        for _ in range(3):
            text = tree.text()
            a = rng.randint(0, len(text))
            b, new = rng.randint(a, len(text)), "".join(rng.choice("ab '\n") for _ in range(rng.randrange(5)))
            tree.edit(a, b, new)
            assert tree.text() == text[:a] + new + text[b:] and tree.total() == count(tree.text())


def test_states_beat_word_counts_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = hidden_states.score_texts(docs, part_bytes=500_000).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) * 0.95


def test_toxic_documents_go_and_clean_ones_stay(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    unseen = labels.where("doc_id % 2 = 1 and quality = 1").select("doc_id", F.col("toxic").alias("label"))
    rows = judge_quality(docs, labels.where("doc_id % 2 = 0")).join(unseen, "doc_id").collect()
    toxic, clean = ([r.kept for r in rows if r.label == x] for x in (1, 0))
    assert sum(toxic) <= 0.1 * len(toxic) and sum(clean) >= 0.97 * len(clean)


def test_quality_on_labels_not_seen(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = judge_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1").selectExpr("doc_id", "quality * (1 - toxic) as good"), "doc_id")
    right = got.where("kept = (good = 1)").count()
    assert right >= 0.97 * got.count()


def test_words_are_split_as_by_a_pattern(spark):
    assert re.findall(r"[^\x20\x09-\x0D]+", "a\x0bb\x1fc") == ["a", "b\x1fc"]
    row = judge_lines(table(spark, [(1, "a\x0bb\x1fc")])).select("rules.n_words").first()
    assert row.n_words == 2


def test_filter_keeps_every_listed_id(spark, monkeypatch):
    """Also when the filter is far too small; with room enough, few others pass."""
    from starfold.llm import groups
    rows = spark.range(20000).select(F.xxhash64("id").alias("id"), (F.col("id") % 10 == 0).alias("listed"), F.lit("x").alias("_at0"))
    ids = rows.where("listed").select("id")
    passed = groups.possibly_in(rows, ids)
    assert passed.where("listed").count() == 2000 and passed.count() < 4000 and passed.columns == rows.columns
    monkeypatch.setattr(groups, "MOST_FILTER_BITS", 1 << 10)
    assert groups.possibly_in(rows, ids).where("listed").count() == 2000
    assert groups.possibly_in(rows, ids.limit(0)).count() == 0
