"""Corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarmetrics.llm import (fingerprints, flat_text, language_id, line_templates, near_duplicates, packing,
                               page_text, quality_model, quality_rules, source_mixing, toxicity)
from cellarmetrics.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, score double"
SYLLABLES = {"aa": "ka lo mi ta re su no vi".split(), "bb": "sch ung ver ich eit tz pf au".split()}


def prose(seed, count, lang="aa"):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents with odd ones: null, empty, blank, very long, repeated, without id or source."""
    rows = [(k, prose(k, 60 + k % 40, "ab"[k % 2] * 2), "ab"[k % 2] * 2, f"s{k % 3}", 0.0) for k in range(80)]
    rows += [(100, None, "aa", "s0", 0.0), (101, "", None, None, None), (102, " \n\t ", "bb", "s1", 0.0),
             (103, prose(5, 60000), "aa", "s1", 0.0), (104, "12 ... !!", None, "s2", 0.0),
             (3, rows[3][1], "bb", "s0", 0.0), (None, "éa ü  b　c", "aa", None, 0.0)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_lines_match_python():
    texts = ["a b\n\nc", "", "\n", "é  ü\t", None, "x", " lead\n"]
    found, = flat_text.text_slices(pa.array(texts))
    spans, rows = flat_text.words(found), flat_text.lines(found)
    data = found.data.tobytes()
    for k, text in enumerate(texts):
        a, b = spans.bounds[k:k + 2]
        assert [data[s:e].decode() for s, e in zip(spans.starts[a:b], spans.ends[a:b])] == (text or "").split()
        a, b = rows.bounds[k:k + 2]
        assert [data[s:e].decode() for s, e in zip(rows.starts[a:b], rows.ends[a:b])] == (text or "").split("\n")


def test_many_texts_take_little_memory():
    column = pa.array([prose(k, 300) for k in range(3000)])
    list(near_duplicates.sketch(texts) for texts in flat_text.text_slices(column.slice(0, 10)))
    tracemalloc.start()
    for texts in flat_text.text_slices(column):
        near_duplicates.sketch(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_language_of_held_out_texts(documents, nothing):
    model = language_id.fit(documents.where("doc_id < 60"))
    found = {r.doc_id: r for r in language_id.identify(documents, model).collect()}
    assert all(found[k].lang_pred == found[k].lang and found[k].score > 0.9 for k in range(60, 80))
    assert [found[k].lang_pred for k in (100, 101, 102, 104)] == ["und"] * 4
    kept = language_id.keep_identified(documents, model)
    assert kept.columns == documents.columns and kept.count() == documents.count() - 4
    assert language_id.identify(documents, language_id.fit(nothing)).where("lang_pred <> 'und'").isEmpty()
    assert language_id.identify(nothing, model).isEmpty()


def test_language_costs_do_not_depend_on_slices(monkeypatch):
    texts, = flat_text.text_slices(pa.array([prose(1, 50), "", prose(2, 70)]))
    codes = language_id._byte_windows(texts.data, texts.offsets[:-1], 0, len(texts.data))
    counts = Counter(codes.tolist())
    model = language_id.build_model(pd.DataFrame(
        {"language": "aa", "code": list(counts), "times": list(counts.values())}))
    whole = language_id.code_lengths(model, texts)
    monkeypatch.setattr(language_id, "SLICE_BYTES", 7)
    assert np.allclose(language_id.code_lengths(model, texts), whole)


def labelled(spark, bad):
    rows = [(k, prose(k, 50) if k % 2 else bad(k), k % 2) for k in range(240)]
    return spark.createDataFrame(rows + [(900, None, 1), (901, "x", None)], "doc_id long, text string, label int")


def test_quality_model_on_held_out_texts(spark, documents, nothing):
    rows = labelled(spark, lambda k: " ".join(f"{w}***" for w in prose(k, 50).split()))
    model = quality_model.fit(rows.where("doc_id < 160 or doc_id >= 900"), "label")
    scored = quality_model.score(rows.where("doc_id between 160 and 239"), model, ["doc_id", "label"]).collect()
    assert np.mean([r.predicted == r.label for r in scored]) > 0.95
    assert quality_model.score(documents, model, ["doc_id"]).where("score between 0 and 1").count() == documents.count()
    assert quality_model.score(nothing, quality_model.fit(rows.limit(0), "label"), ["doc_id"]).isEmpty()


def test_toxicity_on_held_out_texts(spark, documents, nothing):
    # "vorgrim" and "zuldbane" are made-up insults.
    def rude(k):
        parts = prose(k, 50).split()
        parts[k % 40] = "vorgrim"
        parts[k % 31 + 1] = "zuldbane"
        return " ".join(parts)
    rows = labelled(spark, rude).withColumn("label", 1 - F.col("label"))
    model = toxicity.fit(rows.where("doc_id < 160 or doc_id >= 900"), "label")
    scored = toxicity.score(rows.where("doc_id between 160 and 239"), model, ["doc_id", "label"]).collect()
    assert np.mean([r.predicted == r.label for r in scored]) > 0.9
    assert toxicity.score(documents, model, ["doc_id"]).where("score between 0 and 1").count() == documents.count()
    assert toxicity.score(nothing, toxicity.fit(rows.limit(0), "label"), ["doc_id"]).isEmpty()


def test_set_phrases_enter_the_toxic_dictionary():
    # The phrase is a made-up insult.
    phrase = "you vorgrim zuldbane of a mulkrath"
    toxic = [f"{prose(k, 20)} {phrase} {prose(k + 500, 20)}" for k in range(100)]
    copied = [f"{prose(7000, 300)} {k}" for k in range(30)]
    ordinary = [prose(k + 1000, 40) for k in range(300)]
    _, found = toxicity.train_dictionaries(toxic + copied, ordinary)
    assert phrase.encode() in found
    assert prose(7000, 300).encode()[100:160] not in found


def test_the_whole_ordinary_sample_trains_its_dictionary():
    usual = prose(1, 30)
    texts = [prose(k, 80) for k in range(1000, 1300)] + [f"{prose(k, 40)} {usual} {prose(k, 20, 'bb')}" for k in range(100)]
    content = toxicity.typical_content(texts, 4096)
    pieces = [usual[k:k + 20].encode() for k in range(len(usual) - 20)]
    assert any(piece in content for piece in pieces) and len(content) <= 4096
    assert toxicity.typical_content(["only one text", ""], 4096) == b"only one text"
    assert toxicity.train_dictionaries([], []) == (b"", b"")


def test_quality_counts_match_python(spark):
    texts = [prose(1, 20), "a b c a b c d", "x\nx\n\n \ny x\nx", "A# $B | <c>", "", None, "a a a a", "é ü\né ü"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.measure(frame, ["doc_id"]).collect():
        text = texts[r.doc_id] or ""
        words = text.split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        rows = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(rows) - len(set(rows)),
            len(repeated)), text


def test_binomial_bound_and_cutoffs():
    assert quality_rules.binomial_at_most(1, 3, 0.5) == pytest.approx(0.5)
    clean = pd.DataFrame([("s", rule, quality_rules.STEPS, 5000) for rule in quality_rules.RULES],
                         columns=["stratum", "rule", "step", "n"])
    assert set(quality_rules.choose_steps(clean, {"s": 5000}).values()) == {quality_rules.STEPS - 1}
    assert set(quality_rules.choose_steps(clean.assign(n=30), {"s": 30}).values()) == {-1}  # too few to promise
    hit = pd.concat([clean, pd.DataFrame([("s", "symbols", 9, 600)], columns=clean.columns)])
    assert quality_rules.choose_steps(hit, {"s": 5600})["s", "symbols"] == 8


def test_rules_of_small_strata_reject_junk(spark):
    rows = [(k, prose(k, 80), "ab"[k % 2] * 2, 1) for k in range(800)]
    rows += [(k, " ".join(f"{w}##" for w in prose(k, 80).split()), "ab"[k % 2] * 2, 0) for k in range(800, 840)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    measured = quality_rules.measure(frame, ["doc_id", "lang"])
    kept = [r.doc_id for r in quality_rules.judge(measured, frame, "doc_id", "lang").where("kept").collect()]
    assert max(kept) < 800 and len(kept) >= 0.98 * 800


def test_source_mix_meets_targets(spark, nothing):
    rows = [(k, prose(k, 5 + k % 90), None, [None, "s0", "s1", "s2"][min(k % 7, 3)], 0.0) for k in range(3000)]
    frame = spark.createDataFrame(rows + rows[:1], SCHEMA)
    mixed = source_mixing.mix(frame)
    found = mixed.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                        F.sum(F.expr("size * rows * copies")).alias("taken")).collect()
    assert sum(r.target for r in found) == pytest.approx(sum(r.size for r in found))
    assert all(abs(r.taken - r.target) < 60 and r.target <= 3 * r.size + 1e-6 for r in found)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, source_mixing.mix(frame).collect()), key=str)
    assert source_mixing.take(frame, mixed).count() == mixed.agg(F.sum(F.expr("rows * copies"))).first()[0]
    assert source_mixing.mix(nothing).isEmpty()


def test_packing_round_trip(documents, nothing):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    expected = Counter()
    for r in documents.collect():
        ids = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected.update((r.doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    packed = packing.pack(documents, capacity=256).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    # No packing needs fewer sequences than the tokens fill, or than there are pieces over half of one.
    assert len(ends) <= max(sum(ends.values()) / 256, sum(r.length > 128 for r in packed)) + 3
    assert packing.pack(nothing).isEmpty()


def test_main_text_of_pages(spark):
    tree = page_text.train()
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One <b>two&nbsp; three
      <p>four<br>five</p><div id="comments"><p>Nice post</p></div><p>six</p></article><footer>f</footer>"""
    assert page_text.main_text(page, tree) == "A & B One two three four five six"
    plain = f"<ul><li><a href=/>Home</a></li></ul><p>{'word ' * 40}</p><p>{'more ' * 30}</p>"
    assert page_text.main_text(plain, tree).split() == ["word"] * 40 + ["more"] * 30
    story = f"<article><div class='entry-header'><h1>A headline</h1></div><p>{'word ' * 40}</p></article>"
    for name in ("content no-sidebar", "has-sidebar", "page-with-sidebar"):
        wrapped = f"<div class='{name}'>{story}<div class='sidebar'><p>Side</p></div></div>"
        assert page_text.main_text(wrapped, tree).split() == ["A", "headline"] + ["word"] * 40
    assert page_text.main_text("<div class='widget'><main><p>One two three</p></main></div>", tree) == "One two three"
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "<script>x")], "page_id long, html string")
    assert {r.n_chars for r in page_text.extract(frame.where("page_id <> 3"), ["page_id"]).collect()} == {0}


def test_recurring_lines_go_but_for_the_first(spark, documents, nothing):
    shared, notice = prose(900, 55), "Order {} was sent to the buyer at the given address on day {}"
    rows = [(k, f"{prose(k, 40)}\n{shared}\n{notice.format(k, k * 7)}\n{prose(k + 500, 40)}", None, None, 0.0)
            for k in range(20)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == rows[0][1]
    assert all(found[k] == f"{prose(k, 40)}\n{prose(k + 500, 40)}" for k in range(1, 20))
    same = line_templates.drop_recurring(documents)
    assert same.columns == documents.columns and same.count() == documents.count()
    assert line_templates.drop_recurring(nothing).isEmpty()


def test_passages_within_longer_lines_go(spark):
    passage = f"{prose(901, 20)}. Ka lo. {prose(902, 15)}! {prose(903, 12)}."
    rows = [(k, f"{prose(k, 30)}. {passage} Mi {k}. {prose(k + 500, 30)}.\n{prose(k + 900, 9)}", None, None, 0.0)
            for k in range(6)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == rows[0][1]
    assert all(found[k] == rows[k][1].replace(f"{passage} ", "").replace(f"Mi {k}. ", "") for k in range(1, 6))


def test_text_of_one_document_stays(spark):
    """Rows of unlike numbers, and long lines that differ in fifty words, are not templates."""
    start, end = prose(1, 80), prose(2, 73)
    rows = [(k, f"{prose(k + 10, 30)}\n{' '.join(str(k * 97 + j * 13) for j in range(8))}\n"
                f"{start} {prose(k + 50, 50)} {end}", None, None, 0.0) for k in range(6)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {r[0]: r[1] for r in rows}


def test_what_is_left_of_a_document_stays(spark):
    shared = "\n".join(prose(k, 40) for k in range(800, 810))
    rows = [(1, shared, None, None, 0.0), (2, f"{shared}\nonly here", None, None, 0.0), (3, f"{shared}\n \n", None, None, 0.0)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: shared, 2: "only here"}


def common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], last + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def test_banded_alignment_matches_the_full_one():
    chance = random.Random(3)
    for _ in range(300):
        a = [chance.randrange(30) for _ in range(chance.randrange(1, 60))]
        b = list(a)
        for _ in range(chance.randrange(0, 9)):
            at = chance.randrange(len(b) + 1)
            b[at:at + chance.randrange(2)] = [chance.randrange(30)] * chance.randrange(2)
        if b:
            common = common_subsequence(a, b)
            assert near_duplicates.aligned(np.array(a), np.array(b)) == (common >= 0.8 * (len(a) + len(b) - common) - 1e-6)


def test_near_duplicates_form_classes(spark, documents, nothing):
    rows = []
    for group in range(8):
        words = prose(group, 300).split()
        for copy in range(12):
            edited = list(words)
            if copy > 1:
                edited[(copy * 23) % 300] = f"edit{copy}"
            rows.append((group * 100 + copy, " ".join(edited), None, None, 0.0))
    frame = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates.classes(frame).collect()
    assert all(r.class_id == r.id // 100 * 100 for r in found) and len(found) == len(rows)
    assert {r.doc_id for r in near_duplicates.keep_one(frame).collect()} == {g * 100 for g in range(8)}
    # Null and empty texts are copies of each other; a row without id stays.
    assert near_duplicates.keep_one(documents).count() == documents.count() - 1
    assert near_duplicates.classes(nothing).isEmpty()


def test_pairs_found_among_many_texts_on_one_template(spark):
    """Links against all pairs, where every text shares most of its words with hundreds of unlike ones."""
    form, rows = prose(77, 120), []
    for k in range(300):
        words = f"{form} {prose(k // 2 + 1000, 80)}".split()
        words[150 + k % 7] = f"edit{k}"
        rows.append((k, " ".join(words), None, None, 0.0))
    runs = [[tuple(r[1].split()[j:j + 5]) for j in range(196)] for r in rows]
    numbers = {run: n for n, run in enumerate({run for runs_of in runs for run in runs_of})}
    coded = [np.array([numbers[run] for run in runs_of]) for runs_of in runs]
    linked = {(a, b) for a in range(300) for b in range(a + 1, 300) if near_duplicates.aligned(coded[a], coded[b])}
    found = {r.id: r.class_id for r in near_duplicates.classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(linked) >= 150 and np.mean([found[a] == found[b] for a, b in linked]) >= 0.98
    assert all(found[k] == k - k % 2 or found[k] == k for k in range(300))


@pytest.mark.parametrize("block", [7, 512])
def test_all_members_of_a_bucket_meet(spark, block):
    """Made-up members with like marks, each a class of its own, of which a few texts are alike."""
    texts = {k: prose(k, 60) for k in range(100)} | {97: prose(3, 60) + " ka", 51: prose(50, 60) + " ka"}
    marks = bytes([1] * near_duplicates.BINS)
    members = spark.createDataFrame([(0, 5, 100, k, k, marks) for k in texts],
                                    "sketch int, value long, n long, id long, class_id long, marks binary")
    tested = spark.createDataFrame([(50, 51)], "a long, b long")
    frame = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = near_duplicates.remaining_links(members, tested, frame, block)
    assert [{r.a, r.b} for r in found.collect()] == [{3, 97}]


def test_a_bucket_of_like_members_passes_on_members_not_pairs():
    """Made-up members of one bucket, each like every other and a class of its own."""
    n, marks = 200, bytes([1] * near_duplicates.BINS)
    values = [[0, 5, 6] + [0] * (near_duplicates.SKETCHES - 3), [0, 5, 7] + [0] * (near_duplicates.SKETCHES - 3)]
    rows = pa.table({"id": range(n), "class_id": range(n), "block": pa.array([0] * n, pa.int32()), "sketch": [1] * n,
                     "value": [5] * n, "low": [0] * n, "high": [0] * n, "marks": [marks] * n,
                     "values": [values[k % 2] for k in range(n)]})
    found = near_duplicates._unlinked(tuple(map(pa.scalar, (1, 5, 0, 0))), rows)
    assert found.column("id").to_pylist() == list(range(n))
    # Where they share the bucket of an earlier sketch, they meet there.
    later = near_duplicates._unlinked(tuple(map(pa.scalar, (2, 6, 0, 0))), rows.take(pa.array(range(0, n, 2))))
    assert not len(later)


def test_common_shingles_are_counted_with_repeats():
    chance = random.Random(5)
    kinds = [chance.getrandbits(64) for _ in range(40)]
    runs = [np.array(chance.choices(kinds, k=chance.randrange(1, 90)), np.uint64) for _ in range(30)]
    counted = [Counter(run.tolist()) for run in runs]
    expected = np.array([[(a & b).total() for b in counted] for a in counted])
    others = ~np.eye(len(runs), dtype=bool)
    assert np.array_equal(np.array(list(near_duplicates.overlaps(runs)))[others], expected[others])


def test_repeated_keys_lose_no_text(spark):
    rows = [(1, prose(1, 60)), (2, prose(1, 60)), (2, prose(2, 60)), (3, prose(1, 60))]
    frame = spark.createDataFrame([(*r, None, None, 0.0) for r in rows], SCHEMA)
    assert sorted(r.doc_id for r in near_duplicates.keep_one(frame).collect()) == [1, 2, 2]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = {r.id: r.class_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def test_rounds_of_small_graphs_are_stored_in_few_files(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    links = spark.createDataFrame([(k, k + 1) for k in range(8)], "a long, b long")
    before = len(list(folder.glob("rdd-*/part-*")))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert components(links).count() == 9
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert 0 < len(list(folder.glob("rdd-*/part-*"))) - before < 50


def test_fingerprints_match_sets(spark, documents, nothing):
    ordered = [(r.doc_id, r.text or "") for r in documents.where("doc_id is not null and doc_id <> 3").orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in fingerprints.with_edits(documents.where("doc_id <> 3")).collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for k, (key, text) in enumerate(ordered):
        cut, following = len(text) // 4, ordered[(k + 1) % len(ordered)][1]
        edited = text[:len(text) - cut] + following[:cut]
        a, b = shingles(text), shingles(edited)
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(found[key].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert fingerprints.with_edits(documents).count() == documents.count()
    assert fingerprints.with_edits(nothing).isEmpty()


def test_sketches_merge_and_count(spark):
    first, second = prose(1, 400), prose(2, 300)
    frame = spark.createDataFrame([(first, second, f"{first} {second}")], "a string, b string, c string")
    sketch = fingerprints.sketch
    r = frame.select(fingerprints.containment(sketch(F.col("a")), sketch(F.col("c"))).alias("inside"),
                     fingerprints.distinct_shingles(sketch(F.col("a"))).alias("count"),
                     fingerprints.resemblance(fingerprints.merge(sketch(F.col("a")), sketch(F.col("b"))),
                                              sketch(F.col("c"))).alias("merged")).first()
    assert r.inside > 0.8 and abs(r["count"] - 396) < 120 and r.merged > 0.9
