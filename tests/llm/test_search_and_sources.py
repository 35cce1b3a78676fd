"""Source divergence, SimHash components and ranked search against brute-force versions on made-up documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cellarmetrics.llm import divergence, ranked_search, simhash

SCHEMA = "doc_id long, text string, lang string, source string, score string, id long, term string"
WORDS = "ka lo mi tar resu Nov vi été straße naïve x2 3 go".split()
_TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed, count):
    chance = random.Random(seed)
    return " ".join(chance.choices(WORDS, [len(WORDS) - k for k in range(len(WORDS))], k=count))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies with one word changed, and null, empty, blank, wordless, very long and repeated ones."""
    rows = [(k, prose(k, 5 + k % 60), "ab"[k % 2], f"s{k % 3}", "x", 1, "y") for k in range(60)]
    rows += [(100 + k, f"{prose(7, 400)} Tail{k}, {k} end", "a", "s1", None, None, None) for k in range(40)]
    rows += [(200, None, "a", None, None, 1, None), (201, "", None, None, "", 1, ""), (202, " \n\t ", "c", "s0", None, 1, None),
             (203, prose(9, 70000), "a", "s0", None, 1, None), (204, "... !!", "b", "s2", None, 1, None),
             (3, "ka lo", "b", "s1", None, 1, None), (3, prose(3, 8), "b", "s0", None, 1, None),
             (205, "Ka LO", "a", "s9", None, 1, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_divergence(rows, least):
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row.text or "").translate(_TO_LOWER))
        holders[row.lang or ""].update(set(words))
        counts[row.lang or "", row.source or ""].update(words)

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    result = []
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, documents_ in holders[lang].items() if documents_ >= least]

        def shares(count):
            words = sum(count[term] for term in kept)
            return {term: 1 + 10 ** 9 * (count[term] + 2) // (words + 2 * len(kept)) for term in kept}

        own = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        usual = shares(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum(apart(p[term], q[term]) for term in kept), other.encode())
                           for other, q in own.items() if other != source)
            above = sorted((-apart(p[term], usual[term]), term.encode()) for term in kept
                           if counts[lang, source][term] and p[term] > usual[term])
            for part, found in (("pair", pairs), ("term", above[:10])):
                result += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(result)


@pytest.mark.parametrize("least", [3, 10, 1000])
def test_divergence_equals_brute_force(documents, least):
    found = sorted(map(tuple, divergence.audit(documents, least_documents=least).collect()))
    assert found == expected_divergence(documents.collect(), least)


def test_divergence_of_nothing(nothing):
    assert divergence.audit(nothing).isEmpty()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))
    runs = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("longest_list", [10_000, 3])
def test_simhash_components_equal_brute_force(documents, longest_list):
    rows = documents.collect()
    prints = [plain_fingerprint(row.text) for row in rows]
    component = [row.doc_id for row in rows]
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(prints):
            lowest = min(component[b] for b, other in enumerate(prints) if (one ^ other).bit_count() <= 4)
            changed, component[a] = changed or lowest < component[a], min(lowest, component[a])
    expected = sorted((row.doc_id, f"{value:016x}", name) for row, value, name in zip(rows, prints, component))
    assert len({name for _, _, name in expected}) < len({value for _, value, _ in expected})
    assert sorted(map(tuple, simhash.classes(documents, longest_list=longest_list).collect())) == expected


def test_simhash_of_nothing(nothing):
    assert simhash.classes(nothing).isEmpty()


def test_listed_fingerprints_stay_off_the_driver(spark, capsys):
    simhash._listed(spark.range(100).withColumnRenamed("id", "print")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_lists_are_connected_with_few_pairs():
    chance = np.random.default_rng(1)
    near = chance.integers(0, 1 << 62, 1) ^ (1 << chance.integers(0, 60, 50))
    prints = np.concatenate([near, chance.integers(0, 1 << 62, 3)])
    first, second = simhash.linking_pairs(prints, np.array([len(prints)]))
    assert len(first) == 49 and set(first) | set(second) == set(range(50))


def expected_ranking(documents, items, top):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(row.doc_id, Counter(pattern.findall((row.text or "").translate(_TO_LOWER)))) for row in documents]
    total = sum(sum(words.values()) for _, words in held)
    count = sum(bool(words) for _, words in held)
    result = []
    for item, text in items:
        scores = [0] * len(held)
        for term in set(pattern.findall((text or "").translate(_TO_LOWER))):
            spread = sum(term in words for _, words in held)
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * spread + 1)))
            for at, (_, words) in enumerate(held):
                m = 10 + 90 * sum(words.values()) * count // total
                scores[at] += weight * (10 ** 9 * words[term] // (1000 * words[term] + 8 * m))
        best = sorted((-score, doc_id) for (doc_id, _), score in zip(held, scores) if score > 0)[:top]
        result += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(best)]
    return sorted(result)


@pytest.mark.parametrize("top", [1, 10])
def test_ranking_equals_brute_force(spark, documents, top):
    items = [(1, "KA lo"), (2, None), (3, ""), (4, " ".join(WORDS) + " tail3 tail7 unheard"), (5, "tail1, end!"), (None, "go")]
    queries = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, doc_id string")
    found = ranked_search.search(documents, queries, top=top).collect()
    expected = expected_ranking(documents.collect(), [item for item in items if item[0]], top)
    assert sorted(tuple(row) for row in found if row.item_id) == expected


def test_ranking_of_nothing(documents, nothing):
    queries = documents.selectExpr("doc_id as item_id", "text")
    assert ranked_search.search(nothing, queries).isEmpty()
    assert ranked_search.search(documents, queries.limit(0)).isEmpty()
