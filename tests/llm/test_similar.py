import random
import re

import numpy as np

from cohortlens.llm import similar


def brute_force(docs):
    """Set sizes and components from all pairs of plain sets."""
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            if {component[a], component[b]} != {low}:
                component[a] = component[b] = low
                changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(rng, words, share):
    return [rng.choice("uvwxyz") * 3 if rng.random() < share else w for w in words]


def made_up_documents(seed, count):
    """Made-up texts: originals, chains of edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [a + b + c for a in "abcdef" for b in "aeiou" for c in "lmnrst"]
    licence = [rng.choice(vocabulary) for _ in range(25)]
    texts = []
    while len(texts) < count:
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 5, 6, 20, 60, 150, 400]))]
        if rng.random() < 0.5:
            words += licence
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            words = edited(rng, words, rng.choice([0, 0.01, 0.03, 0.06]))
    texts += ["", None, " \n", "Same Words here", "same words HERE", "É same", "é same", "a b", "a b"]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    docs = made_up_documents(2, 350)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(frame).collect()}
    assert found == brute_force(docs)


def test_large_clusters_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_ENTRIES", 300)
    docs = made_up_documents(4, 120)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(frame).collect()}
    assert found == brute_force(docs)


def test_a_common_passage_does_not_join_clusters(spark):
    # Made-up texts, of which each shares one passage with the next and no two are similar.
    words = [[f"w{i}x{j}" for j in range(60)] for i in range(40)]
    docs = [(i, " ".join(words[i] + words[(i + 1) % 40][:15])) for i in range(40)]
    frame = spark.createDataFrame(docs, "id long, text string")
    assert similar._meeting(similar._summaries(frame, 5)).count() == 0


def test_overlaps_in_small_steps(monkeypatch):
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 40))).astype(np.uint64) for _ in range(80)]
    expected = {(a, b) for a in range(80) for b in range(a + 1, 80) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    for at_once in (10, 1000, 10**7):
        monkeypatch.setattr(similar, "COUNTS_AT_ONCE", at_once)
        assert {(int(a), int(b)) for a, b in zip(*similar.overlaps(sets), strict=True)} == expected


def test_odd_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, text, 1), (None, text, 2), (3, None, 3)], "doc_id int, text string, size int")
    out = sorted(tuple(r) for r in similar.similar_groups(docs).collect())
    assert out == [(1, 3, 1), (2, 3, 1), (3, 0, 3)]
    assert similar.similar_groups(docs.limit(0)).count() == 0
    kept = similar.representatives(docs, similar.similar_groups(docs)).collect()
    assert sorted(r.size for r in kept) == [0, 0, 2, 3]


def test_an_id_is_linked_by_any_of_its_texts(spark):
    short, long = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("s", 44), ("l", 1604)))
    rows = [(7, long), (7, short), (7, short), (5, short + " end"), (9, long + " end"), (8, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(tuple(r) for r in similar.similar_groups(docs).collect())
    assert out == [(5, 41, 5), (7, 1600, 5), (8, 1, 8), (9, 1601, 5)]
