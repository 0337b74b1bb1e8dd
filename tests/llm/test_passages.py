import random

import numpy as np

from cohortlens.llm import passages


def brute_force(docs, window):
    """Words that each document keeps, by comparing plain tuples of words."""
    first = {}
    for doc_id, text in docs:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            at = tuple(words[i : i + window])
            first[at] = min(first.get(at, doc_id), doc_id)
    kept = {}
    for doc_id, text in docs:
        words = (text or "").split()
        hit = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                hit[i : i + window] = [True] * window
        kept[doc_id] = [w for w, h in zip(words, hit, strict=True) if not h]
    return kept


def test_equals_brute_force(spark):
    rng = random.Random(3)
    passages_ = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 30))] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages_) if rng.random() < 0.5 else [rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 20))]
        texts.append(" ".join(words))
    texts += [texts[7], texts[7], "x", "", None, " ".join("z" * 40), " ".join("z" * 60), texts[0] + " tail"]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for window in (8, 10):
        expected = brute_force(docs, window)
        rows = passages.remove_repeats(frame, window=window).collect()
        assert len(rows) == len(docs)
        for row in rows:
            kept = row.kept_text if row.kept_text is not None else row.text or ""
            assert kept.split() == expected[row.doc_id], row
            assert row.n_words - row.n_removed == len(expected[row.doc_id])
            assert (row.kept_text is None) == (row.n_removed == 0)


def test_odd_rows(spark):
    long_text = " ".join(str(i) for i in range(60))
    rows = [(1, long_text, 1), (1, long_text, 2), (None, long_text, 3), (2, long_text, 4), (3, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places int")
    out = {r.places: r.n_removed for r in passages.remove_repeats(docs).collect()}
    assert out == {1: 0, 2: 0, 3: 0, 4: 60, 5: 0}
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_sliding_minimum():
    values = np.random.default_rng(1).integers(0, 1000, 200)
    for size in (1, 2, 3, 26, 43):
        assert passages.sliding_minimum(values, size).tolist() == [values[i : i + size].min() for i in range(200 - size + 1)]
