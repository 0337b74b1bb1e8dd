import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import phrases


def expected_rows(rows, least, best):
    """The best phrases of each language, by listing every word sequence of every piece."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    inner = {
        (p[0], *p[i : i + k]) for p, a in count.items() if a >= least
        for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1) if count[(p[0], *p[i : i + k])] == a
    }
    found = defaultdict(list)
    for p, a in count.items():
        if a >= least and len(p) > 2 and p not in inner:
            lang, words, n = p[0], p[1:], total[p[0]]
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r, n))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, rows in found.items() for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:best], 1)
    )


def made_up_texts(count):
    rng = random.Random(7)
    words = ["a", "b", "c", "Of", "the", "é", "\u0085", "new", "york", "d.e", "x,", "\n", "\t", "-"]
    fixed = ["in New York city now", "a a a a a a", "one two; three four", "of the"]
    return [(rng.choice(["en", "de", None]), " ".join(rng.choices(words + fixed, k=rng.randint(0, 25)))) for _ in range(count)]


def test_phrases_equal_listing_all_sequences(spark):
    rows = made_up_texts(1500) + [("en", None), (None, ""), ("xx", "rare words only")]
    docs = spark.createDataFrame([(l, t, 1) for l, t in rows], "lang string, text string, n int")
    for least, best in ((20, 2000), (5, 30)):
        got = sorted(tuple(r) for r in phrases.find_collocations(docs, least, best).collect())
        assert got == expected_rows(rows, least, best)
    assert phrases.find_collocations(docs.limit(0)).count() == 0


def test_a_crowded_bitmap_changes_no_count(spark):
    docs = spark.createDataFrame(made_up_texts(800), "lang string, text string")
    few, many = (sorted(tuple(r) for r in phrases.count_phrases(docs, 60, bitmap_bits=bits).collect()) for bits in (7, 27))
    assert few == many and len(many) > 20


def test_full_containers_burst_without_losing_counts(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER", 40)
    rng, trie = np.random.default_rng(8), phrases.PhraseTrie()
    rows = np.column_stack([np.zeros(6000, dtype=int), rng.zipf(1.3, (6000, 5)).clip(max=30), np.ones(6000, dtype=int)])
    for start in range(0, 6000, 100):
        trie.add(rows[start : start + 100])
    assert trie.middle is not None
    runs = list(trie.runs())
    assert np.array_equal(np.concatenate(runs), phrases.merge_rows(rows))
    counts = Counter()
    for run in runs:
        for _, symbols, numbers in phrases.beginnings(run):
            counts.update(dict(zip(map(tuple, symbols.tolist()), numbers.tolist(), strict=True)))
    assert counts == Counter(tuple(r[: k + 1]) for r in rows.tolist() for k in range(1, 6))


@pytest.mark.parametrize("a,n,l,r", [(3 * 10**12, 9 * 10**14, 7 * 10**12, 5 * 10**12 + 1), (10**13, 10**15, 10**13, 10**13)])
def test_scores_beyond_64_bits_are_exact(spark, monkeypatch, scratch_dir, a, n, l, r):
    rows = [("en", "", 0, n), ("en", "a", 1, l), ("en", "b", 1, r), ("en", "a b", 2, a)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: counts)
    assert phrases.find_collocations(counts).first().score == 1000 * a * n // (l * r)
