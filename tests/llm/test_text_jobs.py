"""Classifiers by held-out accuracy, searches against brute force, on the test tables and odd rows."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, language, neighbours, quality, queries, toxicity


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_unseen_documents(spark, tables):
    found = queries.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.98


@pytest.mark.parametrize(("job", "label", "least"), [(queries.document_quality, "quality", 0.93), (queries.document_toxicity, "toxic", 0.93)])
def test_classes_of_unseen_documents(spark, tables, job, label, least):
    rows = job(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").select("predicted", label).collect()
    truth = [r[label] for r in rows]
    assert np.mean([r.predicted == r[label] for r in rows]) >= least > max(np.mean(truth), 1 - np.mean(truth))


def test_no_documents_give_no_rows(spark, scratch_dir, tables):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (queries.document_languages, queries.document_quality, queries.document_toxicity):
        found = job(spark, scratch_dir)
        assert found.count() == 0 and found.dtypes == job(spark, tables).dtypes


def test_normal_rows_are_held_once():
    found = np.ones((200, language.BINS), dtype=bool)
    tracemalloc.start()
    rows = language._normal(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.2 * rows.nbytes


def test_learning_languages_takes_little_memory(spark):
    # Made-up words of four made-up languages.
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh"[i % 4 :], k=5)) for _ in range(20)), f"made-up {i % 4}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    language.train(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6  # the kernel's rows of all these texts take 210 MB


def test_toxicity_of_a_pair_of_neutral_words():
    # Made-up texts that are labelled toxic if they hold both of two words or neither.
    rng, words = random.Random(5), [f"w{i}" for i in range(2000)]

    def made_up(count):
        held = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(count)]
        texts = [" ".join(rng.choices(words, k=30) + ["zorp"] * a + ["group"] * b) for a, b in held]
        return toxicity.terms(pa.array(texts)), np.array([int(a == b) for a, b in held])

    (owners, bins), toxic = made_up(2000)
    model = toxicity.fit(owners, bins, toxic, 0.5)
    (owners, bins), toxic = made_up(500)
    rows = toxicity.feature_rows(owners, bins, model.feature_of_bin, len(toxic), len(model.weights))
    assert np.mean((toxicity.margins(rows, model.offset, model.weights, model.factors) > 0) == toxic) >= 0.97


def test_odd_texts_get_a_defined_result(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(1, None, 1), (1, "", 2), (None, "... 12 ½", 3), (2, "the and of that " * 30_000, 4)], "doc_id long, text string, lang_score int")
    found = {len(r.text or "") if r.text != "... 12 ½" else -1: (r.lang_pred, r.lang_score) for r in language.identify(odd, language.train(docs)).collect()}
    assert found[0] == found[-1] == ("und", 0.0) and found[480_000][0] == "en"
    for scored in (quality.score(odd, quality.train(docs, labels), result="p"), toxicity.score(odd, toxicity.train(docs, labels), result="p")):
        assert scored.columns == [*odd.columns, "p"] and scored.where("p between 0 and 1").count() == 4
        assert scored.limit(0).count() == 0


def test_contaminated_words(spark):
    docs = spark.createDataFrame([(1, "x The CAT, sat y", 0), (2, "the dog", 1), (3, None, 2), (4, "a b c d e", 3)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame([(10, "the cat"), (9, "cat"), (8, None), (7, "..."), (6, "b c d e f")], "item_id long, text string")
    for block_words in (decontamination.BLOCK_WORDS, 2):  # one pass, and one for every few items
        rows = decontamination.find_contamination(docs, benchmark, window=3, block_words=block_words).collect()
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.longest_match) for r in rows}
        assert found == {1: (5, 2, ["10", "9"], 2), 2: (2, 0, [], 0), 3: (0, 0, [], 0), 4: (5, 4, ["6"], 4)}


def test_neighbours_against_brute_force(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in queries.nearest_vectors(spark, tables).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for at in np.flatnonzero(ids % 50 == 0):
        scores = units @ units[at]
        scores[at] = -2
        hits += len(found[ids[at]] & set(ids[np.lexsort((ids, -scores))[:5]]))
    assert hits >= 0.9 * 5 * len(found)


def test_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (5, [2.0, 0.0]), (3, [4.0, 0.0]), (4, [0.0, 1.0]), (7, [0.0, 0.0]), (8, None), (9, [nan, 1.0]), (10, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [(r["rank"], r.vec_id, r.score) for r in neighbours.nearest(vectors, F.col("vec_id") == 0, k=3).orderBy("rank").collect()]
    assert found[:2] == [(1, 3, 1.0), (2, 5, 1.0)]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_isolated_queries_get_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    close = np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 32)) * 0.02
    vectors = np.r_[close, rng.normal(size=(20, 32))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1, rows[1][1])] * 9  # an id that repeats takes one place only
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, (F.col("vec_id") >= 2000) | (F.col("vec_id") == 0)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == [0, *range(2000, 2020)] and {len(x) for x in found.values()} == {5}
    units = neighbours.unit(vectors)
    expected = {q: [i for i in np.argsort(-(units @ units[q])) if i != q][:5] for q in found}
    assert np.mean([found[q] == expected[q] for q in found]) >= 0.9
