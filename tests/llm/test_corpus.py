"""Stages of the corpus pipeline on the test tables and on made-up rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

# Sentences in languages that the test tables don't hold, and made-up random letters.
FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
    "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz    ", k=400)),
]


def test_texts_in_no_known_language_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(-1 - i, text, None, "made up", len(text)) for i, text in enumerate([*FOREIGN, "... 12 ½"])]
    kept = corpus_pipeline.identify_language(spark, docs.unionByName(spark.createDataFrame(rows, docs.schema)), "").select("doc_id")
    assert kept.where("doc_id < 0").count() == 0
    with_letters = docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id")
    assert with_letters.exceptAll(kept).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "b"), (1, text, "a"), (1, text, "a"), (2, text, "a"), (3, "other words", "a"), (3, "more", "b"), (None, text, "a"), (None, text, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = sorted((tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert kept == [(1, text, "a"), (3, "more", "b"), (None, text, "a"), (None, text, "a")]


def test_whole_run_keeps_other_columns(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    token = "password = 'hunter2hunter2'"  # made up
    leaked = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    rows = [(-1, f"{docs.first().text} {token}", "en", "a", 1), (-2, leaked, "en", "a", 1), (-3, None, None, None, None)]
    more = docs.where("lang is not null").limit(600).unionByName(spark.createDataFrame(rows, docs.schema)).withColumns(
        {"n_tokens": F.col("doc_id") * 2, "original": F.lit("kept"), "secret_key": F.lit(None).cast("string"), "lang_score": F.col("doc_id"), "other_columns": F.lit(1)})
    more.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch_dir)
    assert out.columns == [c for c in more.columns if c != "text"] + ["token_ids", "n_tokens_2", "decodes_to_text"]
    found = {r.doc_id: r for r in out.collect()}
    assert all((r.n_tokens, r.original, r.secret_key, r.lang_score, r.other_columns) == (2 * i, "kept", None, i, 1) for i, r in found.items())
    assert all(r.decodes_to_text and r.n_tokens_2 == len(r.token_ids) for r in found.values())
    assert len(found) > 300 and -2 not in found and -3 not in found


def test_benchmark_passages_and_secrets_leave_texts(spark, scratch_dir):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    token = "AKIA" + "Z9" * 10  # made up
    rows = [(1, f"x {passage}", 3, 0), (2, f"id {token} end", 3, 5), (3, None, None, 6), (4, "", 0, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_hit int")
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, scratch_dir)
    assert sorted(tuple(r) for r in kept.select("doc_id", "n_hit").collect()) == [(2, 5), (3, 6), (4, 7)]
    clean = corpus_pipeline.redact_secrets(spark, kept, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r) for r in clean] == [(2, "id [SECRET] end", 15, 5), (3, None, None, 6), (4, "", 0, 7)]
    tokens = corpus_pipeline.encode_tokens(spark, kept, scratch_dir).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_tokens > 0, r.decodes_to_text) for r in tokens] == [(5, True, True), (6, False, True), (7, False, True)]
