import random
import re

from pyspark.sql import functions as F

from cohortlens.llm import secrets

# All credentials in this file are made up for the tests.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


def spans_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [tuple(s) for s in r.secret_spans] for r in secrets.find_secrets(docs).collect()}


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["password", "Token", "API_KEY", "apikey", "=", ":", " ", '"', "'", "abc", "abcdef12", "AKIA", "ABCDEFGH12345678", "0123456789abcdef01234567", "é", "😀", "\n", "secret=x ", "token=token:abcdefg"]
    texts = ["", None, " ", "no secrets here"] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    found = spans_of(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[3] in secrets.BASE] == base_spans(text), text


def test_weak_parts_need_an_identifier_nearby(spark):
    key, access = "q/Zx" * 10, "AKIA" + "Q7" * 10
    filler = "word " * 200
    texts = [f"{access} {key} https://store.example/x", f"{key} https://store.example/x", f"{access} {filler} {key}", f"see {key} and {access}"]
    kinds = {i: [s[3] for s in spans] for i, spans in spans_of(spark, texts).items()}
    assert kinds == {0: ["access", "key", "endpoint"], 1: [], 2: ["access"], 3: ["key", "access"]}


def test_long_endpoints_are_linked_from_their_end(spark):
    access, endpoint = "AKIA" + "Q7" * 10, "https://store.example/" + "path/" * 300
    texts = [f"{endpoint} {'word ' * 70}{access}", f"{endpoint} {'word ' * 90}{access}", f"{access} {endpoint}token=abcdefgh"]
    kinds = {i: [s[3] for s in spans] for i, spans in spans_of(spark, texts).items()}
    assert kinds == {0: ["endpoint", "access"], 1: ["access"], 2: ["access", "assign"]}


def test_repeated_rows_and_extra_columns_stay(spark):
    rows = [(1, "token=abcdefgh", 5), (1, "token=abcdefgh", 5), (1, "other", 6), (None, "secret: zzzzzzz", 7), (None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").withColumn("secret_spans", F.lit(1))
    out = secrets.find_secrets(docs).select("doc_id", "text", "start", F.size("secret_spans")).collect()
    assert sorted((tuple(r) for r in out), key=str) == sorted([(1, "token=abcdefgh", 5, 1), (1, "token=abcdefgh", 5, 1), (1, "other", 6, 0), (None, "secret: zzzzzzz", 7, 1), (None, None, 8, 0)], key=str)
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_redact(spark):
    docs = spark.createDataFrame([(1, "é token=abcdefgh, x"), (2, "clean"), (3, None), (4, "secret=0123456789abcdef01234567")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(docs)).collect()}
    assert out == {1: "é [SECRET], x", 2: "clean", 3: None, 4: "[SECRET]"}


def test_only_built_in_functions(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = secrets.find_secrets(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|CartesianProduct", plan)
