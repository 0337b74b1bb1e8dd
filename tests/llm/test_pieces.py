import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cohortlens.llm import pieces, queries
from cohortlens.llm.fragments import text_runs
from tests.llm.digests import digest


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


# Made-up text with everything that matters to spaces, markers, byte pieces and control pieces.
PARTS = ["a", "Z", "é", " ", "  ", "   ", "\n", "\u0085", " ", "　", "▁", "\x00", "1", "½", "—", "!", "<s>", "</s>", "<0x41>", "中", "😀", "\U00012345", "\t", "the", "́", "﻿"]


def odd_texts(count):
    rng = random.Random(3)
    return ["", None, " ", "a", "▁", "  ", "a" * 5000, " " * 3000, "ab " * 900] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(count)]


def test_ids_and_decoded_text_equal_the_library(library):
    texts, found = odd_texts(4000), pieces.Pieces(pieces.read_model())
    for start, data, offsets in text_runs(pa.array(texts), 5000):
        ids, ends = found.encode_run(data, offsets)
        for text, a, b in zip(texts[start:], ends, ends[1:], strict=False):
            assert ids[a:b].tolist() == library.encode(text or ""), text
            assert found.decode(ids[a:b]) == library.decode(ids[a:b].tolist())


def test_any_list_of_ids_decodes_like_the_library(library):
    rng, found = random.Random(4), pieces.Pieces(pieces.read_model())
    for _ in range(3000):
        ids = rng.choices([0, 1, 2, 259, 28705, 264, 31363, *range(3, 259), *rng.sample(range(32000), 20)], k=rng.randint(0, 6))
        assert found.decode(np.array(ids, dtype=np.int32)) == library.decode(ids), ids


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (None, None, 6), (2, "", 7)], "doc_id long, text string, piece_ids int")
    both = sorted(map(str, pieces.encode(docs, decoded="text").collect()))
    assert both == sorted(map(str, pieces.decode(pieces.encode(docs)).collect())) and len(both) == 4
    assert pieces.encode(docs.limit(0), decoded="text").count() == 0


def test_job_returns_digests_of_ids_and_text(spark, library, scratch_dir):
    texts = odd_texts(200)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = sorted(queries.document_pieces(spark, scratch_dir).collect())
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "")
        assert row[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
