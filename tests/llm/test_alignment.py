import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm import alignment, bpe, queries
from tests.llm.digests import digest


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def expected_rows(rows, libraries):
    """The job's rows, by comparing the byte ranges of all tokens of a text."""
    first, second = libraries
    byte_of, out, holders = bpe.byte_characters(), {}, Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out[doc_id] = None
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        found = [
            (i, j) for i, x, a_end in zip(a, a_bytes, a_ends, strict=True) for j, y, b_end in zip(b, b_bytes, b_ends, strict=True)
            if a_end - len(x) < b_end and b_end - len(y) < a_end
        ]
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            inside = [",".join(str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(inside))
            start = end
        holders.update(set(found))
        out[doc_id] = (len(a), len(b), len(groups), found, digest(";".join(groups)))
    best = defaultdict(int)
    for (i, _), count in holders.items():
        best[i] = max(best[i], count)
    return [
        (k, 0, 0, 0, 0, 0, 0, "") if v is None else (k, *v[:3], len(v[3]), sum(holders[p] == best[p[0]] for p in v[3]), sum(holders[p] for p in v[3]), v[4])
        for k, v in sorted(out.items())
    ]


# Made-up text that both vocabularies cut differently, or that one of them changes.
PARTS = ["a", "é", " ", "  ", "\n", "▁", "\x00", "12", "—", "<|endoftext|>", "<s>", "中文", "😀", "the", "ing", "tion", "́", " of"]


def test_job_equals_comparing_all_tokens(spark, libraries, scratch_dir):
    rng = random.Random(5)
    texts = [None, "", " ", "▁", "a"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(250)] + ["the same text twice"] * 2
    rows = list(enumerate(texts))
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int").write.parquet(f"{scratch_dir}/documents.parquet")
    got = [tuple(r) for r in sorted(queries.aligned_tokens(spark, scratch_dir).collect())]
    assert got == expected_rows(rows, libraries)


def test_empty_table_and_repeated_keys(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    rows = alignment.token_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in rows) == [("1", 2, 5), ("1", 2, 5), ("None", 1, 3)]
    assert alignment.token_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_pieces_of_equal_work_merge_like_the_whole(piece):
    rng = np.random.default_rng(6)
    for _ in range(60):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in range(2))
        ends, steps = alignment.merge_ends(a, b, piece)
        assert ends.tolist() == sorted({*a.tolist(), *b.tolist()})
        assert steps.tolist() == [(e in a) + 2 * (e in b) for e in ends]
