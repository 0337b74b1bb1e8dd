import json
import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import bpe, records


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Made-up text with everything that pre-tokenizers treat specially.
PARTS = ["a", "Z", "é", "'", "'s", "'re", " ", "  ", "\n", "\u0085", " ", " ", "　", "1", "½", "²", "—", "“", "!", "<|endoftext|>", "<|endof", "中", "😀", "\t", "the", "́", "٣", "_"]


def odd_texts(count):
    rng = random.Random(1)
    return ["", "a", "\n\n", "a" * 50, "!" * 300, "<|endoftext|>"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(count)]


def test_ids_and_decoded_text_equal_the_library(library):
    texts, pairs = odd_texts(4000), bpe.BytePairs(bpe.read_vocabulary())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for text, raw, ids in zip(texts, pairs.encode([t.encode() for t in texts]), expected, strict=True):
        assert np.frombuffer(raw, dtype=np.int32).tolist() == ids, text
        assert pairs.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)
    cut = np.array(library.encode("中文", add_special_tokens=False).ids[:1])
    assert pairs.decode(cut) == library.decode(cut.tolist(), skip_special_tokens=False)


def test_forgetting_fragments_changes_nothing():
    texts = [t.encode() for t in odd_texts(300)]
    whole = bpe.BytePairs(bpe.read_vocabulary()).encode(texts)
    pairs = bpe.BytePairs(bpe.read_vocabulary())
    pairs.table.remembered = 20
    assert [pairs.encode([t])[0] for t in texts] == whole


def test_long_pieces_merge_like_short_ones(library):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdehinorst", k=n)) for n in (501, 3000)] + ["a" * 2001, "é" * 700, "ab" * 900, "\n" * 800]
    pairs = bpe.BytePairs(bpe.read_vocabulary())
    for text, raw in zip(texts, pairs.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(raw, dtype=np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
    start = time.process_time()
    pairs.encode(["".join(rng.choices("abcdehinorst", k=300_000)).encode()])
    assert time.process_time() - start < 10


def test_special_tokens_can_be_plain_text(library):
    library.encode_special_tokens = True
    texts, pairs = odd_texts(500), bpe.BytePairs(bpe.read_vocabulary(), with_specials=False)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    library.encode_special_tokens = False
    assert [np.frombuffer(raw, dtype=np.int32).tolist() for raw in pairs.encode([t.encode() for t in texts])] == expected


def test_round_trip_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (None, None, 6), (2, "", 7)], "doc_id long, text string, token_ids int")
    out = bpe.decode(bpe.encode(docs)).collect()
    assert sorted((str(r.doc_id), r.text, len(r.token_ids)) for r in out) == [("1", "one two", 2), ("1", "one two", 2), ("2", "", 0), ("None", "", 0)]
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0
    at_once = bpe.encode(docs, decoded="text").collect()
    assert sorted(map(str, at_once)) == sorted(map(str, bpe.decode(bpe.encode(docs)).collect()))


def test_records_hold_every_document_in_order(spark, library):
    texts = odd_texts(60) + [None]
    docs = spark.createDataFrame([(i * 2, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    folder = records.shared_folder(spark, "records-test")
    shards = records.write_records(docs, folder)
    rows = sorted(records.read_records(spark, folder, shards).collect())
    start = 0
    for row, (i, text) in zip(rows, enumerate(texts), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (i * 2, start, len(ids))
        assert np.frombuffer(row.token_bytes, dtype="<u4").tolist() == ids
        start += len(ids)
    first = next(s for s in shards if s.documents > 1)
    before = sum(s.documents for s in shards[: shards.index(first)])
    assert records.read_document(folder, first.number, 1).tolist() == np.frombuffer(rows[before + 1].token_bytes, dtype="<u4").tolist()
    assert records.written_and_read(docs.limit(0)).count() == 0


def test_records_hold_ids_of_large_vocabularies(spark, scratch_dir):
    content = json.loads(bpe.read_vocabulary())
    content["added_tokens"].append({**content["added_tokens"][0], "id": 70_000, "content": "<|far|>"})
    path = os.path.join(scratch_dir, "large.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(content, file)
    docs = spark.createDataFrame([(1, "<|far|>"), (2, "a<|far|>")], "doc_id long, text string")
    rows = sorted(records.written_and_read(docs, path).collect())
    assert [np.frombuffer(r.token_bytes, dtype="<u4")[r.n_tokens - 2] for r in rows] == [70_000, 70_000]
    folder = records.shared_folder(spark, "records-test")
    shard = next(s for s in records.write_records(docs, folder, end_id=80_000) if s.documents)
    assert records.read_document(folder, shard.number, 0)[-1] == 80_000


def test_damaged_records_are_noticed():
    record = records.frame(b"payload")
    assert records.unframe(record) == (b"payload", len(record))
    for damaged in (record[:-1], record[:5], b"\x09" + record[1:], record[:14] + b"X" + record[15:]):
        with pytest.raises(records.DamagedRecord):
            records.unframe(damaged)
