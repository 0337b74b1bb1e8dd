"""Fixed phrases of each language: word sequences that occur more often than their parts suggest.

A phrase can only occur ``least`` times if all its words and word pairs do. These are counted first, by hashes,
and a bitmap of the frequent ones tells every task which phrases can matter. The bitmap has a fixed size;
pairs that share a bit are let through and only cost time.

Those phrases are counted in a burst trie. A container holds all phrases that begin with the same words. When it is full, the
word in its middle gets a container of its own one level deeper, so only frequent beginnings become branches. When
the trie is full, its subtrees leave as sorted runs of phrases with their counts, which Spark merges. The
runs are dealt by whole phrases, so no frequent beginning meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.words import Words, chunks, find_words, mix

#: Words in the longest phrase.
LONGEST = 5

#: Language of texts without one.
UNKNOWN = "und"

#: The bitmap has two to this power of bits (16 MB).
BITMAP_BITS = 27

#: Rows in a container before it is merged or bursts, and in a trie before it leaves.
CONTAINER, TRIE = 50_000, 600_000

_BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_WORD_BYTES = ~(_BREAKS | np.isin(np.arange(256), [0x20, 0x09]))


class PhraseTrie:
    """Counts of word sequences below the words that they begin with.

    A row holds ``LONGEST`` + 1 symbols (the language and words, -1 after the last one) and a count. A branch
    has a container or branch for smaller, equal and larger symbols than its ``middle``.
    """

    def __init__(self, depth: int = 0, rows: np.ndarray | None = None):
        self.depth, self.middle, self.children = depth, None, []
        self.rows = [] if rows is None else [rows]
        self.size = sum(map(len, self.rows))

    def add(self, rows: np.ndarray) -> None:
        self.size += len(rows)
        if self.middle is not None:
            symbol = rows[:, self.depth]
            for child, part in zip(self.children, (symbol < self.middle, symbol == self.middle, symbol > self.middle), strict=True):
                if part.any():
                    child.add(rows[part])
            self.size = sum(c.size for c in self.children)
            return
        self.rows.append(rows)
        if self.size > CONTAINER:
            merged = merge_rows(np.concatenate(self.rows))
            self.rows, self.size = [merged], len(merged)
            if self.size > CONTAINER // 2 and self.depth <= LONGEST:
                self.burst(merged)

    def burst(self, rows: np.ndarray) -> None:
        symbol = rows[:, self.depth]  # ascending, as all symbols before it are equal
        self.middle = symbol[len(rows) // 2]
        start, end = np.searchsorted(symbol, self.middle), np.searchsorted(symbol, self.middle, side="right")
        self.children = [PhraseTrie(self.depth, rows[:start]), PhraseTrie(self.depth + 1, rows[start:end]), PhraseTrie(self.depth, rows[end:])]
        self.rows = []

    def runs(self) -> Iterator[np.ndarray]:
        """The sorted rows of each container, in order."""
        for child in self.children:
            yield from child.runs()
        if self.rows:
            yield merge_rows(np.concatenate(self.rows))


def merge_rows(rows: np.ndarray) -> np.ndarray:
    """Sort rows and add up the counts of equal ones."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort(rows[:, -2::-1].T)]
    starts = np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)])
    merged = rows[starts]
    merged[:, -1] = np.add.reduceat(rows[:, -1], starts)
    return merged


def beginnings(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of words, symbols and count of every different beginning of sorted rows."""
    new = np.r_[True, rows[1:, 0] != rows[:-1, 0]] if len(rows) else np.zeros(0, dtype=bool)
    for length in range(1, LONGEST + 1):
        new = new | np.r_[True, rows[1:, length] != rows[:-1, length]] if len(rows) else new
        starts = np.flatnonzero(new)
        if not len(starts):
            return
        whole = rows[starts, length] >= 0
        yield length, rows[starts[whole], : length + 1], np.add.reduceat(rows[:, -1], starts)[whole]


def _spoken(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words; whether the next word continues the piece; hashes of words and of pairs; language number of each word."""
    words = find_words(texts, _WORD_BYTES, lower=True)
    owner = words.text_of_word()
    coded = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()], dtype=np.uint64)
    lang = coded.indices.to_numpy()[owner]
    piece = np.cumsum(_BREAKS[words.data])[words.starts]
    continues = np.r_[(owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1]), False] if len(owner) else np.zeros(0, dtype=bool)
    single = mix(words.hashes ^ seeds[lang]) if len(owner) else words.hashes
    return words, continues, single, mix(single * np.uint64(3) + np.r_[single[1:], single[:1]]), lang


def _frequent_bits(docs: DataFrame, least: int, size: int) -> np.ndarray:
    """A bitmap of 2 ** ``size`` bits with the hashes of all words and word pairs that occur at least ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                _, continues, single, double, _ = _spoken(part.column("text"), part.column("lang"))
                keys, counts = np.unique(np.concatenate([single, double[continues]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

    frequent = docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = frequent.select(F.shiftrightunsigned("key", 64 - size).alias("bit"))
    filled = bit.groupBy(F.shiftright("bit", 5).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits"))
    table, found = np.zeros(1 << (size - 5), dtype=np.uint32), filled.toArrow()
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return table


def count_phrases(docs: DataFrame, least: int = 100, text: str = "text", lang: str = "lang", bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Number of occurrences of every phrase of 1 to ``LONGEST`` words that occurs at least ``least`` times.

    Columns lang, phrase (words joined by spaces), n_words and n; overlapping occurrences count. The empty
    phrase has the number of all words of the language. A null language is ``und``; null texts have no words.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_frequent_bits(docs, least, bitmap_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value

        def frequent(keys: np.ndarray) -> np.ndarray:
            place = keys >> np.uint64(64 - bitmap_bits)
            return (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0

        trie, names = PhraseTrie(), pa.array([], type=pa.binary())
        for batch in batches:
            for start, stop in chunks(batch.column("text")):
                part = batch.slice(start, stop - start)
                words, continues, single, double, lang_of = _spoken(part.column("text"), part.column("lang"))
                langs = part.column("lang").dictionary_encode().dictionary
                yield _counted(langs, [""] * len(langs), 0, np.bincount(lang_of, minlength=len(langs)))
                kept = frequent(single)
                joined = kept & np.r_[kept[1:], False][: len(kept)] & continues & frequent(double)
                # Words and languages get numbers that stay the same until the trie leaves.
                places = np.column_stack([words.starts, words.ends]).ravel()
                spans = pa.Array.from_buffers(pa.binary(), max(len(places) - 1, 0), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(words.data)])
                at = np.flatnonzero(kept)
                coded = pa.concat_arrays([names, langs.cast(pa.binary()), spans.take(pa.array(at * 2))]).dictionary_encode()
                numbers, names_before = coded.indices.to_numpy(), len(names)
                names = coded.dictionary
                number = np.full(len(kept) + LONGEST, -1, dtype=np.int64)
                number[at] = numbers[names_before + len(langs) :]
                rows = np.full((len(at), LONGEST + 2), -1, dtype=np.int64)
                rows[:, 0], rows[:, 1], rows[:, -1] = numbers[names_before + lang_of[at]], number[at], 1
                goes_on = np.ones(len(at), dtype=bool)
                for k in range(1, LONGEST):
                    goes_on &= joined[np.minimum(at + k - 1, len(joined) - 1)]
                    rows[goes_on, k + 1] = number[at[goes_on] + k]
                trie.add(rows)
                if trie.size > TRIE:
                    yield from _written(trie, names)
                    trie, names = PhraseTrie(), pa.array([], type=pa.binary())
        yield from _written(trie, names)

    found = docs.mapInArrow(run, "lang string, phrase string, n_words int, n long")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("n_words") == 0))


def _counted(langs: pa.Array, phrases: pa.Array | list[str], n_words: int, counts: np.ndarray) -> pa.RecordBatch:
    columns = [langs, pa.array(phrases, type=pa.string()), pa.array(np.full(len(counts), n_words, dtype=np.int32)), pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n_words", "n"])


def _written(trie: PhraseTrie, names: pa.Array) -> Iterator[pa.RecordBatch]:
    """The phrases of a trie with their counts, one sorted run after the other."""
    names = names.cast(pa.string())
    for run in trie.runs():
        for length, symbols, counts in beginnings(run):
            words = [names.take(pa.array(column)) for column in symbols.T]
            yield _counted(words[0], pc.binary_join_element_wise(*words[1:], " "), length, counts)


def find_collocations(docs: DataFrame, least: int = 100, best: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of 2 to ``LONGEST`` words of each language whose parts attract each other most.

    A phrase that occurs ``a`` times is cut into a beginning (``l`` times) and a rest (``r`` times) where
    1000 * a * n / (l * r), rounded down, is least; ``n`` is the number of words of the language. Of equal cuts the
    first counts. Phrases that never occur outside one longer phrase are left out.
    """
    counts = stored(count_phrases(docs, least, text, lang), "phrase-counts")
    phrases = counts.where("n_words >= 2").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumn("beginning", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', cut - n_words)"))
    parts = counts.where("n_words > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("beginning"), F.col("n").alias("l")), ["lang", "beginning"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    words = F.broadcast(counts.where("n_words = 0").select("lang", "n"))  # one row per language
    exact = {c: f"cast({c} as decimal(18,0))" for c in "anlr"}
    score = F.expr(f"(1000BD * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    cuts = stored(cuts.join(words, "lang").withColumn("score", score), "phrase-cuts")
    # Counts never grow with a phrase, so one that is always inside a longer one is so for one more word.
    inner = cuts.where("cut = n_words - 1 and l = a").select("lang", F.col("beginning").alias("phrase"))
    inner = inner.unionByName(cuts.where("cut = 1 and r = a").select("lang", F.col("rest").alias("phrase"))).distinct()
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = weakest.join(inner, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
