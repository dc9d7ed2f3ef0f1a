"""Frequent phrases whose words belong together, from counts of all word sequences in a corpus.

Every place in the text begins a suffix, of which the first words are kept. The suffixes are divided by the
words they begin with: such prefixes are put together in groups that fit a memory budget, and a prefix too
frequent for one group is divided by its second word. Each group becomes a subtree of the tree of all
suffixes, built in one task independently of the others; a phrase occurs as often as the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import join_checked, slices, stored

#: Prefixes are dealt with by the hash of language and first word: so many different values.
SLOTS = 1 << 16

#: Suffixes that a subtree may have.
SUBTREE_SUFFIXES = 200_000

#: Bits that tell in every task which words are frequent (8 MB); others may pass, which costs only time.
FILTER_BITS = 1 << 26

#: Suffixes that a task counts together before it sends them on.
COUNTED_TOGETHER = 1_000_000

#: Stands for the end of a piece; UTF-8 has no such byte.
END = b"\xff"

#: A-Z to lower case, a tab to a space, and all that ends a piece to END.
FOLDED = bytes(
    255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


class Words(dict):
    """Numbers for the words of one language within a task, from 1 on in order; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({END: 0})
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def add(self, text: str) -> None:
        words = text.encode().translate(FOLDED).replace(END, b" \xff ").split()
        self.waiting.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
        self.size += len(words)
        self.waiting.append(np.zeros(1, np.int32))

    def taken(self) -> tuple[np.ndarray, list[bytes]]:
        """The numbers added so far, and the words from number 1 on."""
        return np.concatenate([*self.waiting, np.zeros(2, np.int32)]), list(self)[1:]


def _by_language(batches: Iterator[pa.RecordBatch], give) -> Iterator[pa.RecordBatch]:
    """Gather words per language and pass them to ``give`` each time COUNTED_TOGETHER are there."""
    languages: dict[str, Words] = {}
    for batch in batches:
        for part in slices(batch, 1):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if text:
                    languages.setdefault(lang, Words()).add(text)
            if sum(w.size for w in languages.values()) >= COUNTED_TOGETHER:
                yield from (give(lang, *w.taken()) for lang, w in languages.items())
                languages = {}
    yield from (give(lang, *w.taken()) for lang, w in languages.items())


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word: ``lang``, ``word``, ``n``. ``texts`` has the columns lang and text."""

    def give(lang, numbers, words):
        counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), len(words)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
            ["lang", "word", "n"],
        )

    found = texts.mapInArrow(lambda batches: _by_language(batches, give), "lang string, word string, n bigint")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _word_hash() -> Column:
    """The CRC-32 of language, space and word, as :func:`_hashes` computes it in tasks."""
    return F.crc32(F.concat_ws(" ", "lang", "word").cast("binary"))


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    start = crc32(lang.encode() + b" ")
    return np.fromiter((crc32(w, start) for w in words), np.int64, len(words))


def frequent_bits(frequent: DataFrame) -> np.ndarray:
    """One bit for each possible hash of a frequent word, packed into bytes: FILTER_BITS / 8, however many
    words there are."""
    bit = _word_hash() % FILTER_BITS + 1  # Spark counts both a bitmap's values and its parts from 1
    rows = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits in rows.collect():  # one row for each 4096 bytes
        whole[part - 1] = np.frombuffer(bits, np.uint8)
    return whole.ravel()


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % FILTER_BITS
    return (bits[place >> 3] >> (place & 7) & 1).astype(bool)


def group_prefixes(sizes: dict[int, int], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Vertical partitioning: the first group of each slot and the number of groups it is divided among,
    given the suffixes per slot. Slots share a group as long as they fit in the budget together; a slot over
    the budget gets groups of its own, among which the second word decides."""
    first, parts = np.zeros(SLOTS, np.int32), np.ones(SLOTS, np.int32)
    group, filled = 0, 0
    for slot, size in sorted(sizes.items()):
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        first[slot] = group
        if size > budget:
            parts[slot] = -(-size // budget)
            group += int(parts[slot])
        else:
            filled += size
    return first, parts


SUFFIX = "part int, lang string, head string, tail string, n bigint"


def truncated_suffixes(texts: DataFrame, bits: np.ndarray, first: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Suffixes of at most three words, counted within each task: ``head``, the first two words, ``tail``, the
    third, ``n`` and ``part``, the group of their prefix.

    A phrase with an infrequent word is infrequent, so a suffix ends before one. Then, and at the end of a
    piece, the tail is null; suffixes of a single word are left out."""

    def give(lang, numbers, words):
        hashes = np.concatenate([[0], _hashes(lang, words)])
        frequent = np.concatenate([[False], _is_set(bits, hashes[1:])])
        one, two, three = numbers[:-2].astype(np.int64), numbers[1:-1].astype(np.int64), numbers[2:]
        kept = frequent[one] & frequent[two]
        one, two, three = one[kept], two[kept], np.where(frequent[three], three, 0)[kept].astype(np.int64)
        width = len(words) + 1
        heads, head = np.unique(one * width + two, return_inverse=True)
        leaves, times = np.unique(head * width + three, return_counts=True)
        head, three = leaves // width, leaves % width
        spelled = pa.array([None, *words], pa.binary()).cast(pa.string())
        one, two = heads // width, heads % width
        slot = hashes[one] % SLOTS
        part = (first[slot] + hashes[two] % parts[slot]).astype(np.int32)
        phrase = pc.binary_join_element_wise(spelled.take(pa.array(one)), spelled.take(pa.array(two)), " ")
        columns = [pa.array(part[head]), pa.repeat(pa.scalar(lang, pa.string()), len(leaves)), phrase.take(pa.array(head)), spelled.take(pa.array(three)), pa.array(times, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["part", "lang", "head", "tail", "n"])

    return texts.mapInArrow(lambda batches: _by_language(batches, give), SUFFIX)


def count_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """Phrases of two and three words that occur at least ``least`` times: ``lang``, ``head``, ``tail`` (null
    for two words) and ``a``, their number. Each group's subtree gives them on its own."""

    def subtree(found: pa.Table) -> pa.Table:
        leaves = found.group_by(["lang", "head", "tail"]).aggregate([("n", "sum")])
        heads = leaves.group_by(["lang", "head"]).aggregate([("n_sum", "sum")]).rename_columns(["lang", "head", "a"])
        heads = heads.append_column("tail", pa.nulls(len(heads), pa.string())).select(["lang", "head", "tail", "a"])
        leaves = leaves.filter(pc.is_valid(leaves["tail"])).rename_columns(["lang", "head", "tail", "a"])
        nodes = pa.concat_tables([heads, leaves])
        return nodes.filter(pc.greater_equal(nodes["a"], least))

    return suffixes.groupBy("part").applyInArrow(subtree, "lang string, head string, tail string, a bigint")


def _score(l: Column, r: Column) -> Column:
    """floor(1000000 * a * a / (l * r)), exact for up to 10^14 words."""
    wide = lambda c: c.cast("decimal(14,0)")
    a = wide(F.col("a"))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), wide(l) * wide(r))


def mine_phrases(
    df: DataFrame, top: int, least: int = 10, absorbed: int = 50, text_col: str = "text", lang_col: str = "lang",
    budget: int = SUBTREE_SUFFIXES,
) -> DataFrame:
    """Each language's ``top`` phrases of two or three words that stand together more often than their parts
    would by chance.

    A phrase must occur ``a`` >= ``least`` times. It is cut in two, into parts that occur ``l`` and ``r``
    times, and scored by a million times a * a / (l * r), rounded down; the cut with the lowest score counts,
    the first of equals. A pair of words is left out where a phrase of three that contains it occurs at least
    ``absorbed`` percent as often. ``n`` is the language's number of words. Null languages count as ``und``;
    null and empty texts have no words. A subtree has at most ``budget`` suffixes, unless they share two words."""
    texts = df.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(count_words(texts), "words")
    frequent = words.where(F.col("n") >= least)
    slots = dict(frequent.groupBy((_word_hash() % SLOTS).alias("slot")).agg(F.sum("n")).collect())  # at most SLOTS
    suffixes = truncated_suffixes(texts, frequent_bits(frequent), *group_prefixes(slots, budget))
    phrases = stored(count_phrases(suffixes, least), "phrases")

    all_pairs, triples = phrases.where(F.col("tail").isNull()).drop("tail"), phrases.where(F.col("tail").isNotNull())
    word = lambda name, n: frequent.select("lang", F.col("word").alias(name), F.col("n").alias(n))
    counted = lambda name, n: all_pairs.select("lang", F.col("head").alias(name), F.col("a").alias(n))
    second = F.substring_index("head", " ", -1)
    triples = triples.withColumns({"_1": F.substring_index("head", " ", 1), "_23": F.concat_ws(" ", second, "tail")})
    longest = (
        triples.select("lang", "a", F.explode(F.array("head", "_23")).alias("head"))
        .groupBy("lang", "head").agg(F.max("a").alias("_longer"))
    )
    pairs = all_pairs.join(longest, ["lang", "head"], "left").where(F.coalesce(100 * F.col("_longer") < absorbed * F.col("a"), F.lit(True)))
    pairs = pairs.withColumns({"_1": F.substring_index("head", " ", 1), "_2": second})
    pairs = join_checked(join_checked(pairs, word("_1", "l"), ["lang", "_1"], "inner"), word("_2", "r"), ["lang", "_2"], "inner")
    pairs = pairs.select("lang", F.col("head").alias("phrase"), "a", "l", "r", _score(F.col("l"), F.col("r")).alias("score"))

    for side, name, n in ((word, "_1", "_l1"), (counted, "_23", "_r1"), (counted, "head", "_l2"), (word, "tail", "_r2")):
        triples = join_checked(triples, side(name, n), ["lang", name], "inner")
    early, late = _score(F.col("_l1"), F.col("_r1")), _score(F.col("_l2"), F.col("_r2"))
    triples = triples.withColumns({"_early": early, "_late": late})
    chosen = lambda a, b: F.when(F.col("_early") <= F.col("_late"), F.col(a)).otherwise(F.col(b))
    triples = triples.select(
        "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a",
        chosen("_l1", "_l2").alias("l"), chosen("_r1", "_r2").alias("r"), chosen("_early", "_late").alias("score"),
    )

    # The best of each share of a language's phrases first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = pairs.unionByName(triples).withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))  # a row for each language
    return join_checked(best, totals, ["lang"], "inner").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
