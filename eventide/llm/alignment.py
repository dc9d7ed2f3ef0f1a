"""Which tokens of two tokenizers cover the same text, and how often each pair of tokens meets in a corpus.

Both token sequences end at the same byte now and then. A long stretch is divided at such a shared cut near
its middle, and both halves are divided in the same way; what has no shared cut inside is a group. The tokens
of a group on either side are linked to each other.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bpe import BYTE_LEVEL_WORDS, byte_symbols
from eventide.llm.common import BROADCAST_ROWS, stored, with_text_columns

#: A group with more links than this is counted by its distinct ids instead of link by link.
LISTED_LINKS = 10_000

#: Characters of text that are linked at a time: their token ends fit in a processor's cache.
LINKED_TOGETHER = 200_000

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a: int, b: int, times: bigint>>"


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray, texts_a: np.ndarray, texts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first token of each group on either side, in text order.

    ``ends_a`` and ``ends_b`` tell at which byte each token ends, counted through all texts; ``texts_a`` and
    ``texts_b`` where each text's tokens begin, and the number of tokens. All stretches of all texts are
    divided at the same time: each tries the token ends from its middle outwards until the other side, searched
    by bisection, has the same end. A stretch that has tried all is a group."""
    filled = texts_a[1:] > texts_a[:-1]
    open_ = np.stack([texts_a[:-1][filled], texts_a[1:][filled], texts_b[:-1][filled], texts_b[1:][filled], np.zeros(filled.sum(), np.int64)])
    found = []
    while open_.shape[1]:
        done = open_[4] >= open_[1] - open_[0] - 1
        # Of n tokens the n - 1 inner ends are tried: the middle one, one on, one back, two on, ...
        found.append(open_[::2, done][:2])
        first_a, last_a, first_b, last_b, tried = open_ = open_[:, ~done]
        at = (first_a + last_a) // 2 + np.where(tried % 2 == (last_a - first_a) % 2, 1, -1) * ((tried + 1) // 2)
        other = np.searchsorted(ends_b, ends_a[at - 1])
        cut = ends_b[other] == ends_a[at - 1]
        a, b = at[cut], other[cut] + 1
        fresh = np.zeros(len(a), np.int64)
        open_[4] += 1
        open_ = np.concatenate([
            open_[:, ~cut], np.stack([first_a[cut], a, first_b[cut], b, fresh]), np.stack([a, last_a[cut], b, last_b[cut], fresh])
        ], axis=1)
    firsts = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return tuple(firsts[:, np.argsort(firsts[0])])


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        stated = json.loads(byte_level)
        vocabulary, special = stated["model"]["vocab"], {t["content"] for t in stated["added_tokens"]}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in stated["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of a byte-level tokenizer must follow its merges")
        of_symbol = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(map(of_symbol.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        # Without special tokens, their strings in a text are ordinary text.
        self.a = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.size_a, self.size_b = max(vocabulary.values()) + 1, len(names)
        self.lengths_a = np.zeros(self.size_a, np.int64)
        self.lengths_a[list(ranks.values())] = list(map(len, ranks))
        self.lengths_b = np.array(list(map(len, self.bytes_b)))
        # An id's digits with what follows it: in A a comma or bar, in B a comma, semicolon or nothing.
        self.spelled = pa.array(
            [f"{i}{mark}" for i in range(self.size_a) for mark in ",|"] + [f"{i}{mark}" for i in range(self.size_b) for mark in (",", ";", "")]
        )

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a space and the text by A, which spells any text, and by B; none if B doesn't spell it exactly."""
        if not text:
            return [], []
        b = self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != f" {text}".encode():
            return [], []
        return self.a.encode_ordinary(" " + text), b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ALIGNED for each text."""
        parts, begin, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= LINKED_TOGETHER or end == len(texts):
                parts.append(self._align(texts[begin:end]))
                begin, size = end, 0
        return [pa.concat_arrays(column) for column in zip(*parts)]

    def _align(self, texts: list[str | None]) -> list[pa.Array]:
        ids = [self.encode(t) for t in texts]
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64) for side in (0, 1))
        texts_a, texts_b = (np.array([0, *accumulate(len(x[side]) for x in ids)]) for side in (0, 1))
        first_a, first_b = shared_groups(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]), texts_a, texts_b)
        sizes_a, sizes_b = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))
        text = np.searchsorted(texts_a, first_a, side="right") - 1  # of each group
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, text, sizes_a * sizes_b)
        numbers = [np.diff(texts_a), np.diff(texts_b), np.bincount(text, minlength=len(texts)), n_links]
        groups = self._spell(a, b, first_a, first_b, sizes_a, sizes_b, texts_a, texts_b)
        return [*map(pa.array, numbers), groups, self._links(a, b, first_a, first_b, sizes_a, sizes_b, text, len(texts))]

    def _spell(self, a, b, first_a, first_b, sizes_a, sizes_b, texts_a, texts_b) -> pa.Array:
        """The groups of each text, as a1,a2|b1;a3|b2,b3."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[first_a + sizes_a - 1] = 1
        last_b[first_b + sizes_b - 1] = 1
        last_b[texts_b[1:][np.diff(texts_b) > 0] - 1] = 2
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(first_b, sizes_a)] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(first_a + sizes_a, sizes_b)] = 2 * self.size_a + 3 * b + last_b
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(texts_a + texts_b, pa.int32()), self.spelled.take(pa.array(order))), "")

    def _links(self, a, b, first_a, first_b, sizes_a, sizes_b, text, texts) -> pa.Array:
        """Each text's distinct links and how often they occur."""
        listed = sizes_a * sizes_b <= LISTED_LINKS
        of_group = np.where(listed, sizes_a * sizes_b, 0)
        group = np.repeat(np.arange(len(text)), of_group)
        place = np.arange(len(group)) - np.repeat(np.cumsum(of_group) - of_group, of_group)
        key = lambda text, a, b: (text * self.size_a + a) * self.size_b + b
        codes, times = np.unique(
            key(text[group], a[first_a[group] + place // sizes_b[group]], b[first_b[group] + place % sizes_b[group]]), return_counts=True
        )
        if not listed.all():
            parts = [(codes, times)]
            for g in np.flatnonzero(~listed):
                (ids_a, n_a), (ids_b, n_b) = (
                    np.unique(ids[first[g] : first[g] + size[g]], return_counts=True) for ids, first, size in ((a, first_a, sizes_a), (b, first_b, sizes_b))
                )
                parts.append((key(text[g], ids_a[:, None], ids_b).ravel(), np.outer(n_a, n_b).ravel()))
            codes, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            times = np.zeros(len(codes), np.int64)
            np.add.at(times, where, np.concatenate([p[1] for p in parts]))
        pairs = codes % (self.size_a * self.size_b)
        items = pa.StructArray.from_arrays(
            [pa.array(pairs // self.size_b, pa.int32()), pa.array(pairs % self.size_b, pa.int32()), pa.array(times)], ["a", "b", "times"]
        )
        ends = np.searchsorted(codes, np.arange(texts + 1) * self.size_a * self.size_b)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of a byte-level tokenizer file (A) and of a sentencepiece model (B), sent to tasks."""

    byte_level: str
    pieces: bytes

    @staticmethod
    def read(byte_level: str, pieces: str) -> TokenizerPair:
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            return TokenizerPair(a.read(), b.read())

    def aligner(self) -> Aligner:
        return Aligner(self.byte_level, self.pieces)


def align_tokens(df: DataFrame, pair: TokenizerPair, text_col: str = "text") -> DataFrame:
    """Encode a space and each whole text with both tokenizers and add:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links between token occurrences
    * ``groups``: the ids group by group, as ``a1,a2|b1;a3|b2,b3``
    * ``links``: each linked pair of ids and how many links of the text it stands for

    Null and empty texts, and texts that either tokenizer doesn't spell out exactly, have no tokens: zeros,
    an empty text and an empty array. Columns of the same names are replaced."""
    return with_text_columns(df, text_col, ALIGNED, lambda: pair.aligner().align)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids (``a``, ``b``): ``texts``, the number of rows that hold it, and ``best``,
    whether no other partner of ``a`` has more."""
    counts = aligned.select(F.explode("links").alias("_link")).groupBy("_link.a", "_link.b").agg(F.count("*").alias("texts"))
    counts = stored(counts, "link-counts")
    most = counts.groupBy("a").agg(F.max("texts").alias("_most"))
    return counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("_most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Judge each row's links by the whole corpus: ``n_best``, its links whose pair is the commonest of its A
    id (ties included), and ``count_sum``, the sum of the numbers of rows that hold each link's pair. Both
    replace ``links``; rows without links have zeros.

    The pairs that most rows hold are broadcast, at most BROADCAST_ROWS of them. Links of the others, none of
    which can crowd a task, are joined with a shuffle."""
    numbered = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(link_counts(numbered), "weighed-links")
    common = stored(counts.orderBy(F.desc("texts"), "a", "b").limit(BROADCAST_ROWS), "common-links")
    links = numbered.select("_row", F.inline("links"))
    rare = links.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti")
    parts = [
        part.groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("texts")).alias("count_sum"),
        )
        for part in (links.join(F.broadcast(common), ["a", "b"]), rare.join(counts, ["a", "b"]))
    ]
    sums = parts[0].unionByName(parts[1]).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = [c for c in numbered.columns if c.lower() not in ("links", "n_best", "count_sum")]
    return numbered.select(kept).join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
