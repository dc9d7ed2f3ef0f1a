"""Byte-pair encoding and decoding with a public tokenizer file, by forced-boundary splitting.

Two neighbouring bytes that stand next to each other in no vocabulary token can never be merged, so the
text is certainly cut between them. The fragments between such cuts are encoded independently and their
ids put end to end.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventide.llm.common import with_columns, with_text_columns

#: Words of byte-level tokenizers that don't name their own pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of text that a task remembers in each of two generations, which bounds its memory.
CACHED = 400_000

#: Fragments of more symbols are merged with a queue instead of by scanning.
SCANNED = 60

#: Rank of neighbours that can't be merged.
NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it is
    printable Latin-1, else the next free character from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in printable)
    shown = {b: 256 + i for i, b in enumerate(hidden)}
    return [chr(shown.get(b, b)) for b in range(256)]


class Pieces(dict):
    """Encoded ids (packed 32-bit integers) by piece of text, computed on first use. When it is full, the
    pieces not used since it was last full are forgotten."""

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        ids = self[piece] = self.encode(piece) if ids is None else ids
        return ids


class BytePairCodec:
    """Encoder and decoder of one tokenizer file; equal to the tokenizers library without special tokens
    added. Special tokens' own strings in a text become their ids."""

    def __init__(self, content: str):
        stated = json.loads(content)
        model, normalizer, splitter = stated["model"], stated["normalizer"], stated["pre_tokenizer"]
        steps = normalizer["normalizers"] if normalizer else []
        if model["type"] != "BPE" or any(s["type"] not in ("NFC", "Replace", "Lowercase") for s in steps):
            raise ValueError("only byte-level BPE files, plain or in lower case, are supported")
        self.folded = bool(steps)
        patterns = [s["pattern"]["Regex"] for s in splitter.get("pretokenizers", []) if s["type"] == "Split"]
        self.words = regex.compile((patterns or [BYTE_LEVEL_WORDS])[0].replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}"))
        self.ends = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.special_strings = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        vocabulary = model["vocab"]
        self.ids = vocabulary
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.joined = stated["decoder"] is None
        self.to_bytes = {c: b for b, c in enumerate(self.symbols)}
        # Neighbours inside tokens; a word's last symbol carries the end mark.
        self.neighbours = set()
        for token in vocabulary:
            parts = self._parts(token)
            self.neighbours.update(zip(parts, parts[1:]))
        self.fragments: dict[tuple[str, ...], list[int]] = {}
        self.inner, self.first = Pieces(self._inner), Pieces(self._encode)

    def _parts(self, token: str) -> list[str]:
        ends = self.ends and token.endswith(self.ends) and len(token) > len(self.ends)
        parts = list(token[: -len(self.ends)] if ends else token)
        return [*parts[:-1], parts[-1] + self.ends] if ends else parts

    def _merge(self, parts: list[str]) -> list[str]:
        """Merge the neighbours of lowest rank, leftmost first, until none can be merged."""
        if len(parts) > SCANNED:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at] = merged = parts[at] + parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], merged), NEVER)
            if at < len(ranks):
                ranks[at] = rank((merged, parts[at + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same for long fragments: a queue of mergeable neighbours over a linked list."""
        ranks, size = self.ranks, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= size or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (parts[a], parts[b]) in ranks:
                    heapq.heappush(queue, (ranks[parts[a], parts[b]], a, parts[a], parts[b]))
        return [p for p in parts if p]

    def _word(self, word: str) -> list[int]:
        """Cut a word where no token can reach across, and encode the fragments."""
        parts = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        parts[-1] += self.ends
        near = self.neighbours
        cuts = [i for i, pair in enumerate(zip(parts, parts[1:]), 1) if pair not in near]
        ids: list[int] = []
        for begin, end in zip([0, *cuts], [*cuts, len(parts)]):
            fragment = tuple(parts[begin:end])
            known = self.fragments.get(fragment)
            if known is None:
                known = [self.ids[p] for p in self._merge(parts[begin:end])]
                if end - begin <= SCANNED:
                    if len(self.fragments) >= CACHED:
                        self.fragments.clear()
                    self.fragments[fragment] = known
            ids += known
        return ids

    def _encode(self, piece: str) -> bytes:
        if self.folded:
            piece = unicodedata.normalize("NFC", piece)
            # One character at a time: a final sigma is lowered like any other.
            piece = "".join(map(str.lower, piece)) if "Σ" in piece else piece.lower()
        return array("i", [i for w in self.words.findall(piece) for i in self._word(w)]).tobytes()

    def _inner(self, piece: str) -> bytes:
        return self._encode(piece if self.folded else " " + piece)

    def _plain(self, text: str) -> bytes:
        """Encode text without special tokens. A word never begins before a single space and ends after
        it, so spaces cut the text into pieces that are encoded once each."""
        if not self.folded and regex.search(r"\s\s", text):
            return b"".join(map(self.first.__getitem__, self.words.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([self.first[first], *map(self.inner.__getitem__, rest)])

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for a null text."""
        if not text:
            return np.zeros(0, np.int32)
        if not any(s in text for s in self.special):
            return np.frombuffer(self._plain(text), np.int32)
        found, begin = [], 0
        for match in self.special_strings.finditer(text):
            found += [self._plain(text[begin : match.start()]), np.int32(self.special[match[0]]).tobytes()]
            begin = match.end()
        return np.frombuffer(b"".join([*found, self._plain(text[begin:])]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The ids' text, special tokens included. Files without a decoder give the tokens as they stand,
        joined by spaces."""
        tokens = map(self.tokens.__getitem__, ids.tolist())
        if self.joined:
            return " ".join(tokens)
        raw = b"".join(
            t.encode() if t in self.special else bytes(map(self.to_bytes.__getitem__, t)) for t in tokens
        )
        return raw.decode("utf-8", "replace")


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's content, sent to tasks, which build the codec from it."""

    content: str

    @staticmethod
    def read(path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as file:
            return Tokenizer(file.read())

    def codec(self) -> BytePairCodec:
        return BytePairCodec(self.content)


def encode_texts(df: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text; null and empty texts have none. A column of that
    name is replaced."""

    def make():
        codec = tokenizer.codec()

        def compute(texts):
            ids = [codec.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))]

        return compute

    return with_text_columns(df, text_col, "ids array<int>", make)


def decode_ids(df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's token ids; null and empty arrays give an empty text. A
    column of that name is replaced."""

    def make():
        codec = tokenizer.codec()

        def compute(ids):
            ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
            values = ids.flatten().to_numpy(zero_copy_only=False)
            return [pa.array([codec.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())]

        return compute

    return with_columns(df, ids_col, "decoded string", make)
