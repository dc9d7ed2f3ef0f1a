"""Packing documents into as few fixed-length training sequences as possible.

Documents are tokenized and cut into pieces that fit a sequence. Which lengths share a sequence is
decided on the histogram of piece lengths: a linear program over configurations (sets of lengths that
fit) is solved by multiplicative weights, which price each length by how much of it is left and find the
most valuable configuration by a knapsack dynamic program. Rounding gives whole sequences; the few pieces
left over go where they fit best. Only the histogram reaches the driver, whatever the number of pieces.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.bpe import BytePairCodec, Tokenizer
from eventide.llm.common import with_text_columns

#: Pieces of one length that are numbered together in a task.
NUMBERED_TOGETHER = 50_000


class ByteLevelCodec(BytePairCodec):
    """The codec for byte-level files whose ids are in merge order, with unseen pieces of text encoded by
    tiktoken: the same ids, sooner."""

    def __init__(self, content: str):
        super().__init__(content)
        if self.folded or self.ends:
            raise ValueError("this tokenizer file isn't plain byte-level BPE")
        ranks = {bytes(map(self.to_bytes.__getitem__, token)): number for token, number in self.ids.items()}
        self.quick = tiktoken.Encoding(
            "pieces", pat_str=self.words.pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def _encode(self, piece: str) -> bytes:
        return array("i", self.quick(piece)).tobytes()


def token_pieces(
    df: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = 1024, text_col: str = "text"
) -> DataFrame:
    """One row for each piece of each document's ids, ``end_id`` included at the end.

    Adds ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``tokens`` (the ids
    as little-endian unsigned 32-bit integers) to the other columns; the text goes. Only documents of more
    than ``capacity`` ids are cut; their first piece takes what whole pieces leave over. Null and empty
    texts have just the end id.
    """

    def make():
        codec = ByteLevelCodec(tokenizer.content)

        def compute(texts):
            rows = []
            for text in texts:
                ids = np.append(codec.encode(text), np.int32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows.append(
                    [
                        {"piece": i, "start": a, "length": b - a, "tokens": ids[a:b].tobytes()}
                        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
                    ]
                )
            kind = pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "tokens": pa.binary()})
            return [pa.array(rows, pa.list_(kind))]

        return compute

    added = ["piece", "start", "length", "tokens"]
    others = [c for c in df.columns if c.lower() not in added and c != text_col]
    struct = "array<struct<piece: int, start: bigint, length: bigint, tokens: binary>>"
    found = with_text_columns(df.select(*others, text_col), text_col, f"cut_pieces {struct}", make)
    return found.select(*others, F.inline("cut_pieces"))


def best_configurations(prices: np.ndarray, lengths: np.ndarray, capacity: int, wanted: np.ndarray) -> list[np.ndarray]:
    """The most valuable sets of lengths that fit: one overall, and one holding each wanted length.

    A knapsack dynamic program over the filled length; ``prices`` are per entry of ``lengths``."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = np.searchsorted(lengths, room, "right")
        worth = prices[:fitting] + value[room - lengths[:fitting]]
        choice[room] = best = worth.argmax()
        value[room] = worth[best]
    found = []
    for first in [-1, *wanted]:
        items = [first] if first >= 0 else []
        room = capacity - (lengths[first] if first >= 0 else 0)
        while choice[room] >= 0:
            items.append(choice[room])
            room -= lengths[choice[room]]
        found.append(np.array(items))
    return found


def solve_configurations(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 600, at_once: int = 24, step: float = 0.3
) -> dict[tuple[int, ...], float]:
    """An approximate solution of the configuration program: how many sequences of each configuration
    (sorted positions in ``lengths``) cover the counts. Lengths whose share left is larger grow dearer."""
    left, solution = counts.astype(float), {}
    for _ in range(rounds):
        share = left / counts
        open_lengths = np.flatnonzero(share > 1e-3)
        if not len(open_lengths):
            break
        sizes = lengths[open_lengths]
        prices = sizes / capacity * np.exp((share[open_lengths] - share[open_lengths].mean()))
        wanted = np.argsort(-(share[open_lengths] * sizes), kind="stable")[:at_once]
        for items in best_configurations(prices, sizes, capacity, wanted):
            used, times = np.unique(open_lengths[items], return_counts=True)
            amount = step * (left[used] / times).min()
            left[used] -= amount * times
            name = tuple(np.repeat(used, times).tolist())
            solution[name] = solution.get(name, 0.0) + amount
    return solution


def cover_evenly(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 400, step: float = 0.1
) -> dict[tuple[int, ...], float]:
    """Another approximate solution, closer to the best one where there are few lengths. Every round adds the
    most valuable configuration, and a length's weight falls exponentially with how far it is covered; in the
    end all amounts are scaled to cover the counts once."""
    covered, solution = np.zeros(len(lengths)), {}
    for _ in range(rounds):
        prices = np.exp((covered.min() - covered) / step) * (counts.min() / counts)
        (items,) = best_configurations(prices, lengths, capacity, np.array([], np.int64))
        used, times = np.unique(items, return_counts=True)
        amount = step / 2 * (counts[used] / times).min()
        covered[used] += amount * times / counts[used]
        name = tuple(np.repeat(used, times).tolist())
        solution[name] = solution.get(name, 0.0) + amount
    scale = covered.min() or covered.max()
    return {name: amount / scale for name, amount in solution.items()}


def round_solution(
    solution: dict[tuple[int, ...], float],
    lengths: np.ndarray,
    counts: np.ndarray,
    capacity: int,
    share: float,
    only_full: bool = False,
) -> list[tuple[list[int], int]]:
    """Whole sequences from ``share`` of the solution's configurations, or just of those that fill a sequence,
    and the rest placed longest first: the longest length that still fits joins a sequence until none does,
    and as many alike are made as the counts allow. That uses up a length each time, or nearly, so the plan's
    size is bounded."""
    left, plan = counts.copy(), []
    for name, amount in sorted(solution.items(), key=lambda x: (-x[1], x[0])):
        used, times = np.unique(name, return_counts=True)
        number = int(min(amount * share, (left[used] // times).min()))
        if number and (not only_full or lengths[list(name)].sum() == capacity):
            left[used] -= number * times
            plan.append((lengths[list(name)].tolist(), number))
    while left.any():
        room, items, spare = capacity, [], left.copy()
        while len(fitting := np.flatnonzero(spare[: np.searchsorted(lengths, room, "right")])):
            items.append(int(fitting[-1]))
            spare[items[-1]] -= 1
            room -= lengths[items[-1]]
        used, times = np.unique(items, return_counts=True)
        number = int((left[used] // times).min())
        left[used] -= number * times
        plan.append((lengths[items].tolist(), number))
    return plan


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Whole sequences for the histogram ``counts`` of piece lengths: (lengths in order, how many). Of two
    solutions and several ways to round them, those with the fewest sequences."""
    if not counts:
        return []
    lengths = np.array(sorted(counts), np.int64)
    numbers = np.array([counts[n] for n in lengths.tolist()], np.int64)
    solution, even = solve_configurations(lengths, numbers, capacity), cover_evenly(lengths, numbers, capacity)
    plans = [round_solution(even, lengths, numbers, capacity, share) for share in (1, 0.95)]
    for share in (1, 0.95, 0.9, 0.8, 0.6, 0.4, 0.2):
        plans.append(round_solution(solution, lengths, numbers, capacity, share, only_full=True))
    return min(plans, key=lambda plan: sum(number for _, number in plan))


def pack(df: DataFrame, keys: list[str], capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place among sequences of ``capacity`` tokens.

    Sequences are filled without gaps from offset 0. Lengths are 1 to ``capacity``; ``keys`` tell rows
    apart. ``df`` is read three times, so it should be a stored table. Columns named like the added ones
    are replaced.
    """
    df = df.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in df.groupBy(length_col).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    # Each length's places: how many, in which sequence the first one is, and where in it.
    places: dict[int, list[tuple[int, int, int]]] = {n: [] for n in counts}
    sequences = 0
    for lengths, number in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places[length].append((number, sequences, offset))
            offset += length
        sequences += number
    table = {}
    for length, rows in places.items():
        number, first, offset = np.array(rows, np.int64).T
        table[length] = (np.cumsum(number) - number, first, offset)

    # Pieces of a length are numbered in groups of limited size, one group's numbers after another's.
    groups = F.lit(1)
    if many := {n: -(-c // NUMBERED_TOGETHER) for n, c in counts.items() if c > NUMBERED_TOGETHER}:
        known = F.create_map(*[F.lit(x) for pair in many.items() for x in pair])
        groups = F.coalesce(known[F.col(length_col)], F.lit(1))
    grouped = df.withColumn("pack_group", F.pmod(F.xxhash64(*keys), groups).cast("int"))
    begin, total = {}, dict.fromkeys(counts, 0)
    if many:
        sizes = grouped.where(F.col(length_col).isin(list(many))).groupBy(length_col, "pack_group").count()
        for length, group, number in sorted(map(tuple, sizes.collect())):
            begin[length, group] = total[length]
            total[length] += number
    numbered = grouped.withColumn(
        "pack_number", F.row_number().over(Window.partitionBy(length_col, "pack_group").orderBy(*keys)) - 1
    )
    names = df.columns
    schema = StructType([*df.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, group = batch[length_col].to_numpy(), batch["pack_group"].to_numpy()
            number = batch["pack_number"].to_numpy().astype(np.int64)
            sequence, offset = np.zeros((2, len(length)), np.int64)
            codes = length * (1 << 32) + group
            for code in np.unique(codes):
                rows = codes == code
                size, part = int(code >> 32), int(code & 0xFFFFFFFF)
                starts, firsts, offsets = table[size]
                nth = number[rows] + begin.get((size, part), 0)
                at = np.searchsorted(starts, nth, "right") - 1
                sequence[rows], offset[rows] = firsts[at] + nth - starts[at], offsets[at]
            columns = [*(batch[c] for c in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, schema)
