"""Text quality classifier: supervised subword embeddings.

A word's vector is the mean of learned vectors of its hashed whole form and character n-grams; a
document's vector is the mean of its words' vectors; a softmax over two classes gives the probability
of good quality. A word that repeats the one before it counts as one extra, special word, so that
repetition can be learned whatever the words are.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import with_text_columns

REPEAT = "\x00repeat"
GRAMS = (2, 3, 4)
PRIME = np.uint64(1099511628211)

#: Words remembered by a task; beyond that it starts afresh, which bounds its memory.
CACHED_WORDS = 500_000

#: Longest word that is hashed as a whole; the rest of a longer one is hashed as further words.
LONGEST_WORD = 200


def words_of(text: str) -> list[str]:
    """White-space separated words, with one REPEAT for every word equal to its predecessor."""
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words + [REPEAT] * repeats


def hashed_features(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of every word's features, word after word, and how many each word has: one for the
    word and one for each n-gram of the word between boundary marks."""
    marked = [f"<{w}>" for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    left = (starts + lengths)[word] - np.arange(len(codes))  # characters from here to the word's end
    powers = np.cumprod(np.full(LONGEST_WORD + 2, PRIME), dtype=np.uint64)
    whole = np.add.reduceat((codes + np.uint64(1)) * powers[np.arange(len(codes)) - starts[word]], starts)
    hashes, owners = [whole], [np.arange(len(words))]
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        rolling = rolling * PRIME + np.concatenate([codes[n - 1 :], np.zeros(n - 1, np.uint64)]) + np.uint64(n)
        if n in GRAMS:
            inside = left >= n
            hashes.append(rolling[inside])
            owners.append(word[inside])
    values, owner = np.concatenate(hashes), np.concatenate(owners)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return (values % np.uint64(buckets)).astype(np.int64)[np.argsort(owner, kind="stable")], np.bincount(
        owner, minlength=len(words)
    )


def word_means(words: list[str], table: np.ndarray) -> np.ndarray:
    """Mean, for each word, of its features' rows of ``table``."""
    features, counts = hashed_features(words, len(table))
    return np.add.reduceat(table[features], np.cumsum(counts) - counts, axis=0) / counts.reshape(
        -1, *[1] * (table.ndim - 1)
    )


@dataclass(frozen=True)
class QualityModel:
    """``logits`` holds, for every bucket, its embedding times the softmax weights (class 1 less class 0);
    as averages are linear, that is all a prediction needs. ``bias`` is added to a document's mean."""

    logits: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to probabilities that remembers words it has seen."""
        known: dict[str, float] = {}

        def score(texts: list[str | None]) -> np.ndarray:
            bags = [words_of(t or "") for t in texts]
            fresh = list({w for bag in bags for w in bag if w not in known})
            if len(known) + len(fresh) > CACHED_WORDS:
                known.clear()
                fresh = list({w for bag in bags for w in bag})
            for i in range(0, len(fresh), 50_000):
                part = fresh[i : i + 50_000]
                known.update(zip(part, word_means(part, self.logits).tolist()))
            means = [sum(map(known.__getitem__, bag)) / len(bag) if bag else 0.0 for bag in bags]
            return 1 / (1 + np.exp(-np.clip(np.array(means) + self.bias, -500, 500)))

        return score


def train(
    texts: list[str], labels: list[int], buckets: int = 1 << 18, size: int = 8, epochs: int = 6, rate: float = 2.0
) -> QualityModel:
    """Stochastic gradient descent on the softmax loss, one document at a time, in numpy. The result
    depends only on the texts, labels and their order. With no text, or one class only, every document
    gets the share of label 1 (0.5 without texts)."""
    labels = [int(y) for y in labels]
    prior = (sum(labels) + 0.5) / (len(labels) + 1)
    bias = np.array([np.log(1 - prior), np.log(prior)])
    draw = np.random.default_rng(1)
    table = draw.normal(0, 0.1, (buckets, size)).astype(np.float32)
    weights = np.zeros((2, size), np.float32)
    documents = []
    for text in texts if 0 < sum(labels) < len(labels) else []:
        bag, uses = np.unique(np.array(words_of(text), dtype=object), return_counts=True)
        if len(bag):
            features, counts = hashed_features(list(bag), buckets)
            distinct, place = np.unique(features, return_inverse=True)
            shares = np.bincount(place, np.repeat(uses / counts, counts)) / uses.sum()
            documents.append((distinct, shares.astype(np.float32)))
        else:
            documents.append((np.zeros(0, np.int64), np.zeros(0, np.float32)))
    steps = epochs * len(documents)
    for epoch in range(epochs):
        for i, d in enumerate(draw.permutation(len(documents))):
            features, shares = documents[d]
            vector = shares @ table[features]
            scores = weights @ vector + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[d]] -= 1
            step = rate * (1 - (epoch * len(documents) + i) / steps)
            # A document spreads over many features, so each moves by its share scaled up to the norm.
            change = (error @ weights).astype(np.float32) * np.float32(step / max(shares @ shares, 1e-6) ** 0.5)
            weights -= np.outer(error, vector).astype(np.float32) * np.float32(step)
            bias = bias - 0.02 * step * error
            table[features] -= shares[:, None] * change
    return QualityModel(table @ (weights[1] - weights[0]), float(bias[1] - bias[0]))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 2500,
    longest_text: int = 30_000,
) -> QualityModel:
    """Train on a bounded sample: about ``sample_rows`` labelled documents, chosen by a hash of their key,
    of at most ``longest_text`` characters. Null labels don't count. Only the sample reaches the driver."""
    known = labels.where(F.col(label_col).isNotNull()).select(key, F.col(label_col).cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    position = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)
    rows = (
        documents.select(key, F.col(text_col).alias("text"))
        .where((position < share) & (F.length("text") <= longest_text))
        .join(known.where(position < share), key)
        .select(key, "text", "label")
        .collect()
    )
    rows.sort(key=lambda r: (r[key], r["text"], r["label"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_quality(
    df: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 from the whole text, and ``predicted``, 1 where the score
    reaches ``threshold``, else 0. Null and empty texts get the score of a text without evidence, the
    model's bias. Columns of those names are replaced."""

    def make():
        score = model.scorer()

        def compute(texts):
            scores = score(texts)
            return [pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32), pa.int32())]

        return compute

    return with_text_columns(df, text_col, "score double, predicted int", make)
