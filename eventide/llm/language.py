"""Language identification by compression.

Each known language gets a zstandard raw-content dictionary made of its commonest words. A text belongs
to the language whose dictionary makes its words smallest; when the two smallest sizes are nearly equal,
the text is undecided.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import with_text_columns

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
WORDS = re.compile(r"[^\W\d_]+")

#: Below this many bytes a text is compressed as several copies of itself: zstandard stores a small block
#: raw unless it shrinks by a margin, and the extra copies cost next to nothing.
SHORT, COPIES = 1000, 4

#: Score under which a language is not accepted: the two best sizes differ by about a thousandth.
UNDECIDED = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionaries by language.

    ``block`` bytes are compressed at a time, so that a long text is still explained by the dictionaries
    rather than by its own beginning. ``narrow`` is the relative margin between the two smallest sizes at
    which the score is 0.5.
    """

    dictionaries: dict[str, bytes]
    block: int = 4096
    narrow: float = 0.01
    compressors: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "compressors": []}

    def _compressors(self) -> list:
        for language, content in sorted(self.dictionaries.items())[len(self.compressors) :]:
            setting = zstandard.ZstdCompressionParameters.from_level(
                5, min_match=3, dict_size=len(content), source_size=self.block, write_content_size=False
            )
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=setting)
            self.compressors.append((language, zstandard.ZstdCompressor(dict_data=data, compression_params=setting)))
        return self.compressors

    def sizes(self, text: str) -> dict[str, int]:
        """Compressed bytes, for each language, of the text's distinct words in lower case. Repetition,
        capitals, digits and symbols say nothing about the language."""
        raw = " ".join(dict.fromkeys(WORDS.findall(text.lower()))).encode("utf-8", "replace")
        if len(raw) < SHORT:
            raw *= COPIES
        blocks = [raw[i : i + self.block] for i in range(0, len(raw), self.block)]
        return {name: sum(len(c.compress(b)) for b in blocks) for name, c in self._compressors()}

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score. The score is 0 to 1 and grows with the margin over the runner-up; equal
        sizes give 0 and the language that sorts first. Null texts, and texts without a letter, are
        ``und`` with score 0."""
        if text is None or not LETTER.search(text) or not self.dictionaries:
            return UNDETERMINED, 0.0
        ranked = sorted((size, name) for name, size in self.sizes(text).items())
        if len(ranked) == 1:
            return ranked[0][1], 1.0
        margin = (ranked[1][0] - ranked[0][0]) / ranked[0][0]
        return ranked[0][1], margin / (margin + self.narrow)


def _spread_words(rows: DataFrame, length: int, texts: int = 10) -> DataFrame:
    """``lang`` and ``words``: of each language's ``texts`` texts with the smallest hashes, words drawn from the
    whole text (always the same ones), in at most ``length`` characters."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    chosen = rows.where(F.col("text").rlike(r"\p{L}")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts)

    def spread(text: str) -> str:
        words = WORDS.findall(text)
        count = min(len(words), 1 + len(words) * length // len(text))
        return " ".join(random.Random(0).sample(words, count))[:length]

    return with_text_columns(chosen, "text", "words string", lambda: lambda found: [pa.array(map(spread, found), pa.string())])


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_bytes: int = 600_000,
    dictionary_bytes: int = 40_000,
) -> LanguageModel:
    """Build the dictionaries from about ``sample_bytes`` of text for every language of ``labelled``.

    The sample is the texts with the smallest hashes, so it doesn't depend on the order of rows; texts
    longer than a tenth of it are left out of it, unless a language would get no words without them: then
    words from all over its texts are taken. Rows without text or language don't count. Only the sample
    reaches the driver. The commonest words come last in a dictionary, where they are cheapest.
    """
    longest = sample_bytes // 10
    given = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.octet_length("text") > 0)
    )
    size = F.octet_length("text")
    short_bytes = F.coalesce(F.sum(F.when(size <= longest, size)), F.lit(0))
    totals = {r["lang"]: r["n"] for r in given.groupBy("lang").agg(short_bytes.alias("n")).collect()}
    if not totals:
        return LanguageModel({})
    rows = given.where(size <= longest)
    position = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, sample_bytes / max(n, 1)))])
    words: dict[str, Counter] = {k: Counter() for k in sorted(totals)}
    for row in rows.where(position < share[F.col("lang")]).distinct().collect():
        words[row["lang"]].update(WORDS.findall(row["text"].lower()))
    if missing := [k for k, counts in words.items() if not counts]:
        for row in _spread_words(given.where(F.col("lang").isin(missing)), longest).collect():
            words[row["lang"]].update(WORDS.findall(row["words"].lower()))
    dictionaries = {}
    for language, counts in words.items():
        content = " ".join(sorted(counts, key=lambda w: (counts[w], w))).encode("utf-8", "replace")
        if content:
            dictionaries[language] = content[-dictionary_bytes:] + b" "
    return LanguageModel(dictionaries)


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (see :meth:`LanguageModel.predict`), computed from whole texts.
    Columns of those names are replaced."""

    def make():
        def compute(texts):
            found = [model.predict(t) for t in texts]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return compute

    return with_text_columns(df, text_col, "lang_pred string, score double", make)
