"""Personal data in text: exact patterns, and a semi-Markov conditional random field for what they miss.

Well-formed e-mail addresses, IPv4 addresses, card and phone numbers are found by fixed rules. Between
them, the random field scores whole candidate spans by features such as their shape and digit count, and
a dynamic program chooses the boundaries and kinds that together score best: national phone numbers,
addresses written with "at" and "dot", card numbers with unusual separators.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.common import with_text_columns

KINDS = ("email", "ip", "card", "phone")

#: (start, end, position in KINDS); code points, end exclusive.
Span = tuple[int, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Every numeric match lies inside such a stretch of digits and separators.
NUMERIC = re.compile(r"[+0-9][0-9\x20().+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SEPARATORS = str.maketrans("", "", " ().+-")

#: Longest candidate span of the random field, in tokens.
LONGEST = 16
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
WRITTEN_AT = re.compile(r"[\[({<]\s?at\s?[\])}>]|\sat\s(?=[^\n@]{1,60}\sdot\s|[a-z0-9-]+\.[a-z])", re.IGNORECASE)
#: Words that stand beside "at" in ordinary sentences, but aren't the name or the host of an address.
ORDINARY = (
    "the a an this that these those my your our his her its their all each every some any one once me you him us it them "
    "look looks looked looking is are was were be been arrive arrived arriving meet met work works worked live lives stay "
    "available online found find visit site website page shop store more here there hosted read see download sold"
).split()
#: Common endings of host names.
ENDINGS = "com org net edu gov info io de fr es uk eu".split()
#: The words of a span by what they can be in an address; "at" and "dot" stay.
ORDINARY_WORD = re.compile(rf"\b(?:{'|'.join(ORDINARY)})\b")
HOST_ENDING = re.compile(rf"(?<=dot )(?:{'|'.join(ENDINGS)})\Z|(?<=\.)(?:{'|'.join(ENDINGS)})\Z")
OTHER_WORD = re.compile(r"(?!at\b|dot\b)[a-z]+")
#: An "at" or "dot", in brackets or not, at the end and at the beginning of a line.
LINE_END_MARK = re.compile(r"(?<![A-Za-z])(?:at|dot)\s?[\])}>]?\Z", re.IGNORECASE)
LINE_START_MARK = re.compile(r"[\[({<]?\s?(?:at|dot)(?![A-Za-z])", re.IGNORECASE)
#: Characters around a possible span that are looked at as well.
CONTEXT = 60


def luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed rules: leftmost and not overlapping within a kind; a match that fails its check
    is dropped, and what it covered isn't tried again."""
    spans, done = [], 0
    for host in EMAIL_HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < host.start():
            done = host.end()
            spans.append((start, done, 0))
    for stretch in NUMERIC.finditer(text):
        begin, end = stretch.span()
        for match in IP.finditer(text, begin, end):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                spans.append((*match.span(), 1))
        for match in CARD.finditer(text, begin, end):
            digits = match[0].translate(SEPARATORS)
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*match.span(), 2))
        for match in PHONE.finditer(text, begin, end):
            if 10 <= len(match[0].translate(SEPARATORS)) <= 15:
                spans.append((*match.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def span_features(text: str, start: int, end: int) -> list[str]:
    """What the random field sees of a candidate: its whole shape and what stands around it. Between words,
    capitals and the kind and amount of white space make no difference."""
    span = text[start:end].lower()
    if re.search("[a-z]", span):
        span = " ".join(span.split())
    digits = "".join(filter(str.isdigit, span))
    words = OTHER_WORD.sub("a", HOST_ENDING.sub("E", ORDINARY_WORD.sub("W", span)))
    shape = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), words)
    before, after = text[start - 1 : start], text[end : end + 1]
    written = bool(re.search(r"\bat\b", span))
    return [
        "any",
        f"shape {shape[:60]}",
        f"digits {min(len(digits), 20)}",
        f"first {'9' if span[0].isdigit() else 'a' if span[0].isalpha() else span[0]}",
        f"before {'9' if before.isdigit() else 'a' if before.isalpha() else before.strip() or ' '}",
        f"after {'9' if after.isdigit() else 'a' if after.isalpha() else after.strip() or ' '}",
        f"check {13 < len(digits) < 20 and luhn(digits)}",
        f"at {written} dot {bool(re.search(r'[.]|dot', span[-9:]))} letters {bool(re.search('[a-z]', span))}",
        f"ordinary {written and 'W' in words} ending {words[-1] == 'E'}",
    ]


def candidates(text: str) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Number of tokens, and (first token, token after, start, end) of every span that could be personal
    data: at least seven digits and no letters, or an "at" between words. No span goes on in another line,
    except where the line breaks beside an "at" or "dot"."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    found = []
    for i, (start, _) in enumerate(tokens):
        if text[start] not in "([+" and not text[start].isalnum():
            continue
        digits, letters, written = 0, False, False
        for j in range(i, min(i + LONGEST, len(tokens))):
            a, b = tokens[j]
            token = text[a:b]
            if j > i and (breaks := text.count("\n", tokens[j - 1][1], a)):
                beside = LINE_END_MARK.search(text, start, tokens[j - 1][1]) or LINE_START_MARK.match(text, a)
                if breaks > 1 or not beside:
                    break
            digits += len(token) if token.isdigit() else 0
            written |= j > i and token.lower() == "at" and letters
            letters |= token[0].isalpha()
            if digits > 20 and not letters:
                break
            if token[-1].isalnum() and (digits >= 7 and not letters or written and token.lower() not in ("at", "dot")):
                found.append((i, j + 1, start, b))
    return len(tokens), found


class SpanModel:
    """Weights by feature: one for each kind."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}

    def scores(self, features: Iterable[str]) -> np.ndarray:
        none = np.zeros(len(KINDS))
        return sum((self.weights.get(f, none) for f in features), none)

    def best(self, text: str) -> list[Span]:
        """The set of spans with the highest total score; text outside of spans scores 0."""
        size, found = candidates(text)
        ending: dict[int, list] = {}
        for i, j, start, end in found:
            scores = self.scores(span_features(text, start, end))
            if scores.max() > 0:
                ending.setdefault(j, []).append((scores.max(), i, (start, end, int(scores.argmax()))))
        total, back = [0.0] * (size + 1), [None] * (size + 1)
        for j in range(1, size + 1) if ending else ():
            total[j] = total[j - 1]
            for score, i, span in ending.get(j, ()):
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (i, span)
        spans, j = [], size
        while j > 0 and ending:
            if back[j]:
                j, span = back[j]
                spans.append(span)
            else:
                j -= 1
        return spans[::-1]

    def learn(self, text: str, truth: list[Span], rate: float) -> None:
        """One step up the conditional log-likelihood: features of true spans less their expectation, by
        the forward and backward sums over all ways to cut the text."""
        size, found = candidates(text)
        features = [span_features(text, start, end) for _, _, start, end in found]
        scores = np.array([self.scores(f) for f in features]).reshape(-1, len(KINDS))
        weight = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.zeros(size + 1), np.zeros(size + 1)
        for j in range(1, size + 1):
            ends = [forward[i] + weight[k] for k, (i, e, _, _) in enumerate(found) if e == j]
            forward[j] = np.logaddexp.reduce([forward[j - 1], *ends])
        for i in range(size - 1, -1, -1):
            starts = [backward[e] + weight[k] for k, (s, e, _, _) in enumerate(found) if s == i]
            backward[i] = np.logaddexp.reduce([backward[i + 1], *starts])
        for k, (i, j, start, end) in enumerate(found):
            step = -np.exp(forward[i] + scores[k] + backward[j] - forward[size])
            for a, b, kind in truth:
                if (a, b) == (start, end):
                    step[kind] += 1
            for f in features[k]:
                self.weights[f] = self.weights.get(f, np.zeros(len(KINDS))) + rate * step


def training_texts(count: int, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Labelled sentences made up for training: forms of personal data that the fixed rules miss, and
    numbers and phrases that look like them but aren't. 9 stands for a digit, a for a word, w for an ordinary one."""
    draw = random.Random(seed)
    personal = {
        3: ["(999) 999-9999", "999-999-9999", "999 999 9999", "999.999.9999", "0999 9999999", "099 9999 9999", "09 99 99 99 99"],
        0: ["a at a dot com", "a.a at a dot org", "a [at] a [dot] com", "a (at) a (dot) net", "a(at)a.com", "a [at] a.org", "a_a (at) a dot com", "a at a.com", "a.a at a.org"],
        2: ["9999.9999.9999.9999", "9999  9999  9999  9999"],
    }
    other = [
        "9999-99-99", "99/99/9999", "99999999", "9999999", "999999999999", "9999999999999999", "999-9-99-999999-9", "9.99.999.9999",
        "99:99:99", "9999-99-99 99:99:99", "1.9.99", "99 999 999", "9,999,999", "99-9999999-9", "9999 9999 9999 9999", "a at a", "a at 99",
        "a at the a dot", "99999-9999", "9999999-99", "999999-999999", "9999999999", "(99) 9999", "#999999999", "9999 - 9999", "9999999.99",
        "w at w dot w w a", "a at w dot a a", "w at w dot com a", "w at a.com", "w at a.org", "a at a.a", "a at a dot a",
    ]
    syllables = ["ba", "ren", "to", "mi", "sal", "ku", "dor", "en", "vi", "lan"]

    def word() -> str:
        return "".join(draw.choices(syllables, k=draw.randint(1, 3)))

    def filled(form: str) -> str:
        parts = re.split(r"(\b[a-z]+\b|a_a|9)", re.sub(r"\bw\b", lambda _: draw.choice(ORDINARY).upper(), form))
        return "".join(str(draw.randint(0, 9)) if p == "9" else re.sub("a", lambda _: word(), p) if p in ("a", "a_a") else p for p in parts).lower()

    made = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(draw.randint(0, 4))), []
        for _ in range(draw.randint(1, 2)):
            text += draw.choice([" ", ", ", ": "]) if text else ""
            kind = draw.choice([*personal, None, None])
            item = filled(draw.choice(personal.get(kind, other)))
            if kind == 2:
                digits = re.sub("[^0-9]", "", item)
                last = next(str(d) for d in range(10) if luhn(digits[:-1] + str(d)))
                item = item[:-1] + last
            if kind is not None:
                spans.append((len(text), len(text) + len(item), kind))
            text += item + draw.choice([" ", ". ", ", "]) + " ".join(word() for _ in range(draw.randint(1, 3)))
        made.append((text, spans))
    return made


@cache
def trained_model(sentences: int = 500, epochs: int = 4) -> SpanModel:
    """The random field, trained by stochastic gradient steps; always the same one."""
    model, examples = SpanModel(), training_texts(sentences)
    for epoch in range(epochs):
        for text, truth in examples:
            model.learn(text, truth, 0.3 / (1 + epoch))
    return model


def personal_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed rules, and those with the random field's added, which never overlap them. A null
    text has none."""
    fixed = pattern_spans(text or "")
    added: list[Span] = []
    if text:
        seeds = [m.span() for pattern in (NUMERIC, WRITTEN_AT) for m in pattern.finditer(text)]
        taken = [(a, b) for a, b, _ in fixed]
        windows: list[list[int]] = []
        for start, end in sorted(seeds):
            start, end = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
            if windows and start <= windows[-1][1]:
                windows[-1][1] = max(end, windows[-1][1])
            else:
                windows.append([start, end])
        at = 0
        for start, end in windows:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            free, k = start, at
            while free < end:
                stop = min(end, taken[k][0]) if k < len(taken) else end
                if stop - free >= 7 and (NUMERIC.search(text, free, stop) or WRITTEN_AT.search(text, free, stop)):
                    added += [(a + free, b + free, kind) for a, b, kind in model.best(text[free:stop])]
                if k == len(taken):
                    break
                free, k = max(free, taken[k][1]), k + 1
    return fixed, sorted(fixed + added, key=lambda s: (s[0], s[2], s[1]))


def find_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pattern_spans``, those of the fixed rules, and ``spans``, all that were found: arrays of kind,
    start and end (code points, end exclusive) by start and kind. Null and empty texts have empty arrays.
    Columns of those names are replaced."""
    model = trained_model()
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))

    def make():
        def compute(texts):
            found = [personal_spans(t, model) for t in texts]
            return [
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in f[side]] for f in found], kind)
                for side in (0, 1)
            ]

        return compute

    struct = "array<struct<kind: string, start: bigint, end: bigint>>"
    return with_text_columns(df, text_col, f"pattern_spans {struct}, spans {struct}", make)


def redacted(text: str | None, model: SpanModel) -> str | None:
    """The text with every span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    if not text:
        return text
    parts, done = [], 0
    for start, end, kind in personal_spans(text, model)[1]:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in a text column by its kind. Null texts stay null."""
    model = trained_model()
    columns = df.columns

    def make():
        return lambda texts: [pa.array([redacted(t, model) for t in texts], pa.string())]

    found = with_text_columns(df, text_col, "redacted_text string", make)
    return found.drop(text_col).withColumnRenamed("redacted_text", text_col).select(columns)
