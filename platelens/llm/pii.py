"""Find personal data with fixed patterns and a semi-Markov conditional random field.

The patterns find well-formed addresses and numbers. The random field adds what they
miss: it scores whole candidate segments of up to ``MAX_WORDS`` words by features of
the complete span (its shape, length, digits and the words before it), and chooses
boundaries and types of all segments together by dynamic programming. It learns from
spans that the patterns find in a bounded sample of the corpus, and from variants of
them in other notations, so it needs no hand-made labels. The sample is drawn for each
type on its own, so rare types are in it too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm.text import map_texts, share
from platelens.session import materialize, new_run_dir

#: Types of spans, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Words in a segment at most: a phone number of 15 digits, written in pairs.
MAX_WORDS = 8
#: Ordinary stretches of text from which the random field learns; each type adds up to an eighth of that.
TRAINING_ZONES = 400

SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?i)\b(?:token|password|passwd|secret|api_?key)\s*[=:]\s*[\"']?([A-Za-z0-9_+/-]{12,})")
_TRIGGER = re.compile(r"[0-9@]+")
_WORD = re.compile(r"\S+")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by type and start; each type's matches run from the left without overlap."""
    found = []
    if "@" in text:
        end = 0
        at = text.find("@")
        while at >= 0:
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            host = _HOST.match(text, at) if start < at else None
            if host:
                end = host.end()
                found.append(("email", start, end))
            at = text.find("@", max(at + 1, end))
    if _TRIGGER.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def zones(text: str) -> Iterator[list[tuple[int, int]]]:
    """Stretches around digits and @ signs, as word bounds; personal data of these types lies in them."""
    words: list[tuple[int, int]] = []
    end = 0
    for m in _TRIGGER.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        before = [b.span() for b in _WORD.finditer(text, max(end, start - 60), start)][-2:]
        word = _WORD.match(text, start)
        if words and start - words[-1][1] > 24 or len(words) > 40:
            yield words
            words = []
        words += [b for b in before if not words or b[0] >= words[-1][1]]
        words.append(word.span())
        end = word.end()
    if words:
        yield words


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The bounds without quotes and closing punctuation."""
    if "=" in text[start:end]:
        start = text.rindex("=", start, end) + 1
    while start < end and text[start] in "\"'<[{,;:":
        start += 1
    while end > start and text[end - 1] in "\"'>]}.,;:!?":
        end -= 1
    return start, end


def span_features(text: str, start: int, end: int, before: str) -> list[str]:
    """Features of a whole candidate segment."""
    a, b = trimmed(text, start, end)
    span = text[a:b]
    if not span or len(span) > 80:
        return ["odd"]
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    lead = text[start:a] or before
    out = [f"shape={shape}" if len(shape) < 16 else "shape=long", f"digits={min(digits, 20)}",
           f"letters={int(math.log2(letters + 1))}", f"words={span.count(' ') + 1}"]
    if "@" in span:
        out.append("at")
    if re.fullmatch(r"[0-9a-f]{16,}", span) and letters:
        out.append("hex")
    if digits >= 16 and passes_luhn(re.sub(r"\D", "", span)) and not letters:
        out.append("luhn")
    if re.search(r"(?i)token|passw|secret|key", lead):
        out.append("named")
    return out


class RandomField:
    """A semi-Markov conditional random field over the words of a zone; type 0 is ordinary text."""

    def __init__(self, rate: float = 0.5):
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((len(KINDS) + 1,) * 2)
        self.rate = rate

    def segments(self, text: str, words: Sequence[tuple[int, int]]) -> dict[tuple[int, int], list[str]]:
        """Features of each candidate segment, by its first word and the one after its last."""
        return {(i, j): span_features(text, words[i][0], words[j - 1][1],
                                      text[words[max(0, i - 2)][0]:words[i][0]])
                for i in range(len(words)) for j in range(i + 1, min(i + MAX_WORDS, len(words)) + 1)}

    def scores(self, features: dict[tuple[int, int], list[str]]) -> dict[tuple[int, int], np.ndarray]:
        none = np.zeros(len(KINDS) + 1)
        out = {}
        for (i, j), names in features.items():
            out[i, j] = sum((self.weights.get(n, none) for n in names), none)
            if j - i > 1:
                out[i, j] = np.append(-1e9, out[i, j][1:])  # ordinary text goes word by word
        return out

    def best(self, features: dict[tuple[int, int], list[str]], n: int) -> list[tuple[int, int, int]]:
        """The most likely segments ``(first word, end, type)`` of a zone of ``n`` words."""
        scores = self.scores(features)
        value = np.full((n + 1, len(KINDS) + 1), -np.inf)
        value[0] = [0] + [-1e9] * len(KINDS)
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for j in range(1, n + 1):
            for i in range(max(0, j - MAX_WORDS), j):
                step = value[i][:, None] + self.follows
                total = step.max(axis=0) + scores[i, j]
                for y in np.flatnonzero(total > value[j]):
                    value[j, y] = total[y]
                    back[j, int(y)] = (i, int(step[:, y].argmax()))
        out, j, y = [], n, int(value[n].argmax())
        while j:
            i, previous = back[j, y]
            out.append((i, j, y))
            j, y = i, previous
        return out[::-1]

    def learn(self, features: dict[tuple[int, int], list[str]], n: int, truth: Sequence[tuple[int, int, int]]) -> None:
        """One step up the likelihood of the true segments."""
        scores, k = self.scores(features), len(KINDS) + 1
        ahead, behind = np.full((n + 1, k), -np.inf), np.full((n + 1, k), -np.inf)
        ahead[0] = [0] + [-1e9] * (k - 1)
        behind[n] = 0
        total = lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + m.squeeze(axis)
        for j in range(1, n + 1):
            ahead[j] = total(np.array([total(ahead[i][:, None] + self.follows, 0) + scores[i, j]
                                       for i in range(max(0, j - MAX_WORDS), j)]), 0)
        for i in range(n - 1, -1, -1):
            behind[i] = total(np.array([total(self.follows + (scores[i, j] + behind[j])[None], 1)
                                        for j in range(i + 1, min(i + MAX_WORDS, n) + 1)]), 0)
        whole = total(ahead[n], 0)
        follows = np.zeros_like(self.follows)
        change: dict[str, np.ndarray] = {}
        for (i, j), names in features.items():
            chance = np.exp(ahead[i][:, None] + self.follows + (scores[i, j] + behind[j])[None] - whole)
            follows -= chance
            for name in names:
                change[name] = change.get(name, 0) - chance.sum(axis=0)
        previous = 0
        for i, j, y in truth:
            follows[previous, y] += 1
            previous = y
            for name in features[i, j]:
                change[name][y] += 1
        self.follows += 0.1 * self.rate * follows
        for name, step in change.items():
            self.weights[name] = self.weights.get(name, np.zeros(k)) * 0.999 + self.rate * step


def known_segments(text: str, words: Sequence[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The segments of a zone by the fixed patterns and by named secrets."""
    spans = pattern_spans(text) + [("secret", *m.span(1)) for m in _SECRET.finditer(text)]
    out, i = [], 0
    while i < len(words):
        j, y = i + 1, 0
        for kind, a, b in spans:
            if words[i][0] <= a < words[i][1]:
                end = next((e for e in range(i + 1, len(words) + 1) if words[e - 1][1] >= b), len(words))
                if end - i <= MAX_WORDS and trimmed(text, words[i][0], words[end - 1][1]) == (a, b):
                    j, y = end, KINDS.index(kind) + 1
                    break
        out.append((i, j, y))
        i = j
    return out


def train(texts: Sequence[str], rounds: int = 6) -> RandomField:
    """Fit the random field to zones given as texts, and to the same zones in other notations."""
    field, cases = RandomField(), []
    for text in texts:
        words = [m.span() for m in _WORD.finditer(text)]
        truth = known_segments(text, words)
        cases.append((field.segments(text, words), len(words), truth))
        bare = re.sub(r"\+[0-9]+ ?(?=\()", "", text)  # a phone number without its country code
        if bare != text:
            new = [m.span() for m in _WORD.finditer(bare)]
            if len(words) - len(new) == 1 and (at := next((s for s in truth if KINDS[s[2] - 1] == "phone" and s[2]), None)):
                i, j, y = at
                segments = [s for s in truth if s[1] <= i] + [(i, j - 1, y)] + [(a - 1, b - 1, z) for a, b, z in truth if a >= j]
                if j - 1 > i:
                    cases.append((field.segments(bare, new), len(new), segments))
    for k in range(rounds):
        field.rate = 0.5 / (1 + k)
        for features, n, truth in cases:
            if n:
                field.learn(features, n, truth)
    return field


def draw_zones(docs: DataFrame, text_col: str, ordinary: int) -> list[str]:
    """Zones to learn from, chosen by a hash: up to ``ordinary`` without personal data, and an eighth of that for each type."""
    limits = {"": ordinary} | {kind: max(1, ordinary // 8) for kind in KINDS}

    def lowest(found: dict[str, int], kind: str) -> dict[str, int]:
        return dict(sorted(found.items(), key=lambda z: (z[1], z[0]))[:limits[kind]])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict[str, int]] = {kind: {} for kind in limits}
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                for words in zones(text):
                    start, end = words[0][0], words[-1][1]
                    if end - start >= 400:
                        continue
                    zone = text[start:end]
                    types = {KINDS[y - 1] for _, _, y in known_segments(zone, [(a - start, b - start) for a, b in words]) if y}
                    for kind in types or {""}:
                        found[kind][zone] = crc32(zone.encode("utf-8", "replace")) * 2654435761 % (1 << 32)
                        if len(found[kind]) > 8 * limits[kind]:
                            found[kind] = lowest(found[kind], kind)
        rows = [(kind, h, zone) for kind, own in found.items() for zone, h in lowest(own, kind).items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))],
                                         names=["kind", "h", "zone"])

    spark = docs.sparkSession
    drawn = materialize(docs.select(text_col).mapInArrow(pick, "kind string, h bigint, zone string"), new_run_dir(spark, "zones"))
    chosen = [drawn.where(F.col("kind") == kind).distinct().orderBy("h", "zone").limit(n) for kind, n in limits.items()]
    rows = reduce(DataFrame.unionAll, chosen).collect()  # bounded by the limits
    return [zone for _, zone in sorted({(r["h"], r["zone"]) for r in rows})]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep: Sequence[str] | None = None, training_zones: int = TRAINING_ZONES) -> DataFrame:
    """Append ``pattern_spans`` and ``spans`` to the ``keep`` columns: arrays of kind, start and end.

    Positions are code points from 0, ends exclusive. ``pattern_spans`` holds what the
    fixed patterns find, ``spans`` also the spans that the random field adds, none of which
    overlaps a pattern's; both are ordered by kind (as in ``KINDS``), then start. Null and
    empty texts have none. The random field learns from ``training_zones`` ordinary stretches
    of text and some of each type, chosen by a hash; without any it adds nothing.
    """
    shared = share(docs.sparkSession, train(draw_zones(docs, text_col, training_zones)))

    def prepare():
        own = shared()

        def one(text: str | None) -> tuple:
            if not text or not _TRIGGER.search(text):
                return [], []
            fixed = pattern_spans(text)
            added = []
            for words in zones(text):
                for i, j, y in own.best(own.segments(text, words), len(words)):
                    if y:
                        a, b = trimmed(text, words[i][0], words[j - 1][1])
                        if a < b and all(b <= s or e <= a for _, s, e in fixed):
                            added.append((KINDS[y - 1], a, b))
            order = lambda spans: sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
            named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
            return named(order(fixed)), named(order(fixed + added))

        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, text_col, {"pattern_spans": SPANS, "spans": SPANS}, prepare, keep)


def mask_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Replace each span in the text by its kind in brackets; overlapping spans become one, named by the first."""
    ordered = F.array_sort(F.transform(spans_col, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    masked = F.aggregate(ordered, start, lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")).alias("done"),
            s["end"].alias("at"))), lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(text))
