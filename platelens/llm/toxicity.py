"""Score texts for toxicity by their nearest labelled examples.

Texts are vectors over all their words. A word weighs its count in the text times its
rarity in the whole corpus; words that set toxic examples apart weigh more, so they
count in a long text too. The score is a vote of the examples with the highest cosine.
They are found exactly, through an inverted index: rare words lead to the few examples
that hold them. For common words the examples lie in blocks, where the largest weight of
each word bounds every cosine; blocks that cannot reach the best examples are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.llm.text import map_texts, share

#: Labelled examples of each class that the index may hold. The model is fitted on these alone.
EXAMPLES_PER_CLASS = 3000
#: Words in at least this share of the examples count as common.
COMMON = 1 / 16

_BLANK = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case (and of other non-ASCII characters)."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BLANK).decode("utf-8", "replace").split()


class Index(NamedTuple):
    """Examples as unit vectors: common words (the first ones) as a matrix in blocks, rare ones as lists of examples."""
    weights: np.ndarray   # common word x example
    highest: np.ndarray   # common word x block
    starts: np.ndarray    # where each word's list begins; common words have empty ones
    holders: np.ndarray   # the lists: examples
    rare: np.ndarray      # and the word's weight in each
    toxic: np.ndarray
    share: np.ndarray     # rows of the corpus that an example stands for
    ids: np.ndarray
    size: int             # examples in a block
    prior: float          # share of toxic texts among those without any word
    idf: np.ndarray

    def nearest(self, counts: dict[int, int], k: int, others: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples; ties go to the first.

        ``others`` is the sum of squared weights of the text's words that no example has.
        """
        terms = np.array(sorted(counts))
        query = (1 + np.log([counts[t] for t in terms])) * self.idf[terms]
        query = (query / (math.sqrt(query @ query + others) or 1.0)).astype(np.float32)
        n = np.searchsorted(terms, len(self.weights))
        common, lists = terms[:n], terms[n:]
        lengths = self.starts[lists + 1] - self.starts[lists]
        at = np.arange(lengths.sum()) + np.repeat(self.starts[lists] - np.cumsum(lengths) + lengths, lengths)
        sums = np.bincount(self.holders[at], self.rare[at] * np.repeat(query[n:], lengths), minlength=len(self.ids))
        bounds = query[:n] @ self.highest[common] + np.maximum.reduceat(sums, np.arange(0, len(sums), self.size))
        found, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-5:
                break
            at = slice(block * self.size, (block + 1) * self.size)
            own = query[:n] @ self.weights[common, at] + sums[at]
            found = np.concatenate([found, np.arange(at.start, at.start + len(own))])
            cosines = np.concatenate([cosines, own])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        near = cosines > 1e-9
        return found[near], cosines[near]

    def score(self, counts: dict[int, int], k: int, others: float = 0.0) -> tuple[float, list[int]]:
        """The toxic share of the neighbours' votes, and the ids of the first three."""
        found, cosines = self.nearest(counts, k, others) if counts else (np.empty(0, np.int64), np.empty(0))
        votes = cosines ** 2 * self.share[found]
        weak = 0.05  # the prior's vote, which decides where all examples are far
        score = (float(votes @ self.toxic[found]) + weak * self.prior) / (float(votes.sum()) + weak)
        return min(1.0, max(0.0, score)), self.ids[found[:3]].tolist()


def build_index(examples: Iterable[tuple[int, int, float, dict[int, int]]], idf: np.ndarray, size: int = 1024) -> Index:
    """An index of examples ``(id, toxic, share, word counts)``; the most common words should have the lowest numbers."""
    rows, rest = [], []
    for i, toxic, weight, counts in examples:
        if not counts:
            rest.append((toxic, weight))
            continue
        terms = np.array(sorted(counts), np.int32)
        own = (1 + np.log([counts[t] for t in terms.tolist()])) * idf[terms]
        rows.append((int(terms[own.argmax()]), i, toxic, weight, terms, (own / max(np.linalg.norm(own), 1e-12)).astype(np.float32)))
    rows.sort(key=lambda r: r[:2])
    terms = np.concatenate([np.empty(0, np.int32), *[r[4] for r in rows]])
    values = np.concatenate([np.empty(0, np.float32), *[r[5] for r in rows]])
    holders = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[4]) for r in rows])
    common = int(np.flatnonzero(np.bincount(terms, minlength=len(idf)) >= max(2, COMMON * len(rows))).max(initial=-1)) + 1
    weights = np.zeros((common, len(rows)), np.float32)
    often = terms < common
    weights[terms[often], holders[often]] = values[often]
    blocks = range(0, len(rows), size)
    highest = np.stack([weights[:, b:b + size].max(axis=1) for b in blocks], axis=1) if rows else weights
    order = np.flatnonzero(~often)[np.argsort(terms[~often], kind="stable")]
    starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
    prior = (sum(t * s for t, s in rest) + 0.01) / (sum(s for _, s in rest) + 1)
    return Index(weights, highest, starts, holders[order], values[order], np.array([r[2] for r in rows], float),
                 np.array([r[3] for r in rows], float), np.array([r[1] for r in rows], np.int64), size, prior, idf)


def document_frequencies(docs: DataFrame, text_col: str, numbers: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many texts each numbered word occurs, and the number of texts."""
    shared, size = share(docs.sparkSession, numbers), len(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = shared(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[[known[w] for w in set(words_of(text.as_py())) if w in known]] += 1
            found[size] += batch.num_rows
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size + 1, np.int64)
    out[rows["word"].to_numpy()] = rows["n"].to_numpy()  # a row per word of the examples
    return out[:size], int(out[size])


def emphasis(words: np.ndarray, alike: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How much more each of ``size`` words weighs for setting toxic examples apart; 1 for most.

    The arrays hold each word of each example, with the example's group of near copies and its
    class. Near copies count once for a word, or their rare words would look telling.
    """
    groups, alike = np.unique(alike, return_inverse=True)
    n, held = [], []
    for y in (0, 1):
        own = toxic == y
        n.append(len(np.unique(alike[own])))
        held.append(np.bincount(np.unique(words[own].astype(np.int64) * len(groups) + alike[own]) // len(groups), minlength=size))
    both = (held[0] + held[1]) / sum(n)
    strength = (held[1] / n[1] - held[0] / n[0]) / np.sqrt(both * (1 - both) * (1 / n[1] + 1 / n[0]) + 1e-12)
    return np.where((held[1] >= 3) & (strength >= 4), strength, 1.0)


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, usable: Column | None,
        per_class: int) -> tuple[dict[str, int], Index, float]:
    """Number the examples' words and build the index; also the weight of a word that no example has.

    Corpus counts cover all of ``docs``. A word outside the examples only adds to a text's
    length as a vector; it weighs as one that no other text has.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = (known if usable is None else known.where(usable)).select(F.col(id_col).alias("id"),
                                                                     F.col(label_col).cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(per_class) \
        .unionAll(known.where("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id")  # at most two times per_class rows

    def prepare():
        def one(text):
            words = words_of(text)
            group = min(crc32(" ".join(words[i:i + 3]).encode("utf-8", "replace")) * 2654435761 % (1 << 32)
                        for i in range(max(1, len(words) - 2)))
            counts = Counter(words)
            return list(counts), list(counts.values()), group
        return lambda batch: list(zip(*map(one, batch)))

    examples = map_texts(texts, "text", {"words": "array<string>", "counts": "array<int>", "alike": "bigint"}, prepare,
                         ["id", "toxic"]).toArrow().combine_chunks()  # bounded by per_class
    toxic = examples["toxic"].to_numpy()
    used = np.bincount(toxic, minlength=2)
    if not used.all():
        return {}, build_index([], np.empty(0)), 0.0
    column = lambda name: pa.concat_arrays([c.flatten() for c in examples[name].chunks])
    coded = column("words").dictionary_encode()
    often = np.argsort(-np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary)), kind="stable")
    number = np.argsort(often)  # common words first
    words, counts = number[coded.indices.to_numpy()], column("counts").to_numpy()
    numbers = dict(zip(coded.dictionary.to_pylist(), number.tolist()))
    lengths = np.array([len(w) for w in examples["words"]], np.int64)
    frequency, n = document_frequencies(docs, text_col, numbers)
    weight = emphasis(words, np.repeat(examples["alike"].to_numpy(), lengths), np.repeat(toxic, lengths), len(numbers))
    ends = np.cumsum(lengths)
    rows = ((i, int(y), totals[y] / used[y], dict(zip(words[end - size:end].tolist(), counts[end - size:end].tolist())))
            for i, y, size, end in zip(examples["id"].to_pylist(), toxic, lengths, ends))
    return numbers, build_index(rows, (np.log((n + 1) / (frequency + 1)) + 0.1) * weight), math.log((n + 1) / 2) + 0.1


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", usable: Column | None = None, keep: Sequence[str] | None = None,
                   threshold: float = 0.3, neighbours: int = 15, per_class: int = EXAMPLES_PER_CLASS) -> DataFrame:
    """Append ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence`` to the ``keep`` columns.

    ``labels`` marks some texts by id with 0 or 1; other values and null ids are ignored.
    ``usable`` is a condition on its rows that may teach the model. At most ``per_class``
    examples of each class are used, chosen by a hash of their id. ``evidence`` holds the
    ids of the nearest examples. Texts that share no word with an example, null and empty
    ones included, get the toxic share among examples without words, and every text gets a
    score near 0 if one class has no example.
    """
    shared = share(docs.sparkSession, fit(docs, labels, id_col, text_col, label_col, usable, per_class))

    def prepare():
        numbers, own, unseen = shared()

        def one(text: str | None) -> tuple:
            counts, others = {}, 0.0
            for word, n in Counter(words_of(text)).items():
                if (at := numbers.get(word)) is not None:
                    counts[at] = n
                else:
                    others += ((1 + math.log(n)) * unseen) ** 2
            score, evidence = own.score(counts, neighbours, others)
            return score, int(score >= threshold), evidence

        return lambda texts: list(zip(*map(one, texts)))

    return map_texts(docs, text_col, {"score": "double", "predicted": "int", "evidence": "array<bigint>"}, prepare, keep)
