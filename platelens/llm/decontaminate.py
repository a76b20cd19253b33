"""Find benchmark passages in training texts, also where some words were substituted.

Every text and every benchmark item becomes a sequence of word hashes. A spaced
seed is a fixed mask over neighbouring words; it hashes only the words under its
ones, so a substitution under a zero does not hide the passage. Hits between the
two sides fix an alignment, and the words around the hit are then compared in
place: a text is contaminated when a window of ``window`` aligned words agrees in
at least ``threshold`` of its words. An item of fewer words must agree in all.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm.text import hashed_words, map_texts, share

#: Masks of five words each. Wherever two words of 13 are substituted, one of these still hits.
MASKS = ("11111", "1101011")

#: Benchmark words held by a task at once; a larger benchmark is compared in several blocks.
BLOCK_WORDS = 2_000_000

_BITS = 20


class Items(NamedTuple):
    """The benchmark items of one block, all words in one array."""
    ids: list
    starts: np.ndarray   # of each item in words, with the end
    words: np.ndarray
    seeds: np.ndarray    # sorted seed hashes of all masks
    places: np.ndarray   # the word position of each seed hash


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each position at which the mask fits."""
    n = len(words) - len(mask) + 1
    out = np.full(max(n, 0), len(mask), np.uint64)
    for i, c in enumerate(mask if n > 0 else ""):
        if c == "1":
            out = (out ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def index_items(rows: Sequence[tuple], masks: Sequence[str]) -> Items:
    """Seed hashes of benchmark items ``(id, text)``."""
    hashed = [hashed_words([text], plain=True)[0] for _, text in rows]
    starts = np.cumsum([0] + [len(h) for h in hashed])
    seeds, places = [], []
    for start, words in zip(starts, hashed):
        for mask in masks:
            s = seed_hashes(words, mask)
            seeds.append(s)
            places.append(start + np.arange(len(s)))
        if 0 < len(words) < min(map(len, masks)):  # too short for any mask: its first word is the seed
            seeds.append(words[:1] ^ np.uint64(1))
            places.append(np.array([start]))
    flat = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
    seeds, places = flat(seeds, np.uint64), flat(places, np.int64)
    order = np.argsort(seeds, kind="stable")
    return Items([i for i, _ in rows], starts, flat(hashed, np.uint64), seeds[order], places[order])


def best_overlap(words: np.ndarray, items: Items, item: int, shift: int, window: int) -> tuple[float, int]:
    """The best share of agreeing words in a window of the alignment, and the window's start in the text."""
    a, b = items.starts[item], items.starts[item + 1]
    size = min(window, b - a)
    lo, hi = max(a, -shift), min(b, len(words) - shift)
    if hi - lo < size:
        return 0.0, 0
    same = np.cumsum(np.concatenate(([0], items.words[lo:hi] == words[lo + shift:hi + shift])))
    share = same[size:] - same[:-size]
    at = int(np.argmax(share))
    return float(share[at]) / size, int(lo + shift + at)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  keep: Sequence[str] | None = None, item_id: str = "item_id", item_text: str = "text",
                  masks: Sequence[str] = MASKS, window: int = 13, threshold: float = 0.8,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Compare every text with every benchmark item.

    Appends to the ``keep`` columns: ``contaminated``; ``overlap``, the best share of
    agreeing words found in a window; ``n_items``, the contaminating items; and, null if
    clean, the best of these as ``item`` with its own ``item_overlap`` and the window's first word
    in the text, ``at_word``. Ties go to the smallest id. A null or empty text is clean, and so is every text
    if the benchmark is empty. Items without words match nothing.

    The benchmark is collected in blocks of about ``block_words`` words, so what a task
    holds is bounded whatever its size; each block takes one more pass over the texts.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text")) \
        .where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (6 * block_words)))
    found = {"contaminated": "boolean", "overlap": "double", "n_items": "int", "item": "bigint", "item_overlap": "double",
             "at_word": "int"}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in found]
    out = docs
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        index = index_items(sorted(((r["id"], r["text"]) for r in rows.collect()), key=lambda r: (r[0] is None, r)),
                            masks)
        shared = share(docs.sparkSession, index)
        last = k == blocks - 1
        names = found if blocks == 1 else {f"{name}_{k}": kind for name, kind in found.items()}
        earlier = [c for c in out.columns if k and c not in docs.columns]
        carried = [*kept, *earlier, *([] if last or text_col in kept else [text_col])]
        out = map_texts(out, text_col, names, lambda shared=shared: _search(shared(), masks, window, threshold),
                        carried)
    if blocks > 1:
        best = F.greatest(*[F.struct(F.col(f"item_overlap_{k}").alias("item_overlap"), (-F.col(f"item_{k}")).alias("first"),
                                     F.col(f"item_{k}").alias("item"), F.col(f"at_word_{k}").alias("at_word"))
                            for k in range(blocks)])  # null, as for a clean text, is the least
        out = out.select(*kept, F.greatest(*[F.col(f"contaminated_{k}") for k in range(blocks)]).alias("contaminated"),
                         F.greatest(*[F.col(f"overlap_{k}") for k in range(blocks)]).alias("overlap"),
                         sum((F.col(f"n_items_{k}") for k in range(1, blocks)), F.col("n_items_0")).alias("n_items"),
                         *[best[c].alias(c) for c in ("item", "item_overlap", "at_word")])
    return out


def _search(items: Items, masks: Sequence[str], window: int, threshold: float):
    """The function that compares a list of texts with one block of items."""
    low = np.uint64((1 << _BITS) - 1)
    likely = np.zeros(1 << _BITS, bool)  # most hashes are ruled out by their low bits
    likely[(items.seeds & low).astype(np.int64)] = True
    short = bool(len(items.ids)) and bool((np.diff(items.starts)[np.diff(items.starts) > 0] < min(map(len, masks))).any())

    def hits(words: np.ndarray) -> list[list[int]]:
        """Each item with every shift from its place to the text's, once."""
        found = [np.empty((0, 2), np.int64)]
        seeds = [seed_hashes(words, mask) for mask in masks] + ([words ^ np.uint64(1)] if short else [])
        for s in seeds:
            likely_at = np.flatnonzero(likely[(s & low).astype(np.int64)])
            for i in range(0, len(likely_at), 4096):  # a repeated word may fit many places
                at = likely_at[i:i + 4096]
                left = np.searchsorted(items.seeds, s[at], "left")
                n = np.searchsorted(items.seeds, s[at], "right") - left
                if n.any():
                    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    place = items.places[np.repeat(left, n) + nth]
                    item = np.searchsorted(items.starts, place, "right") - 1
                    found.append(np.unique(np.stack([item, np.repeat(at, n) - place], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0).tolist()

    def one(text: str | None) -> tuple:
        words = hashed_words([text], plain=True)[0]
        share, found = {}, 0.0
        for item, shift in hits(words) if len(items.seeds) else ():
            overlap, at = best_overlap(words, items, item, shift, window)
            found = max(found, overlap)
            if overlap >= (threshold if items.starts[item + 1] - items.starts[item] >= window else 1.0):
                share[item] = max(share.get(item, (0.0, 0)), (overlap, -at))
        if not share:
            return False, found, 0, None, None, None
        item = min(share, key=lambda i: (-share[i][0], i))
        return True, found, len(share), items.ids[item], share[item][0], -share[item][1]

    return lambda texts: list(zip(*map(one, texts)))
