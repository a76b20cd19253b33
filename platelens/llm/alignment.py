"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers tell where each of their tokens ends, one in characters, the other in
bytes. Where two such ends agree, the text can be cut for both. Tokens that hold only a part of a
character report the end of the whole one or of the one before it; there the bytes that
the tokens decode to give the true ends. Between two common ends lies a group: the
shortest stretch that both tokenizers cover with whole tokens. The tokens that close a
group are linked.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm.bpe import byte_characters
from platelens.llm.text import Recent, map_texts, once_per_worker, share, split_runs

#: Runs of text whose groups a Python worker remembers, besides as many older ones.
REMEMBERED = 125_000
#: Bytes of text that are aligned at once; each takes some 50 bytes of arrays meanwhile.
TOGETHER = 500_000

_B_BITS = 32


class Aligned(NamedTuple):
    """The tokens of one run: their numbers, the groups as text, and the links as the bytes of 64-bit integers."""
    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model (B)."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level_json)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        vocab = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (1 + max(vocab.values()))
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()

        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces that reach over a blank between two words are not supported")
        self.a_size, self.b_size = (np.array([*map(len, t)], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.most = max(len(self.a_bytes), len(self.b_bytes))
        self.a_joined, self.b_joined = (pa.array(t, pa.binary()) for t in (self.a_bytes, self.b_bytes))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most)], pa.binary())
        self.seen = Recent(REMEMBERED)

    def look_up(self, runs: Sequence[str]) -> list[Aligned | None]:
        """The groups of each run of ``split_runs``, ``None`` where a tokenizer changes the text."""
        new, known = self.seen.missing(runs), self.seen.values
        joined = [r for r in new if r and r == r.strip() and "▁" not in r]
        size = start = 0
        for i, run in enumerate(joined):
            size += len(run) + 1
            if size > 6_000 or i == len(joined) - 1:
                part = joined[start:i + 1]
                known.update(zip(part, self._align(part)))
                start, size = i + 1, 0
        for run in new:  # runs with white space at an end must not touch others
            if run not in known:
                known[run] = None if "▁" in run else self._align([run])[0]
        return [known[r] for r in runs]

    def _align(self, runs: list[str]) -> list[Aligned | None]:
        text = " ".join([" x", *runs])  # the word in front keeps a blank at the start a token of its own
        encoded = self.a.encode(text, add_special_tokens=False)
        pieces = self.b.encode(text[1:], return_type="proto").pieces  # B puts the first blank there itself
        a, b = np.array(encoded.ids), np.array([p.id for p in pieces])
        a_spans, b_spans = np.array([end for _, end in encoded.offsets]), 1 + np.array([p.end for p in pieces])
        data = text.encode()
        if len(data) == len(text):
            to_byte = np.arange(len(text) + 1)
        else:
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            to_byte = np.append(0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)))
        a_ends, b_ends = byte_ends(to_byte[a_spans], self.a_size[a]), byte_ends(b_spans, self.b_size[b])
        if joined(self.a_joined, a)[0] != data or joined(self.b_joined, b)[0] != data:
            half = len(runs) // 2
            return self._align(runs[:half]) + self._align(runs[half:]) if half else [None]

        ends_a = np.zeros(len(data) + 1, bool)
        ends_a[a_ends] = True
        closing = ends_a[b_ends]
        common = b_ends[closing]
        before = np.zeros(len(data) + 1, np.int64)  # common ends up to each byte
        before[common] = 1
        before = np.cumsum(before)
        group_a, group_b = before[a_ends - 1], before[b_ends - 1]
        run_ends = to_byte[np.cumsum([2] + [len(r) + 1 for r in runs])]
        run_of = np.searchsorted(run_ends, common)
        count = lambda groups: np.bincount(run_of[groups], minlength=len(run_ends)).tolist()
        n_a, n_b, n_groups = count(group_a), count(group_b), np.bincount(run_of, minlength=len(run_ends)).tolist()
        links = a[np.diff(group_a, append=len(common)) > 0] << _B_BITS | b[closing]

        side = np.concatenate([2 * group_a, 2 * group_b + 1])  # A's tokens of a group, then B's
        order = np.argsort(side, kind="stable")
        closes = np.append(np.diff(side[order]) > 0, True)
        place = np.where(closes, 1 + side[order] % 2, 0) * self.most + np.concatenate([a, b])[order]
        written, ends = joined(self.written, place)
        groups, ends = written.decode(), ends[np.cumsum([0] + [*map(int.__add__, n_a, n_b)])].tolist()
        bounds, data = np.cumsum([0] + [8 * n for n in n_groups]).tolist(), links.tobytes()
        out = [*map(Aligned, n_a, n_b, n_groups, [groups[i:j - 1] for i, j in zip(ends, ends[1:])],
                    [data[i:j] for i, j in zip(bounds, bounds[1:])])]
        return out[1:]


def joined(values: pa.BinaryArray, at: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen values one after the other, and where each begins; the last entry is the end of all."""
    taken = values.take(pa.array(at))
    return taken.buffers()[2].to_pybytes(), np.frombuffer(taken.buffers()[1], np.int32, len(at) + 1)


def byte_ends(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from the ends of the spans that the tokenizer names.

    A span that isn't as long as the token's own bytes belongs to a part of a character;
    its end follows from the bytes of the tokens up to it.
    """
    partial = np.diff(ends, prepend=0) != sizes
    return np.where(partial, np.cumsum(sizes), ends) if partial.any() else ends


def read_piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model file, by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[ends])


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, text_col: str = "text",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Append how the tokens of both tokenizers group in every whole text, read with a blank before it.

    New columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``:
    the ids of A and of B in each group) and ``links`` (for each group, the last id of A times
    2^32 plus the last id of B). Null and empty texts have no tokens, and neither do texts
    that one of the tokenizers changes. Columns of ``docs`` with these names are replaced; an
    empty table stays empty.
    """
    shared = share(docs.sparkSession, (byte_level_json, piece_model))
    worker = once_per_worker(docs.sparkSession, lambda: Aligner(*shared()))

    def prepare():
        aligner = worker()

        def compute(texts: list[str | None]) -> list[pa.Array]:
            lists = split_runs(pa.array(texts, pa.string()))
            coded = lists.flatten().dictionary_encode()
            known = aligner.look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            at, ends = coded.indices.to_numpy(), np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
            if None in known:
                changed = np.array([k is None for k in known])
                wrong = _sums(changed[at], ends) > 0
                return compute([None if w else t for w, t in zip(wrong, texts)])
            *counts, written, closing = zip(*known) if known else [()] * 5
            n_a, n_b, n_groups = (np.array(c, np.int64) for c in counts)
            taken = pa.array(written, pa.string()).take(coded.indices)
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken), ";")
            links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()),
                                             pa.array(np.frombuffer(b"".join(closing), np.int64)))
            link_ends = np.append(0, np.cumsum(n_groups[at]))[ends]
            return [pa.array(_sums(n_a[at], ends)), pa.array(_sums(n_b[at], ends)), pa.array(np.diff(link_ends)), groups,
                    pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), links.take(coded.indices).flatten())]

        return compute

    return map_texts(docs, text_col, {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups": "string",
                                      "links": "array<bigint>"}, prepare, keep, TOGETHER)


def score_links(aligned: DataFrame, links_col: str = "links") -> DataFrame:
    """Replace the links of each text by how common they are in the whole table.

    New columns: ``n_links``; ``n_best``, the links whose pair of ids is the most common one
    of its B id; ``count_sum``, the sum of the pairs' counts. The table is read twice, so it
    should be a written one.

    The counted pairs go to every executor. Tokens that end together end in the same
    bytes, so the shorter one is an ending of the longer one: there are at most as many
    pairs as the tokens of both vocabularies have bytes, under a million for 50,000 tokens.
    """
    spark = aligned.sparkSession
    counts = aligned.select(F.explode(links_col).alias("pair")).groupBy("pair").count().toArrow()
    pairs, count = (counts.column(i).to_numpy() for i in range(2))
    order = np.argsort(pairs)
    shared = share(spark, (pairs[order], count[order]))
    kept = [c for c in aligned.columns if c not in (links_col, "n_links", "n_best", "count_sum")]
    schema = aligned.select(*kept).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count = shared()
        b_ids = pairs & (1 << _B_BITS) - 1
        highest = np.zeros(1 + b_ids.max(initial=0), np.int64)
        np.maximum.at(highest, b_ids, count)
        best = count == highest[b_ids]
        for batch in batches:
            links = batch.column(len(kept))
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(links), 0).to_numpy()))
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), pa.array(np.diff(ends)),
                                              pa.array(_sums(best[at], ends)), pa.array(_sums(count[at], ends))],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    return aligned.select(*kept, links_col).mapInArrow(run, schema)
