"""Byte-level BPE as a streaming transducer with bounded lookahead.

A merge list decides how far more text can still change what was read: every
change that travels to the left uses merges of ever later rank, so the list has a
longest such chain (``sufficient_lookahead``). A token that ends at least that many
bytes before the end of what was read is final. The encoder emits such tokens at
once and keeps only the bytes behind them, so its memory does not grow with the
text. The decoder turns ids into bytes and the bytes into text with a UTF-8 state
machine that carries an unfinished character over to the next id.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from platelens.llm.text import SPACE, Recent, map_texts, once_per_worker, share, split_runs

#: How byte-level tokenizers cut a text before merging: endings, words, numbers, other signs, white space.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Runs of text whose tokens a Python worker remembers, besides as many older ones.
REMEMBERED = 100_000
#: Runs of text that are merged together; each of their bytes takes some 100 bytes of arrays meanwhile.
TOGETHER = 10_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Merges:
    """A vocabulary with its merge list ``(left, right, merged)`` in the order of rank."""

    def __init__(self, tokens: dict[int, bytes], pairs: Sequence[tuple[int, int, int]],
                 special: dict[str, int] | None = None):
        self.tokens, self.special = tokens, special or {}
        single = {t: i for i, t in tokens.items() if len(t) == 1 and i not in self.special.values()}
        self.single = np.array([single.get(bytes([b]), -1) for b in range(256)], np.int64)
        self.lookahead = sufficient_lookahead(pairs, {i: len(t) for i, t in tokens.items()})
        self.base = max(tokens) + 1
        self.merged = np.array([m for _, _, m in pairs] or [0], np.int64)
        keys, first = np.unique(np.array([a * self.base + b for a, b, _ in pairs], np.int64), return_index=True)
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []  # keys and ranks by hash; what collides goes to the next
        while len(keys):
            slot = self._slot(keys, len(self.tables))
            _, at = np.unique(slot, return_index=True)
            table, rank = np.full(1 << 18, -1, np.int64), np.zeros(1 << 18, np.int64)
            table[slot[at]], rank[slot[at]] = keys[at], first[at]
            self.tables.append((table, rank))
            keys, first = np.delete(keys, at), np.delete(first, at)

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) % (1 << 64))
        return (keys.astype(np.uint64) * factor >> np.uint64(46)).astype(np.int64)

    @classmethod
    def read(cls, tokenizer_json: str) -> Merges:
        """The merges of a byte-level tokenizer, from its JSON text."""
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        tokens = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items() if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        return cls(tokens | {i: t.encode() for t, i in special.items()},
                   [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of merges where there is none."""
        key = left * self.base + right
        out = np.full(len(key), len(self.merged))
        for level, (table, rank) in enumerate(self.tables):
            slot = self._slot(key, level)
            hit = np.flatnonzero(table[slot] == key)
            out[hit] = rank[slot[hit]]
        return out


def sufficient_lookahead(pairs: Sequence[tuple[int, int, int]], length: dict[int, int]) -> int:
    """Bytes after a token's end that settle it, for merges ``(left, right, merged)`` in rank order.

    Text that follows reaches leftwards only by a merge that takes in the token
    before the changed part. The next such merge has a later rank, and its right side
    is that token or grew from it. So the longest chain of this kind, in bytes, bounds
    the reach.
    """
    reach: dict[int, int] = {}         # of a chain that ends by taking in this token
    lefts: dict[int, set[int]] = {}    # the tokens with which a merged token can begin
    for left, right, merged in pairs:
        chain = length[left] + max(reach.get(t, 0) for t in lefts.get(right, set()) | {right})
        reach[left] = max(reach.get(left, 0), chain)
        lefts.setdefault(merged, set()).update(lefts.get(left, set()) | {left})
    return max(reach.values(), default=0)


def merge(data: bytes, lengths: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize many short pieces at once.

    ``data`` holds their bytes one after the other. Each round applies to every piece
    its earliest merge, wherever it fits from the left; a piece without one is done.
    Returns all token ids in order and the number of tokens of each piece.
    """
    none = len(merges.merged)
    ids = merges.single[np.frombuffer(data, np.uint8)]
    piece = np.repeat(np.arange(len(lengths)), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(ids):
        rank = np.full(len(ids), none)
        rank[:-1] = merges.rank_of(ids[:-1], ids[1:])
        last = np.append(piece[1:] != piece[:-1], True)
        rank[last] = none
        starts = np.flatnonzero(np.append(True, last[:-1]))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
        ended = best == none
        if ended.any():
            done.append((ids[ended], piece[ended]))
            ids, piece, rank, best = ids[~ended], piece[~ended], rank[~ended], best[~ended]
            if not len(ids):
                break
        fits = rank == best
        if (overlaps := fits[1:] & fits[:-1]).any():  # a run of one token: every other pair, from its left
            at = np.arange(len(fits))
            begin = np.maximum.accumulate(np.where(fits & ~np.append(False, overlaps), at, 0))
            fits &= (at - begin) % 2 == 0
        ids[fits] = merges.merged[rank[fits]]
        stay = ~np.append(False, fits[:-1])
        ids, piece = ids[stay], piece[stay]
    if not done:
        return ids, np.zeros(len(lengths), np.int64)
    piece = np.concatenate([p for _, p in done])
    return np.concatenate([i for i, _ in done])[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(lengths))


def encode_stream(chunks: Iterable[bytes], merges: Merges, windows: int = 16) -> Iterator[np.ndarray]:
    """Token ids of one long piece that arrives in chunks.

    Never holds more than ``windows`` lookaheads of bytes: tokens that the bytes behind
    them have settled are emitted, and encoding goes on from their end.
    """
    held, size = b"", windows * (merges.lookahead + 1)
    for chunk in chunks:
        at = 0
        while at < len(chunk):
            take = size - len(held)
            held, at = held + chunk[at:at + take], at + take
            if len(held) == size:
                ids, _ = merge(held, np.array([size]), merges)
                ends = np.cumsum([len(merges.tokens[i]) for i in ids.tolist()])
                settled = int(np.searchsorted(ends, size - merges.lookahead, "right"))
                yield ids[:settled]
                held = held[ends[settled - 1]:]
    if held:
        yield merge(held, np.array([len(held)]), merges)[0]


def encode_runs(runs: Sequence[str], merges: Merges) -> list[bytes]:
    """The ids of each run of text, as the bytes of 32-bit integers."""
    if len(runs) > TOGETHER:
        return [ids for i in range(0, len(runs), TOGETHER) for ids in encode_runs(runs[i:i + TOGETHER], merges)]
    long = 16 * (merges.lookahead + 1)
    pieces = [[p.encode("utf-8", "replace") for p in PIECES.findall(r)] for r in runs]
    flat = [p if len(p) <= long else b"" for own in pieces for p in own]
    ids, counts = merge(b"".join(flat), np.array([*map(len, flat)], np.int64), merges)
    data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(np.append(0, counts))).tolist()
    starts = np.cumsum([0, *map(len, pieces)]).tolist()
    out = [data[ends[a]:ends[b]] for a, b in zip(starts, starts[1:])]
    for k in [k for k, run in enumerate(runs) if len(run) > long // 4]:  # a character has four bytes at most
        out[k] = b"".join(b"".join(i.astype("<i4").tobytes() for i in encode_stream([p], merges)) if len(p) > long
                          else data[ends[i]:ends[i + 1]] for i, p in enumerate(pieces[k], starts[k]))
    return out


class Runs:
    """Encodes whole texts run by run and remembers the runs seen, since most recur.

    A text is cut before its blanks (``split_runs``), and each distinct run is encoded once.
    ``encode`` turns a list of runs into their ids as bytes of ``kind``.
    """

    def __init__(self, encode: Callable[[Sequence[str]], list[bytes]], special: dict[str, int], kind: str,
                 remembered: int = REMEMBERED):
        self.encode = encode
        self.special = {t: np.array([i], kind).tobytes() for t, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True) or ["(?!)"])) + ")")
        self.seen = Recent(remembered)  # without the blank before them

    def texts(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; strings of special tokens in it become their ids."""
        marked = [i for i, t in enumerate(texts) if t and any(mark in t for mark in self.special)]
        if marked:
            parts = [self.cut.split(texts[i]) for i in marked]
            encoded = iter(self.texts([p for own in parts for p in own if p not in self.special]))
            out = self.texts([None if t and any(mark in t for mark in self.special) else t for t in texts])
            for i, own in zip(marked, parts):
                out[i] = b"".join(self.special[p] if p in self.special else next(encoded) for p in own)
            return out
        lists = split_runs(pa.array(texts, pa.string()))
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
        coded = lists.flatten().dictionary_encode()
        runs, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().copy()
        new = self.seen.missing(runs)
        self.seen.values.update(zip(new, self.encode([" " + r for r in new])))
        first = np.flatnonzero(np.diff(ends))  # no blank stands before the first run of a text
        starts = ends[first]
        openings = self.encode([runs[i] for i in at[starts]])
        at[starts] = len(runs) + np.arange(len(starts))
        ids = pa.array([*map(self.seen.values.__getitem__, runs), *openings], pa.binary()).take(pa.array(at))
        if not len(ids):
            return [b""] * len(texts)
        bounds = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)[ends].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])]


def id_lists(parts: Sequence[bytes], kind: str) -> pa.ListArray:
    """Arrays of ids, given as bytes, as one Arrow list array."""
    size = np.dtype(kind).itemsize
    ends = np.cumsum([0] + [len(p) // size for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(parts), kind).astype(np.int32)))


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a byte-level BPE tokenizer, by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_col: str = "ids",
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Append the token ids of every whole text as ``ids_col`` (array of int).

    A null or empty text has an empty array. No token is added at either end. Strings
    of special tokens in a text become those tokens. Texts of any length are encoded
    whole.
    """
    encoder = _encoder(docs, tokenizer_json)

    def prepare():
        runs, _ = encoder()
        return lambda texts: [id_lists(runs.texts(texts), "<i4")]

    return map_texts(docs, text_col, {ids_col: "array<int>"}, prepare, keep)


def _encoder(docs: DataFrame, tokenizer_json: str) -> Callable[[], tuple[Runs, Merges]]:
    shared = share(docs.sparkSession, Merges.read(tokenizer_json))

    def start():
        merges = shared()
        return Runs(lambda new: encode_runs(new, merges), merges.special, "<i4"), merges

    return once_per_worker(docs.sparkSession, start)  # runs recur from task to task


class Decoder:
    """Ids in, text out: keeps the bytes of an unfinished character until more ids come."""

    def __init__(self, tokens: pa.BinaryArray):
        self.tokens = tokens  # the bytes of each id
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: pa.Array) -> str:
        """The text that these ids complete; null ids and ids outside the vocabulary are skipped."""
        known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        found = self.tokens.take(ids.filter(known))
        return self.state.decode(pc.binary_join(pa.ListArray.from_arrays([0, len(found)], found), b"")[0].as_py())

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


def token_bytes(tokens: dict[int, bytes]) -> pa.BinaryArray:
    """The bytes of each id; ids without a token have none."""
    return pa.array([tokens.get(i, b"") for i in range(1 + max(tokens))], pa.binary())


def decode_lists(lists: pa.ListArray, tokens: pa.BinaryArray, at_once: int = 65_536) -> pa.StringArray:
    """The text of each list of ids, decoded ``at_once`` ids at a time."""
    texts = []
    for ids in lists:
        decoder, values = Decoder(tokens), ids.values
        texts.append("".join(decoder.feed(values[i:i + at_once])
                             for i in range(0, len(values or ()), at_once)) + decoder.finish())
    return pa.array(texts, pa.string())


def round_trip(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_col: str = "ids",
               decoded_col: str = "decoded", keep: Sequence[str] | None = None) -> DataFrame:
    """Append the token ids of every whole text, and the text that these ids decode to.

    Gives what ``encode_texts`` and then ``decode_ids`` give, null and empty texts included,
    in one Python worker per task instead of two.
    """
    encoder = _encoder(docs, tokenizer_json)

    def prepare():
        runs, merges = encoder()
        tokens = token_bytes(merges.tokens)

        def compute(texts):
            ids = id_lists(runs.texts(texts), "<i4")
            return [ids, decode_lists(ids, tokens)]

        return compute

    return map_texts(docs, text_col, {ids_col: "array<int>", decoded_col: "string"}, prepare, keep)


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "decoded",
               keep: Sequence[str] | None = None, at_once: int = 65_536) -> DataFrame:
    """Append the text of every id array as ``text_col``.

    Null arrays and empty ones give an empty text. Null ids and ids outside the
    vocabulary are skipped; bytes that are not valid UTF-8 become U+FFFD.
    """
    shared = share(encoded.sparkSession, Merges.read(tokenizer_json).tokens)
    kept = [c for c in (encoded.columns if keep is None else keep) if c != text_col]
    alone = ids_col not in kept
    source = encoded.select(*kept, *([ids_col] if alone else []))
    at = source.columns.index(ids_col)
    schema = source.select(*kept).schema.add(text_col, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared())
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))] + [decode_lists(batch.column(at), tokens, at_once)],
                names=[*kept, text_col])

    return source.mapInArrow(run, schema)
