"""Token-id files: one long id array cut into segments, with compressed document boundaries.

Documents are tokenized in the order of their ids. A segment holds the ids of
successive documents one after the other, in 16 bits each where the vocabulary
allows it. Where each document ends, and which id it has, is kept as an
Elias-Fano sequence: about two bits a document plus the logarithm of the mean gap,
with a select structure that finds any entry without unpacking the others.
Segments are rows of a Parquet table, so any store that Spark can write to holds them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.llm.bpe import Runs
from platelens.llm.text import SLICE_BYTES, once_per_worker, share, slices

#: Ids in a segment before the next one begins.
SEGMENT_IDS = 2_000_000
#: Runs of text whose tokens a Python worker remembers, besides as many older ones.
REMEMBERED = 400_000

_SEGMENTS = ("part int, segment int, start bigint, n_docs int, n_ids bigint, id_bytes int, ids binary, "
             "ends binary, no_id int, first_id bigint, doc_ids binary")


class EliasFano(NamedTuple):
    """A rising sequence of n integers from 0: low bits as they are, high bits as a bitmap of n ones."""
    n: int
    low_bits: int
    low: np.ndarray      # packed bits
    high: np.ndarray     # packed bits; entry i is the i-th one, at position high part + i
    samples: np.ndarray  # position of every 64th one

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        bits = int(int(values[-1]) // n).bit_length() if n else 0
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        return cls(n, bits, np.packbits(low, bitorder="little"), np.packbits(high, bitorder="little"),
                   places[::64].astype(np.uint32))

    def select(self, i: int) -> int:
        """Entry ``i``."""
        at, rest = int(self.samples[i // 64]), i % 64
        byte = at // 8
        ones = int(self.high[byte]) >> at % 8 << at % 8
        while (count := ones.bit_count()) <= rest:
            rest, byte = rest - count, byte + 1
            ones = int(self.high[byte])
        for _ in range(rest):
            ones &= ones - 1
        place = 8 * byte + (ones & -ones).bit_length() - 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i << self.low_bits) | (chunk >> first % 8) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All entries."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        weights = np.left_shift(np.uint64(1), np.arange(self.low_bits, dtype=np.uint64))
        return ((places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)) \
            + (low.astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high)], "<u4")
        return head.tobytes() + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, bits, low, high = np.frombuffer(data, "<u4", 4).tolist()
        return cls(n, bits, np.frombuffer(data, np.uint8, low, 16), np.frombuffer(data, np.uint8, high, 16 + low),
                   np.frombuffer(data, "<u4", offset=16 + low + high))


def library_runs(tokenizer_json: str, kind: str) -> Runs:
    """Runs of text encoded by the tokenizers library, each distinct one once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocab = tokenizer.get_vocab()
    size = np.zeros(1 + max(vocab.values()), np.int64)
    size[[*vocab.values()]] = [*map(len, vocab)]  # byte-level tokens have a character for each byte

    def encode(runs: Sequence[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(runs)
        # words with a blank before them don't touch each other, so many of them go in as one text
        words = [i for i, r in enumerate(runs) if len(r) > 1 and r[0] == " " and not (r[1].isspace() or r[-1].isspace())]
        chosen, ids = [runs[i] for i in words], []
        for i in range(0, len(chosen), 100):
            ids += tokenizer.encode_batch_fast(["".join(chosen[i:i + 100])], add_special_tokens=False)[0].ids
        if words:
            flat, width = np.array(ids), np.dtype(kind).itemsize
            ends = np.cumsum(pc.binary_length(pa.array(chosen, pa.string())).to_numpy())
            cuts = (width * np.append(0, np.searchsorted(np.cumsum(size[flat]), ends) + 1)).tolist()
            data = flat.astype(kind).tobytes()
            for i, a, b in zip(words, cuts, cuts[1:]):
                out[i] = data[a:b]
        others = [*{*range(len(runs))}.difference(words)]
        for i, encoded in zip(others, tokenizer.encode_batch_fast([runs[i] for i in others], add_special_tokens=False)):
            out[i] = np.array(encoded.ids, kind).tobytes()
        return out

    return Runs(encode, special, kind, REMEMBERED)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize every whole text and write the ids at ``path``, in ascending order of ``id_col``.

    ``end_id`` closes each document, so a null or empty text takes one id. Documents
    without an id come first. Repeated ids stay separate documents, in any order.
    An empty table writes no segment. The write fails if ``path`` exists.
    """
    import json
    top = max(json.loads(tokenizer_json)["model"]["vocab"].values())
    kind = "<u2" if max(top, end_id) < 65_000 else "<u4"
    shared = share(docs.sparkSession, tokenizer_json)
    encoder = once_per_worker(docs.sparkSession, lambda: library_runs(shared(), kind))  # runs recur from task to task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, end = encoder(), np.array([end_id], kind).tobytes()
        size, part = np.dtype(kind).itemsize, TaskContext.get().partitionId()
        ids: list[bytes] = []
        names: list[int | None] = []
        start = held = segment = 0

        def row() -> pa.RecordBatch:
            given = np.array([n for n in names if n is not None], np.int64)
            first = int(given[0]) if len(given) else 0
            ends = np.cumsum([len(i) // size for i in ids])
            values = (part, segment, start, len(ids), held, size, b"".join(ids), EliasFano.of(ends).to_bytes(),
                      len(names) - len(given), first, EliasFano.of(given - first).to_bytes())
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(),
                     pa.int32(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              names=[c.split()[0] for c in _SEGMENTS.split(", ")])

        for batch in batches:
            for piece in slices(batch, 1, 2 * SLICE_BYTES):
                for name, data in zip(piece.column(0).to_pylist(), runs.texts(piece.column(1).to_pylist())):
                    if held >= segment_ids:
                        yield row()
                        start, held, segment, ids, names = start + held, 0, segment + 1, [], []
                    ids.append(data + end)
                    names.append(name)
                    held += len(ids[-1]) // size
        if ids:
            yield row()

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, _SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", as_bytes: bool = False) -> DataFrame:
    """The documents of written token files: id, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` is an array of int, or with ``as_bytes`` the little-endian 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    parts = sorted(segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())  # a row per written part
    before = dict(zip([p["part"] for p in parts], np.cumsum([0] + [p["n"] for p in parts]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.append(0, EliasFano.from_bytes(row["ends"]).values().astype(np.int64))
                names = EliasFano.from_bytes(row["doc_ids"]).values().astype(np.int64) + row["first_id"]
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<i4")
                bounds = pa.array(ends * 4 if as_bytes else ends, pa.int32())
                lists = pa.Array.from_buffers(pa.binary(), row["n_docs"], [None, bounds.buffers()[1], pa.py_buffer(ids)]) \
                    if as_bytes else pa.ListArray.from_arrays(bounds, pa.array(ids))
                yield pa.RecordBatch.from_arrays([
                    pa.array([None] * row["no_id"] + names.tolist(), pa.int64()),
                    pa.array(ends[:-1] + row["start"] + before[row["part"]], pa.int64()),
                    pa.array(np.diff(ends), pa.int64()), lists], names=[id_col, "start", "n_tokens", "ids"])

    return segments.mapInArrow(run, f"`{id_col}` bigint, start bigint, n_tokens bigint, "
                                    f"ids {'binary' if as_bytes else 'array<int>'}")
