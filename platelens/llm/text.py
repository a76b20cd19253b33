"""Helpers shared by the text operators: batch-wise Python steps and word patterns."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Bytes of text that a Python step handles at once, so that its arrays stay small.
SLICE_BYTES = 2_000_000

#: White space, as a set of characters for a regular expression.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_WORD_END = regex.compile(rf"(?<=[^{SPACE}])(?= )")

_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))

_ARROW = {
    "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
}


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send a value of checked size to the executors once; the result returns it inside a task.

    Its classes travel with it, so executors need not have this package installed. A
    Python worker unpacks it once and gives the same object to all its tasks.
    """
    sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get() -> object:
        held = sent.value
        if "value" not in held:
            held["value"] = pickle.loads(held.pop("packed"))  # one copy is enough
        return held["value"]

    return get


def once_per_worker(spark: SparkSession, make: Callable[[], object]) -> Callable[[], object]:
    """Call ``make`` in a Python worker's first task; its later tasks get the same object."""
    sent = spark.sparkContext.broadcast({})

    def get() -> object:
        held = sent.value
        if "made" not in held:
            held["made"] = make()
        return held["made"]

    return get


class Recent:
    """Values by key. Remembers the ``size`` keys that were used last and, up to about as many more, older ones.

    What many texts have in common so stays known, however many rare keys come by.
    """

    def __init__(self, size: int):
        self.size = size
        self.values: dict = {}
        self.older: dict = {}

    def missing(self, keys: Iterable) -> list:
        """The distinct ``keys`` that have no value yet; the values of the others are in ``values`` until the next call."""
        if len(self.values) > self.size:
            self.older, self.values = self.values, {}
        new = []
        for key in keys:
            if key not in self.values:
                if key in self.older:
                    self.values[key] = self.older.pop(key)
                else:
                    new.append(key)
        return new


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values in ``column`` take about ``limit`` bytes."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if size and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, text_col: str, columns: dict[str, str],
              prepare: Callable[[], Callable[[list[str | None]], Sequence[Iterable]]],
              keep: Sequence[str] | None = None, at_once: int = SLICE_BYTES) -> DataFrame:
    """Append columns that a Python function computes from whole texts.

    ``columns`` maps the new names to their SQL types. ``prepare`` runs once per
    task and returns a function that takes a list of texts (``None`` for null)
    and returns one sequence of values per new column. ``keep`` names the
    columns of ``df`` to pass on, all by default. Rows are neither moved nor
    dropped; a kept column with the name of a new one is replaced. The function gets
    about ``at_once`` bytes of text at a time.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in columns]
    arrow = [_ARROW[kind] for kind in columns.values()]
    names = [*kept, *columns]
    alone = text_col not in kept
    source = df.select(*[df[c] for c in kept], *([df[text_col]] if alone else []))
    at = len(kept) if alone else kept.index(text_col)
    schema = T.StructType([df.schema[c] for c in kept]
                          + [T.StructType.fromDDL(f"`{name}` {kind}")[0] for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, at, at_once):
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))]
                    + [v if isinstance(v, pa.Array) else pa.array(v, kind)
                       for v, kind in zip(compute(part.column(at).to_pylist()), arrow)],
                    names=names)
                pa.default_memory_pool().release_unused()  # Arrow would keep the memory of the largest slice so far

    return source.mapInArrow(run, schema)


def split_runs(texts: pa.Array) -> pa.ListArray:
    """Cut each text before every blank that follows another character than white space.

    Tokenizers that put a blank before its word cut there too, so each run can be
    tokenized by itself. Runs come without the blank in front of them. Null and empty
    texts have none.
    """
    texts = pc.replace_with_mask(texts, pc.fill_null(pc.equal(texts, ""), True), pa.scalar(None, texts.type))
    runs = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, f"(^|[{SPACE}]) | $"), False).to_numpy(zero_copy_only=False))
    if len(odd):  # blanks next to other white space
        cut = [[r[k > 0:] for k, r in enumerate(_WORD_END.split(t))] for t in texts.take(pa.array(odd)).to_pylist()]
        order = np.arange(len(texts))
        order[odd] = len(texts) + np.arange(len(odd))
        runs = pa.concat_arrays([runs, pa.array(cut, runs.type)]).take(pa.array(order))
    return runs


def hashed_words(texts: Sequence[str | None], plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in a row, and each text's number of words.

    Words are runs without ASCII white space; with ``plain``, without case and ASCII
    punctuation too.
    """
    words = [t.lower().encode("utf-8", "replace").translate(_SPACED).split() if plain
             else t.encode("utf-8", "replace").split() for t in (t or "" for t in texts)]
    counts = np.array([*map(len, words)], np.int64)
    flat = np.empty(counts.sum(), object)
    at = 0
    for own in words:
        flat[at:at + len(own)] = own
        at += len(own)
    return (pd.util.hash_array(flat, categorize=False) if at else np.empty(0, np.uint64)), counts


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, width, out, done = words, 1, None, 0
    while done < size:
        if size & width:
            out = power[:n] if out is None else mix(out[:n], power[done:done + n])
            done += width
        if done < size:
            power, width = mix(power[:-width], power[width:]), 2 * width
    return out
