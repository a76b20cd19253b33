"""Remove passages that repeat across or within documents.

The words of every document are cut into non-overlapping blocks, half a window
long, which form the index; every rolling run of as many words probes it. Any window
holds a whole block, so a window can only repeat where its blocks are hit. Around the
hits, windows are then compared exactly by fingerprint, the first of each kind stays,
and the others join up to maximal repeats, whose words go.

Only hashes travel, packed by the run of text they come from. What is frequent is
reduced to one entry for each run before it is shuffled, so a passage found in a third
of all documents fills no single task, and pairs of documents are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.llm.text import hashed_words, rolling, slices

_SLICE = 8_000_000


def _places(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a run of ``size`` words fits: position in the row of all words, text, and position in the text."""
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    first = np.repeat(np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0),
                      np.maximum(counts - size + 1, 0))
    inside = np.arange(len(text)) - first
    return (ends - counts)[text] + inside, text, inside


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of an array as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _planes(keys: np.ndarray) -> bytes:
    """Rising 32-bit numbers as differences, bytes of equal weight together, which compresses well."""
    return np.diff(keys.astype("<u4"), prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def repeated_blocks(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Blocks (``doc``, ``block``) whose words also stand at another place, found by rolling probes.

    ``docs`` has the columns ``doc`` and ``text``. The comparison uses 32 bits within a
    bucket, so a few blocks may be listed in error; none is missed.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, _SLICE):
                words, counts = hashed_words(part.column(1).to_pylist())
                at, text, inside = _places(counts, block)
                if not len(at):
                    continue
                wide = (rolling(words, block)[at] >> np.uint64(16)) * np.uint64(buckets)
                names = part.column(0).to_numpy()
                kinds, n = np.unique(wide, return_counts=True)
                anchor = np.flatnonzero(inside % block == 0)
                anchor = anchor[np.argsort(wide[anchor] >> np.uint64(48), kind="stable")]
                own = wide[anchor]
                edges = np.arange(buckets + 1, dtype=np.uint64)
                cuts = np.append(np.searchsorted(kinds >> np.uint64(48), edges[:-1]), len(kinds))
                own_cuts = np.append(np.searchsorted(own >> np.uint64(48), edges[:-1]), len(own))
                low = lambda x: (x >> np.uint64(16)).astype(np.uint32)
                used = np.flatnonzero(np.diff(cuts))
                runs = [(cuts[b], cuts[b + 1]) for b in used]
                again = [kinds[a:b][n[a:b] > 1] for a, b in runs]
                docs_of, blocks_of, keys_of = names[text[anchor]], (inside[anchor] // block).astype("<u4"), low(own)
                mine = [slice(own_cuts[b], own_cuts[b + 1]) for b in used]
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int32()), pa.array([_planes(low(kinds[a:b])) for a, b in runs], pa.binary()),
                    pa.array([_planes(low(x)) for x in again], pa.binary()),
                    pa.array([keys_of[m].tobytes() for m in mine], pa.binary()),
                    pa.array([docs_of[m].astype("<i8").tobytes() for m in mine], pa.binary()),
                    pa.array([blocks_of[m].tobytes() for m in mine], pa.binary())],
                    names=["bucket", "kinds", "again", "keys", "docs", "blocks"])

    def match(table: pa.Table) -> pa.Table:
        columns = {c: [v for v in table.column(c).to_pylist() if v] for c in ("kinds", "again", "keys", "docs", "blocks")}
        join = lambda name, kind: np.frombuffer(b"".join(columns[name]), kind)
        kinds = np.sort(np.concatenate([*map(_from_planes, columns["kinds"]), np.empty(0, np.uint32)]))
        twice = np.concatenate([kinds[1:][kinds[1:] == kinds[:-1]], *map(_from_planes, columns["again"])])
        hit = np.isin(join("keys", "<u4"), np.unique(twice))
        return pa.table({"doc": join("docs", "<i8")[hit], "block": join("blocks", "<u4")[hit].astype(np.int32)})

    packed = docs.select("doc", "text").mapInArrow(
        probe, "bucket int, kinds binary, again binary, keys binary, docs binary, blocks binary")
    return packed.groupBy("bucket").applyInArrow(match, "doc bigint, block int")


def _runs(*same: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Bounds of the stretches where all ``same`` are constant and ``position`` rises by one."""
    new = np.diff(position) != 1
    for s in same:
        new |= s[1:] != s[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [len(position)])) if len(position) else np.zeros(1, np.int64)


def later_windows(hit: DataFrame, window: int, block: int) -> DataFrame:
    """Runs of windows (``doc``, ``start``, ``n``) that also stand earlier, from texts with their hit blocks.

    ``hit`` has the columns ``id``, ``doc``, ``text`` and ``blocks``. Windows travel under
    the least hash of a block in them, so equal ones meet and neighbours stay together.
    """
    names = ["route", "id", "doc", "start", "n", "windows"]
    schema = "route bigint, id bigint, doc bigint, start int, n int, windows binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("id", "ascending"), ("doc", "ascending")])
            for part in slices(batch, 2, _SLICE):
                words, counts = hashed_words(part.column(2).to_pylist())
                at, text, inside = _places(counts, window)
                if not len(at):
                    continue
                # A window counts if all whole blocks in it are hit.
                sizes = counts // block + 2
                base = np.cumsum(sizes) - sizes
                hits = part.column(3)
                flags = np.zeros(sizes.sum(), bool)
                flags[np.repeat(base, np.diff(hits.offsets.to_numpy())) + hits.flatten().to_numpy()] = True
                first = -(-inside // block)
                ok = flags[base[text] + first]
                for k in range(1, window // block):
                    ok &= flags[base[text] + first + k] | ((first + k + 1) * block > inside + window)
                at, text, inside = at[ok], text[ok], inside[ok]
                if not len(at):
                    continue
                small = rolling(words, block)
                least = small[at]
                for k in range(1, window - block + 1):
                    np.minimum(least, small[at + k], out=least)
                whole = rolling(words, window)[at]
                order = np.argsort(whole, kind="stable")
                later = np.zeros(len(at), bool)
                later[order[1:]] = whole[order[1:]] == whole[order[:-1]]
                ids, docs = part.column(0).to_numpy(), part.column(1).to_numpy()
                # The text's own equal rows are one document, so only other documents or starts come later.
                origin = np.maximum.accumulate(np.where(later[order], 0, np.arange(len(order))))
                twin = order[origin]
                later[order] &= (docs[text[order]] != docs[text[twin]]) | (inside[order] != inside[twin])
                for chosen, sent in ((~later, True), (later, False)):
                    t, i, w, m = text[chosen], inside[chosen], whole[chosen], least[chosen]
                    bounds = _runs(t, *([m] if sent else []), position=i)
                    head = bounds[:-1]
                    if len(head):
                        route = m[head].view(np.int64) if sent else docs[t[head]]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(route), pa.array(ids[t[head]]), pa.array(docs[t[head]]), pa.array(i[head], pa.int32()),
                            pa.array(np.diff(bounds), pa.int32()),
                            _binary(w, bounds) if sent else pa.nulls(len(head), pa.binary())], names=names)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[pa.RecordBatch] = []
        for batch in batches:
            known = batch.column(5).is_null()
            yield batch.filter(known).select(["doc", "start", "n"])
            open_rows.append(batch.filter(pc.invert(known)))
        rows = pa.Table.from_batches(open_rows).combine_chunks() if open_rows else None
        if not rows:
            return
        n = rows["n"].to_numpy()
        value = lambda name: np.repeat(rows[name].to_numpy(), n)
        ids, docs = value("id"), value("doc")
        starts = value("start") + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        windows = np.frombuffer(b"".join(rows["windows"].to_pylist()), np.uint64)
        order = np.lexsort((starts, docs, ids, windows))
        w, d, s = windows[order], docs[order], starts[order]
        begins = np.append(True, w[1:] != w[:-1])
        origin = np.maximum.accumulate(np.where(begins, np.arange(len(w)), 0))
        later = np.zeros(len(w), bool)
        later[order] = (d != d[origin]) | (s != s[origin])
        d, s = docs[later], starts[later]
        bounds = _runs(d, position=s)
        yield pa.RecordBatch.from_arrays([pa.array(d[bounds[:-1]]), pa.array(s[bounds[:-1]], pa.int32()),
                                          pa.array(np.diff(bounds), pa.int32())], names=["doc", "start", "n"])

    return hit.select("id", "doc", "text", "blocks").mapInArrow(cut, schema).repartition("route") \
        .mapInArrow(decide, "doc bigint, start int, n int")


def without(words: list[bytes], runs: list[tuple[int, int]], window: int) -> list[bytes]:
    """The words outside the windows of the runs ``(start, n)``."""
    kept, at = [], 0
    for start, n in sorted(runs):
        if start > at:
            kept += words[at:start]
        at = max(at, start + n - 1 + window)
    return kept + words[at:]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Take out each word of a window of ``window`` words that also starts earlier.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by
    single blanks. Words are runs without ASCII white space, compared as they are. Earlier
    means in a document with a smaller id (null ids come first), or in the same one further
    left; windows are judged on the input, not on what is left. Documents that share an id
    are ordered by a hash, and entirely equal rows are one document, which each of them
    returns. Null and empty texts have no words; an empty table gives no rows.
    """
    spark = docs.sparkSession
    block = (window + 1) // 2
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 60_000)
    none = -1 << 63
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(none)).alias("id"),
                        F.coalesce(text_col, F.lit("")).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    hits = repeated_blocks(keyed, block, buckets).groupBy("doc").agg(F.collect_set("block").alias("blocks"))
    marked = keyed.join(hits.hint("shuffle_hash"), "doc", "left").where("blocks is not null")
    runs = later_windows(marked, window, block).groupBy("doc") \
        .agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    # Both joins need the same columns of the texts, so Spark shuffles these once.
    joined = keyed.join(runs.hint("shuffle_hash"), "doc", "left") \
        .select("id", "text", F.col("runs.start").alias("starts"), F.col("runs.n").alias("lengths"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                total, removed, kept = [], [], []
                for text, starts, lengths in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    words = text.encode("utf-8", "replace").split()
                    left = without(words, [*zip(starts, lengths)], window) if starts else words
                    total.append(len(words))
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join(left).decode())
                ids = part.column(0)
                yield pa.RecordBatch.from_arrays([pc.if_else(pc.equal(ids, none), None, ids), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.string())], names=[id_col, "n_words", "n_removed", "kept"])

    return joined.mapInArrow(finish, f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept string")
