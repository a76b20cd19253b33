"""Group near-duplicate documents by weighted MinHash.

A text is a weighted set of five-word shingles. A shingle weighs its count times the
mean rarity of its words in the corpus. Improved consistent weighted sampling draws
from each set samples that two sets share with a chance equal to their weighted
Jaccard similarity. Texts that agree in all samples of a band are candidates, and
those whose similarity, computed from the full sets, reaches the threshold are linked.
Groups are the connected components of the links.

Copies of one text are reduced to one before that. In each bucket of a band, the members
that collide most elsewhere are compared with all others, then leave; this goes on while
members of the bucket lie in different groups. So a large bucket of similar texts needs
few comparisons.

Pairs that cannot reach the threshold are not compared: if texts of weights x and y have
a similarity of t, they share a weight of t (x + y) / (1 + t). A text shares at most its
weight without the shingles that no other text has, so its partners have a greatest
possible weight, its *room*. Edited copies that have drifted apart fall out by that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platelens.llm.text import hashed_words, map_texts, rolling, share
from platelens.session import materialize, new_run_dir

SHINGLE = 5
#: Two texts at the threshold of 0.8 share a band with a chance of 0.998, at 0.6 any one band with only 0.08.
BANDS, ROWS = 16, 5
#: Word frequencies are counted by hash in so many cells, whatever the size of the corpus.
CELLS = 1 << 16
#: Members of a bucket that are compared with all others in the first round, and in each later one.
CENTRES = (6, 500)
#: Bits of the filter that tells texts with candidates from most others.
FILTER_BITS = 1 << 24

#: The order in which members of a bucket are compared with the others. Small groups come first: once they are
#: settled, the others often lie in one group. Then those that collide most elsewhere.
TURN = ("own", "late", "text")

_TABLE = 1 << 12


def word_rarity(docs: DataFrame, text_col: str) -> np.ndarray:
    """For each cell of word hashes, the log of all texts over those with a word of the cell, plus one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                words, counts = hashed_words(batch.column(0).slice(i, 500).to_pylist(), plain=True)
                owner = np.repeat(np.arange(len(counts)), counts) * CELLS
                cells += np.bincount(np.unique(owner + (words % np.uint64(CELLS)).astype(np.int64)) % CELLS, minlength=CELLS)
                texts += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(CELLS), -1)), pa.array(np.append(cells, texts))],
                                         names=["cell", "n"])

    counted = docs.select(text_col).mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = {r["cell"]: r["n"] for r in counted.collect()}  # CELLS rows
    total = found.pop(-1, 0)
    return 1 + np.log((total + 1) / (np.array([found.get(c, 0) for c in range(CELLS)]) + 1))


def weighted_shingles(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, rising, and the weight of each in steps of 1/16 of a power of two."""
    shingles, n = np.unique(rolling(words, SHINGLE), return_inverse=True)
    if not len(shingles):
        return shingles.astype(np.uint32), np.empty(0, np.uint8)
    rare = np.convolve(rarity[(words % np.uint64(CELLS)).astype(np.int64)], np.full(SHINGLE, 1 / SHINGLE), "valid")
    level = np.clip(np.rint(16 * np.log2(np.maximum(np.bincount(n, rare), 1e-3))) + 64, 0, 255).astype(np.uint8)
    short = (shingles >> np.uint64(32)).astype(np.uint32)  # rising too
    return short, level


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the random numbers that sampling reads by hash: r and c from Gamma(2, 1), b uniform."""
    rng = np.random.default_rng(20)
    r, c = rng.gamma(2, 1, _TABLE), np.log(rng.gamma(2, 1, _TABLE * 4))
    return np.maximum(r, 1e-3).astype(np.float32), rng.random(_TABLE).astype(np.float32), c.astype(np.float32)


def sample(shingles: np.ndarray, level: np.ndarray, tables: tuple[np.ndarray, ...], samples: int) -> np.ndarray:
    """Consistent weighted samples of a set: one number for each, equal in two sets by their similarity."""
    r_of, b_of, c_of = tables
    factors = np.random.default_rng(7).integers(1 << 40, 1 << 62, samples).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    column, least, out = np.arange(samples), np.full(samples, np.inf), np.zeros(samples, np.uint64)
    for i in range(0, len(shingles), 2048):
        own = shingles[i:i + 2048].astype(np.uint64)
        log_weight = ((level[i:i + 2048].astype(np.float32) - 64) * np.float32(np.log(2) / 16))[:, None]
        x = (own + np.uint64(0x9E3779B97F4A7C15))[:, None] * factors
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xD6E8FEB86659FD93)
        at = (x >> np.uint64(52)).astype(np.int32)
        r, b = r_of[at], b_of[at]
        t = np.floor(log_weight / r + b)
        value = c_of[(x >> np.uint64(38)).astype(np.int32) & (4 * _TABLE - 1)] - r * (t - b + 1)
        best = value.argmin(axis=0)
        lower = value[best, column] < least
        drawn = (own[best] << np.uint64(16)) + (t[best, column].astype(np.int64) & 0xFFFF).astype(np.uint64)
        least, out = np.where(lower, value[best, column], least), np.where(lower, drawn, out)
    return out


def weigh(level: np.ndarray) -> np.ndarray:
    return np.exp2((level.astype(np.float64) - 64) / 16)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of the smaller weights over that of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], return_indices=True)
    x, y = weigh(a[1]), weigh(b[1])
    both = float(np.minimum(x[i], y[j]).sum())
    return both / (float(x.sum() + y.sum()) - both) if both else 0.0


def band_keys(shingles: np.ndarray, level: np.ndarray, tables: tuple[np.ndarray, ...]) -> list[int]:
    """A text's bucket in each band."""
    band = sample(shingles, level, tables, BANDS * ROWS).reshape(BANDS, ROWS)
    keys = band[:, 0].copy()
    for k in range(1, ROWS):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + band[:, k]
    return (keys * np.uint64(BANDS) + np.arange(BANDS, dtype=np.uint64)).view(np.int64).tolist()


def _in_bands(tables: tuple[np.ndarray, ...]) -> Callable[[np.ndarray, np.ndarray], list[int]]:
    """A text's weight in thousandths, then its buckets."""
    return lambda shingles, level: [round(1000 * float(weigh(level).sum())), *band_keys(shingles, level, tables)]


def map_shingles(docs: DataFrame, kind: str, rarity: Callable[[], np.ndarray], start: Callable[[], Callable]) -> DataFrame:
    """Append ``found``, what the function that ``start`` makes returns for a text's weighted shingles.

    ``docs`` has ``text``, a hash of ``words``. The value is null for texts below five words
    and for one that stood a few rows before, so copies add little.
    """
    def prepare():
        rare, use = rarity(), start()

        def many(texts):
            words, counts = hashed_words(texts, plain=True)
            seen: set[str | None] = set()
            out = []
            for text, n, end in zip(texts, counts, np.cumsum(counts)):
                shingles = () if text in seen or n < SHINGLE else weighted_shingles(words[end - n:end], rare)
                out.append(use(*shingles) if len(shingles) else None)
                seen.add(text)
            return [out]

        return many

    return map_texts(docs, "words", {"found": kind}, prepare, ["id", "text"])


def write_sketch(shingles: np.ndarray, level: np.ndarray) -> bytes:
    """Shingles as differences, bytes of equal weight together, and their levels."""
    steps = np.diff(shingles, prepend=np.uint32(0)).astype("<u4")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes() + level.tobytes()


def read_sketch(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(5, -1)
    return np.cumsum(np.ascontiguousarray(planes[:4].T).view("<u4").ravel(), dtype=np.uint32), planes[4]


def sketches_of(members: DataFrame, docs: DataFrame, rarity: Callable[[], np.ndarray]) -> DataFrame:
    """The weighted shingles (``text``, ``sketch``) of all texts in ``members``, and of some others.

    Texts are told apart by a bit filter of fixed size, so most others cost nothing and the
    texts themselves are not shuffled.
    """
    slot = F.pmod("text", F.lit(FILTER_BITS))
    rows = members.groupBy((slot / 64).cast("int").alias("at")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(text, {FILTER_BITS}) % 64 as int))")).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for r in rows:  # one for each 64 bits at most
        bits[r["at"]] = r["bits"]
    wanted = share(docs.sparkSession, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = wanted()
        for batch in batches:
            at = np.mod(batch.column(1).to_numpy(), FILTER_BITS)
            yield batch.filter(pa.array(filled[at // 64] >> (at % 64) & 1 == 1))

    likely = docs.select("id", "text", "words").mapInArrow(run, docs.select("id", "text", "words").schema)
    return map_shingles(likely, "binary", rarity, lambda: write_sketch).where("found is not null") \
        .groupBy("text").agg(F.first("found").alias("sketch"))


def similar_pairs(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The pairs of texts (``a``, ``b``) whose weighted Jaccard similarity reaches the threshold."""
    both = pairs.join(sketched.select(F.col("text").alias("a"), F.col("sketch").alias("one")), "a") \
        .join(sketched.select(F.col("text").alias("b"), F.col("sketch").alias("other")), "b").select("a", "b", "one", "other")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similarity(read_sketch(x.as_py()), read_sketch(y.as_py())) >= threshold
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(verify, "a bigint, b bigint")


def own_weight(texts: DataFrame, sketched: DataFrame) -> DataFrame:
    """The weight of the shingles that only one of the texts has (``text``, ``alone`` in thousandths)."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles, level = read_sketch(data.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(level), text, np.int64)), pa.array(shingles.astype(np.int64)),
                                                  pa.array(1000 * weigh(level))], names=["text", "shingle", "weight"])

    return sketched.join(texts, "text", "left_semi").select("text", "sketch") \
        .mapInArrow(spread, "text bigint, shingle bigint, weight double") \
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("text").alias("text"), F.min("weight").alias("weight")).where("n = 1") \
        .groupBy("text").agg(F.sum("weight").alias("alone"))


def components(links: DataFrame) -> DataFrame:
    """The group of each linked text, named by its smallest member: ``text``, ``group``."""
    spark = links.sparkSession
    edges = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                        new_run_dir(spark, "links"))
    groups = materialize(edges.groupBy(F.col("a").alias("text")).agg(F.least(F.first("a"), F.min("b")).alias("group")),
                         new_run_dir(spark, "groups"))
    while True:
        seen = edges.join(groups, edges["b"] == groups["text"]).groupBy("a").agg(F.min("group").alias("lower"))
        lower = groups.join(seen, groups["text"] == seen["a"]).select("text", F.least("group", "lower").alias("group"))
        further = groups.select(F.col("text").alias("group"), F.col("group").alias("next"))
        new = materialize(lower.join(further, "group").select("text", F.least("group", "next").alias("group")),
                          new_run_dir(spark, "groups"))
        if new.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first() == groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first():
            return new
        groups = new


def pairs_with(centres: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs of a centre and another member of its bucket that may be similar (``a``, ``b``), each once.

    Both tables have ``band``, ``text``, ``weight``, ``room``, ``group``, the columns of ``TURN``, and ``bands``,
    all buckets that a text shares with others. Similar texts meet in many of them, but are paired only in the
    lowest one, and only by the one whose turn comes first.
    """
    centre = {c: F.col(f"centre_{c}") for c in centres.columns if c != "band"}
    met = members.join(centres.select("band", *[F.col(c).alias(f"centre_{c}") for c in centre]), "band")
    return met.where((F.col("group") != centre["group"]) & (F.col("weight") <= centre["room"]) & (centre["weight"] <= F.col("room"))
                     & (F.struct(*[centre[c].alias(c) for c in TURN]) < F.struct(*TURN))
                     & (F.array_min(F.array_intersect("bands", centre["bands"])) == F.col("band"))) \
        .select(F.least("text", "centre_text").alias("a"), F.greatest("text", "centre_text").alias("b"))


def group_texts(buckets: DataFrame, docs: DataFrame, rarity: Callable[[], np.ndarray], threshold: float) -> DataFrame | None:
    """Groups of similar texts (``text``, ``group``) from their buckets (``text``, ``weight``, ``band``); None without any bucket of two."""
    spark = buckets.sparkSession
    rows = buckets.distinct()
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(rows.join(sizes, "band").select("band", "text", "weight", "size"), new_run_dir(spark, "buckets"))
    if not members.take(1):
        return None
    sketched = materialize(sketches_of(members, docs, rarity), new_run_dir(spark, "sketches"))
    met = members.groupBy("text").agg((-F.sum("size")).alias("late"), F.collect_list("band").alias("bands"))
    # Rounding makes the room a little larger, never smaller.
    room = lambda alone: (F.col("weight") - alone) * (1 + 1 / threshold) * 1.0001 - F.col("weight") + 2
    members = materialize(members.join(met, "text").select("band", "text", "weight", "late", "bands", F.col("text").alias("group"),
                                                           F.lit(1).alias("own"), room(F.lit(0)).alias("room")), new_run_dir(spark, "met"))
    links = groups = None
    while members.take(1):
        centres = materialize(members.withColumn("rank", F.row_number().over(Window.partitionBy("band").orderBy(*TURN)))
                              .where(F.col("rank") <= CENTRES[links is not None]).drop("rank"), new_run_dir(spark, "centres"))
        found = materialize(similar_pairs(pairs_with(centres, members), sketched, threshold), new_run_dir(spark, "similar"))
        links = found if links is None else links.unionAll(found)
        groups = components(links)
        rest = members.select("band", "text", "weight", "late", "bands") \
            .join(centres.select("band", "text"), ["band", "text"], "left_anti") \
            .join(groups, "text", "left").withColumn("group", F.coalesce("group", "text"))
        own = rest.groupBy("band", "group").agg(F.count("*").alias("own"))
        several = own.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
        rest = materialize(rest.join(own.join(several, "band"), ["band", "group"]), new_run_dir(spark, "rest"))
        alone = own_weight(rest.select("text").distinct(), sketched)
        lightest = rest.groupBy("band").agg(F.min("weight").alias("lightest"))
        members = materialize(rest.join(alone, "text", "left").withColumn("room", room(F.coalesce("alone", F.lit(0.0))))
                              .join(lightest, "band").where("room >= lightest and room >= weight * %r" % threshold)
                              .select("band", "text", "weight", "late", "bands", "group", "own", "room"), new_run_dir(spark, "buckets"))
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Assign every document to its group of near duplicates.

    Returns ``id_col``, ``text_hash``, ``group`` (the smallest id in the group), ``group_size``
    in rows, and ``kept``, true for the rows that stand for their group. Equal texts are
    always together, null and empty ones too; texts below five words are grouped only with
    equal ones. Words count without case and punctuation. A null id is larger than all
    others. Rows that repeat a kept id and its text are kept as well; ``text_hash`` tells
    them from other rows with the same id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("words")) \
        .withColumn("text", F.xxhash64("words"))
    rarity = share(spark, word_rarity(keyed, "words"))
    banded = materialize(map_shingles(keyed, "array<bigint>", rarity, lambda: _in_bands(_draws())), new_run_dir(spark, "bands"))
    buckets = banded.select("text", F.col("found")[0].alias("weight"), F.explode(F.slice("found", 2, BANDS)).alias("band"))
    groups = group_texts(buckets, keyed, rarity, threshold)
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text"))
    texts = banded.groupBy("text").agg(first.alias("first"), F.count("*").alias("n"))
    if groups is not None:
        texts = texts.join(groups, "text", "left").withColumn("group", F.coalesce("group", "text"))
        whole = texts.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        texts = texts.select("text", "group").join(whole, "group").select("text", "first", "n")
    return banded.select("id", "text").join(texts, "text").select(
        F.col("id").alias(id_col), F.col("text").alias("text_hash"), F.col("first.id").alias("group"),
        F.col("n").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text") == F.col("first.text"))).alias("kept"))
