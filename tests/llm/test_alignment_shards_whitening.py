"""Tokenizer alignment, shards and whitening against plain Python, odd rows included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platelens.llm import alignment, bpe, queries, sharding, token_files, whitening

BITS = ["a", " ", "  ", "\n", "\t", "word", "é", "漢字", "<|endoftext|>", "▁", "don't", "12", "!!", "\r\n", "\xa0", "　", "\x00", "🙂",
        "(", "\x85", "<s>"]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    return ["".join(rng.choice(BITS) for _ in range(rng.randrange(1, 10))) for _ in range(1500)] \
        + [None, "", " ", "  ", "long " * 30_000, "x" * 30_000]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_str(bpe.read_tokenizer())


def test_runs_encode_as_the_library_does(odd_texts, library):
    merges = bpe.Merges.read(bpe.read_tokenizer())
    expected = [np.array(e.ids, "<i4").tobytes() for e in library.encode_batch([t or "" for t in odd_texts], add_special_tokens=False)]
    assert token_files.library_runs(bpe.read_tokenizer(), "<i4").texts(odd_texts) == expected
    assert bpe.Runs(lambda new: bpe.encode_runs(new, merges), merges.special, "<i4").texts(odd_texts) == expected


def aligned_by_hand(aligner, text):
    """Groups of one text from whole-text tokens, and its links as pairs of ids."""
    whole = (" " + (text or "")).encode()
    a, b = aligner.a.encode(whole.decode(), add_special_tokens=False).ids, aligner.b.encode(text or "")
    parts_a, parts_b = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return 0, 0, "", []
    ends_a, ends_b = (dict(zip(np.cumsum([*map(len, p)]).tolist(), range(len(p)))) for p in (parts_a, parts_b))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        last_a, last_b = ends_a[end], ends_b[end]
        groups.append(",".join(map(str, a[i:last_a + 1])) + "|" + ",".join(map(str, b[j:last_b + 1])))
        links.append((a[last_a], b[last_b]))
        i, j = last_a + 1, last_b + 1
    return len(a), len(b), ";".join(groups), links


def test_alignment_matches_whole_texts(spark, odd_texts, scratch):
    rows = [*enumerate(odd_texts)] + [(7, odd_texts[7])]
    folder = f"{scratch}/tables"
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, links string") \
        .repartition(5).write.parquet(f"{folder}/documents.parquet")
    found = sorted(map(tuple, queries.tokenizer_alignment(spark, folder).collect()))

    aligner = alignment.Aligner(bpe.read_tokenizer(), alignment.read_piece_model())
    hand = [(i, *aligned_by_hand(aligner, t)) for i, t in rows]
    counts, highest = {}, {}
    for *_, links in hand:
        for pair in links:
            counts[pair] = counts.get(pair, 0) + 1
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    assert queries.tokenizer_alignment(spark, folder).columns == columns
    assert found == sorted((i, a, b, len(links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", len(links),
                            sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
                           for i, a, b, groups, links in hand)


def test_alignment_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(empty, bpe.read_tokenizer(), alignment.read_piece_model(), keep=["doc_id"])
    assert alignment.score_links(aligned).count() == 0


def smallest_by_hand(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        capacity, used, filled = (low + high) // 2, 1, 0
        for size in sizes:
            used, filled = (used + 1, size) if filled + size > capacity else (used, filled + size)
        low, high = (low, capacity) if used <= shards else (capacity + 1, high)
    return low


@pytest.mark.parametrize("count,shards,blocks", [(1, 1, 8), (3, 4, 8), (60, 5, 4), (700, 7, 16), (700, 16, 5000)])
def test_smallest_capacity(spark, count, shards, blocks):
    rng = random.Random(count)
    sizes = [rng.choice([1, 1, 2, 9, 40, 300]) for _ in range(count)]
    ends = np.cumsum(sizes).tolist()
    cuts = sharding.smallest_capacity(spark.createDataFrame([(e,) for e in ends], "end long"), ends[-1], shards, blocks)
    assert set(cuts) <= set(ends) and cuts[-1] == ends[-1]
    assert max(np.diff([0, *cuts])) == smallest_by_hand(sizes, shards)


def test_shards_keep_equal_texts_together(spark):
    rng = random.Random(3)
    rows = [(i, "same text " * 20) for i in range(0, 900, 3)] + [(i, "w" * rng.randrange(1, 200)) for i in range(900)] \
        + [(5, None), (5, ""), (None, "no id"), (None, "no id"), (2 ** 40, "é漢")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int").repartition(6)
    found = sharding.shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard")["size"].sum()
    assert sorted(found["size"]) == sorted(len((t or "").encode()) + 1 for _, t in rows)
    assert (found.groupby(["size", "text_crc32"]).shard.nunique() == 1).all()
    assert sizes[3] == 300 * 201  # the copies alone exceed a quarter
    assert sizes[:3].max() - sizes[:3].min() < 3 * 400
    for _, own in found.groupby("shard"):
        own = own.sort_values("slot")
        assert own.slot.tolist() == [*range(len(own))]
        assert own.doc_id.dropna().is_monotonic_increasing
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(2)
    for rows in (rng.normal(size=(200, 12)) * np.logspace(-5, 2, 12) + 1e4, np.floor(rng.normal(size=(80, 5)) * 2), np.ones((9, 3)),
                 np.repeat(rng.normal(size=(3, 6)), 9, axis=0), np.eye(7).repeat(3, axis=0), rng.normal(size=(3, 8)), rng.normal(size=(6, 1))):
        centred = rows - rows.mean(axis=0)
        half = whitening.Spectrum.empty(rows.shape[1])
        one_by_one = half
        for row in rows:
            one_by_one = one_by_one.add(row[None])
        for found in (one_by_one, half.add(rows[:5]).combine(half.add(rows[5:])) if len(rows) > 5 else half.add(rows)):
            scatter = found.vectors @ np.diag(found.values) @ found.vectors.T
            assert np.allclose(scatter, centred.T @ centred, atol=1e-8 * max(1, np.abs(centred).max() ** 2 * len(rows)))
            assert np.allclose(found.vectors.T @ found.vectors, np.eye(rows.shape[1]), atol=1e-12)


def test_whitening_matches_a_direct_decomposition(spark):
    rng = np.random.default_rng(4)
    rows = np.floor(rng.normal(size=(600, 6)) * [50, 20, 20, 9, 3, 0]) + 1e6  # the last direction has no variance
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0]]
    data = [(i, v, "x") for i, v in enumerate(rows.tolist() + odd)]
    df = spark.createDataFrame(data, "vec_id int, v array<double>, whitened string").repartition(40)
    model = whitening.fit_whitening(df, "v")
    found = whitening.whiten(df, model, "v").orderBy("vec_id").toPandas()
    assert found.vec_id.tolist() == [*range(600)] and model.n == 600 and model.identity_error < 1e-10
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, values[::-1], rtol=1e-9, atol=1e-9)
    assert np.allclose(model.explained, values[::-1] / values.sum(), atol=1e-12)
    white = np.array([[np.nan if x is None else x for x in v] for v in found.whitened], float)
    assert np.isnan(white[:, 5]).all()
    expected = (rows - rows.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(white[:, :5]), np.abs(expected), atol=1e-7)
    assert whitening.fit_whitening(df.where(F.col("vec_id") >= 600).where("v is null"), "v") is None


def test_common_runs_are_aligned_once(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    aligner, aligned = alignment.Aligner(bpe.read_tokenizer(), alignment.read_piece_model()), []
    align = aligner._align
    monkeypatch.setattr(aligner, "_align", lambda runs: aligned.extend(runs) or align(runs))
    for i in range(20):
        aligner.look_up(["common", f"rare{i}", f"odd{i}"])
    assert aligned.count("common") == 1
