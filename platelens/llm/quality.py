"""Quality rules: text statistics and a learned decision list, all as Spark expressions.

Statistics of labelled texts teach an ordered list of short rules of the form
"symbols a word > 0.4 and words <= 300". Sequential covering finds one rule at a time:
it grows a conjunction by the threshold that gains most, prunes it on texts that did
not grow it, and leaves the texts it covers out of the search for the next rule. The
list is plain to read and becomes one conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"

#: What rules may test, as expressions over the statistics.
MEASURES = {
    "words": "cast(n_words as double)",
    "letters_a_word": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "cast(n_dup_lines as double)",
}

#: Shares of the labelled texts at which thresholds are tried.
CUTS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 0.98)


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


class Rule(NamedTuple):
    """Texts that meet all conditions are good or bad."""
    conditions: tuple[Condition, ...]
    good: bool

    def column(self) -> Column:
        out = F.lit(True)
        for condition in self.conditions:
            out = out & condition.column()
        return out


def _once(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words that lie in a run of ``size`` words which the text holds more than once."""
    def places(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
        return _once(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0))
                     .otherwise(_once(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))

    def covered(runs: Column) -> Column:
        twice = F.filter(runs, lambda r, k: F.get(runs, k - 1)["h"].eqNullSafe(r["h"])
                         | F.get(runs, k + 1)["h"].eqNullSafe(r["h"]))
        starts = F.sort_array(F.transform(twice, lambda r: r["i"]))
        return _once(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, k: F.least(F.lit(size), F.coalesce(F.get(s, k + 1) - p, F.lit(size)))),
            F.lit(0), lambda total, n: total + n))

    return F.when(F.size(words) < size, F.lit(0)).otherwise(places(words))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for every whole text, with ``id_col``.

    ``n_words``: runs without ASCII white space; ``word_chars``: code points in them;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal
    an earlier line; ``n_repeat_words``: words in three-word windows that occur twice or more.
    Windows are compared by a 64-bit hash within one text. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _once(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).cast("bigint").alias("word_chars"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words")))
    return docs.select(F.col(id_col), counted.alias("counted"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                       _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")) \
        .select(id_col, "counted.n_words", "counted.word_chars", "n_symbols", "n_dup_lines", "counted.n_repeat_words")


def learn_rules(labelled: DataFrame, label_col: str = "good", max_rules: int = 6, max_conditions: int = 3,
                least_covered: int = 5, least_precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules that reject texts, learned by sequential covering.

    ``labelled`` holds text statistics and a label, 1 for good and 0 for bad. Two thirds of
    the rows, by a hash, grow the rules and the rest prune them; each count is one
    aggregation in Spark. A rule must be right for ``least_precision`` of the texts that it
    covers, on either part. Without texts of both kinds the list is empty.
    """
    names = [*MEASURES]
    cuts = labelled.agg(*[F.percentile_approx(F.expr(MEASURES[m]), list(CUTS), 10_000).alias(m) for m in names]).first()
    thresholds = {m: sorted(set(cuts[m] or ())) for m in names}
    if not any(thresholds.values()):
        return []

    def level_of(measure: str) -> Column:
        """How many thresholds lie below the value."""
        value = F.expr(MEASURES[measure])
        return F.size(F.filter(F.array(*map(F.lit, thresholds[measure])), lambda t: value > t))

    level = [F.struct(F.lit(m).alias("measure"), level_of(m).alias("level")) for m in names if thresholds[m]]
    part = F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0

    def counts(rows: DataFrame) -> tuple[int, int]:
        r = rows.agg(F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)).first()
        return r[0], r[1]

    def best(rows: DataFrame, bad: int, good: int) -> tuple[float, Condition, int, int] | None:
        """The condition with the largest gain, from one count by measure and level."""
        found: dict[str, dict[int, list[int]]] = {m: {} for m in names}
        for r in rows.select(F.explode(F.array(*level)).alias("x"), label_col).groupBy("x.measure", "x.level", label_col).count().collect():
            found[r["measure"]].setdefault(r["level"], [0, 0])[r[label_col]] += r["count"]
        top = None
        for m, by_level in found.items():
            p = n = 0
            for k, t in enumerate(thresholds[m]):
                p, n = p + by_level.get(k, [0, 0])[0], n + by_level.get(k, [0, 0])[1]
                for above, bads, goods in ((False, p, n), (True, bad - p, good - n)):
                    if bads >= least_covered and bads + goods < bad + good:
                        gain = bads * (math.log2(bads / (bads + goods)) - math.log2(bad / (bad + good)))
                        if top is None or gain > top[0] + 1e-9:
                            top = (gain, Condition(m, above, t), bads, goods)
        return top

    rules: list[Rule] = []
    rest = labelled.where(F.col(label_col).isin(0, 1))
    for _ in range(max_rules):
        grow, prune = rest.where(~part), rest.where(part)
        bad, good = counts(grow)
        chosen: list[Condition] = []
        while bad >= least_covered and good and len(chosen) < max_conditions:
            top = best(grow, bad, good)
            if top is None or top[0] <= 0:
                break
            chosen.append(top[1])
            grow, bad, good = grow.where(top[1].column()), top[2], top[3]
        if not chosen:
            break
        pruned = [Rule(tuple(chosen[:k]), False) for k in range(len(chosen), 0, -1)]
        held = prune.agg(*[F.count_if(r.column() & (F.col(label_col) == y)) for r in pruned for y in (0, 1)]).first()
        worth = [((held[2 * k] + 1) / (held[2 * k] + held[2 * k + 1] + 1.2), held[2 * k], k) for k in range(len(pruned))]
        precision, _, k = max(worth)
        grown = counts(rest.where(~part).where(pruned[k].column()))
        if precision < least_precision or grown[0] < least_precision * sum(grown):
            break
        rules.append(pruned[k])
        rest = rest.where(~pruned[k].column())
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """The rules as one conditional expression; the first that holds decides, and without one a text is good."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(rule.column(), F.lit(rule.good)).otherwise(out)
    return out


def filter_by_rules(docs: DataFrame, labels: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> DataFrame:
    """Statistics of every text with ``base_failed`` and ``kept``.

    ``base_failed`` is true for texts with fewer than 50 words or with more than half of
    them in repeated windows. ``kept`` is false for those, else the verdict of the list
    learned from the other texts with ``labels``. Statistics are computed once and kept in a new folder at
    ``folder``. Labels other than 0 and 1 are ignored; repeated and null ids are kept.
    """
    text_statistics(docs, id_col, text_col).write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    labelled = counted.join(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("good")), id_col) \
        .drop(id_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled.where(~failed).write.parquet(f"{folder}-labelled")
    rules = learn_rules(docs.sparkSession.read.parquet(f"{folder}-labelled"))
    return counted.withColumns({"base_failed": failed, "kept": ~failed & verdict(rules)})
