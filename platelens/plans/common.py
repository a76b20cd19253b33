"""Pieces shared by the jobs: the vocabulary of a table folder, and SQL fragments.

The SQL fragments are DuckDB SQL over views named after the input tables. They
state what several jobs compute and serve as independent checks of the Spark
plans (see ``tests/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platelens.operators.vocabulary import Vocabulary, clean_vocabulary, raw_labels
from platelens.sources.tables import read_table


def load_vocabulary(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Vocabulary]:
    """The cleaned vocabulary of ``tables_dir`` as a frame and as a driver-side list.

    The label file is configuration that is collected anyway, so it is read into one partition:
    cleaning, de-duplication and ranking then need no shuffle and the whole
    load is a single job. Fails when no label remains.
    """
    vocab_df = clean_vocabulary(read_table(spark, tables_dir, "food_labels").coalesce(1))
    vocab = Vocabulary.collect(vocab_df)
    return vocab.frame(spark), vocab


def load_raw_labels(spark: SparkSession, tables_dir: str, drop_repeats: bool = True) -> Vocabulary:
    """Labels exactly as typed (literal mode), as a driver-side list, in one job."""
    return Vocabulary.collect(raw_labels(read_table(spark, tables_dir, "food_labels").coalesce(1),
                                         drop_repeats=drop_repeats))


# --- DuckDB SQL fragments -------------------------------------------------

VOCABULARY_CTE = r"""vocab AS (
  SELECT label, CAST(row_number() OVER (ORDER BY min(line_no)) AS INTEGER) AS priority
  FROM (SELECT line_no, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label FROM food_labels)
  WHERE label <> ''
  GROUP BY label
)"""


def tag_cte(name: str, table: str, text: str) -> str:
    """A CTE ``name(x, tag)``: the tag of every distinct lower-cased text of ``table.text``."""
    return f"""{name} AS (
  SELECT t.x, arg_min(v.label, instr(t.x, v.label) * 1000000 + v.priority) AS tag
  FROM (SELECT DISTINCT lower({text}) AS x FROM {table} WHERE {text} IS NOT NULL) t
  JOIN vocab v ON instr(t.x, v.label) > 0
  GROUP BY t.x
)"""


def num_sql(expr: str) -> str:
    """DuckDB form of the plain-decimal parse: trimmed text as FLOAT, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({expr}) AS FLOAT) END")
