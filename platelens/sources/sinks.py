"""Table sinks: an explicit save mode, optional partitioning, format pass-through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def table_sink(df: DataFrame, target: str, format: str = "parquet", mode: str = "errorifexists",
               partition_by: Sequence[str] | None = None, **options: str) -> None:
    """Write ``df`` to ``target`` (a path) in ``format`` with an explicit ``mode``.

    The default mode fails when the target exists, leaving it unchanged;
    ``'overwrite'`` replaces it and ``'append'`` adds rows. Other formats,
    such as a database connector, receive ``options`` as given.
    """
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
