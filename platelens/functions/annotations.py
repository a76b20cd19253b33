"""Column expressions for image-annotation requests and replies (web detection).

Replies are parsed with ``from_json`` against a declared schema; malformed or
truncated text yields NULL rather than an error, and array access uses
``get`` so a missing element is NULL, never an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY = T.StructType([
    T.StructField("entityId", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

REPLY_SCHEMA = T.StructType([
    T.StructField("responses", T.ArrayType(T.StructType([
        T.StructField("webDetection", T.StructType([
            T.StructField("webEntities", T.ArrayType(ENTITY)),
        ])),
    ]))),
])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def web_entities(reply: str | Column) -> Column:
    """The entity list of the first response of a reply, or NULL.

    The text must be one JSON value and nothing else: read as the elements of an
    array, it must give exactly one.
    """
    listed = F.from_json(F.concat(F.lit("["), _col(reply), F.lit("]")), T.ArrayType(REPLY_SCHEMA),
                         {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(listed) == 1, F.get(listed, 0))
    first = F.get(parsed.getField("responses"), 0)
    return first.getField("webDetection").getField("webEntities")


def top_label(reply: str | Column) -> Column:
    """Description of the first entity of the first response, as given; NULL if absent.

    Scores play no part: the service's own order decides.
    """
    return F.get(web_entities(reply), 0).getField("description")


def annotation_request(image_uri: str | Column, feature: str = "WEB_DETECTION", max_results: int = 1) -> Column:
    """The JSON request body asking for ``max_results`` results of ``feature`` for one image."""
    body = F.struct(F.array(F.struct(
        F.array(F.struct(F.lit(feature).alias("type"), F.lit(max_results).alias("maxResults"))).alias("features"),
        F.struct(F.struct(_col(image_uri).alias("imageUri")).alias("source")).alias("image"),
    )).alias("requests"))
    return F.to_json(body)
