"""Joining line-aligned inputs by line number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_by_position(
    parts: Sequence[DataFrame], keys: Sequence[str] = (), text_col: str = "text", sep: str = ","
) -> DataFrame:
    """Join line n of every part with ``sep``, like ``paste -d``.

    Each part has ``(*keys, line_no, text_col)``. The result has one row per
    key and line number found in any part, with ``line`` holding the parts'
    texts in order; a part without that line contributes an empty field.
    All parts are unioned and grouped once on ``(*keys, line_no)``, so the
    zip is one shuffle whatever the number of parts, with at most one row per
    part and key.
    """
    tagged = [
        p.select(*keys, "line_no", F.lit(i).alias("_part"), F.col(text_col).alias("_text")) for i, p in enumerate(parts)
    ]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    grouped = union.groupBy(*keys, "line_no").agg(
        *[F.max(F.when(F.col("_part") == i, F.col("_text"))).alias(f"_p{i}") for i in range(len(parts))]
    )
    line = F.concat_ws(sep, *[F.coalesce(F.col(f"_p{i}"), F.lit("")) for i in range(len(parts))])
    return grouped.select(*keys, "line_no", line.alias("line"))
