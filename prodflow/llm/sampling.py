"""Bounded samples of whole texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, group: str, most_chars: int) -> DataFrame:
    """Rows of each ``group``, chosen by a hash of their text, whose texts hold about ``most_chars`` characters in all.

    Texts are taken whole.  One that alone exceeds the bound is left out, so the
    sample stays bounded whatever the table holds.
    """
    fit = rows.where(F.length("text").between(1, most_chars // 4))
    sizes = fit.groupBy(group).agg(F.sum(F.length("text")).alias("chars")).collect()  # one row per group
    share = F.create_map(*[F.lit(v) for row in sizes for v in (row[0], min(1.0, most_chars / row["chars"]))]) if sizes else None
    if share is None:
        return fit.limit(0)
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    return fit.where(draw < F.element_at(share, F.col(group)))
