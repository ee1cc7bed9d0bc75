"""Labelled bins over a numeric column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bins(x: Column, edges: Sequence[float], labels: Sequence[str], closed: str = "right") -> Column:
    """Struct ``(label, ordinal)`` of the bin holding ``x``; NULL outside every bin.

    ``edges`` has one more entry than ``labels`` and may end with ``inf``.
    ``closed="right"`` gives ``(a, b]`` bins, ``closed="left"`` gives ``[a, b)``.
    Ordinals count from 1.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    label = None
    ordinal = None
    for i, name in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if closed == "right":
            cond = (x > F.lit(lo)) & (F.lit(True) if math.isinf(hi) else x <= F.lit(hi))
        else:
            cond = (x >= F.lit(lo)) & (F.lit(True) if math.isinf(hi) else x < F.lit(hi))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        ordinal = F.when(cond, F.lit(i + 1)) if ordinal is None else ordinal.when(cond, F.lit(i + 1))
    return F.struct(label.alias("label"), ordinal.alias("ordinal"))
