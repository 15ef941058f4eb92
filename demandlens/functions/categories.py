"""Category path of a goods: levels 1..5 joined by '_'.

A missing level is written ``nan`` so that goods with different missing
levels stay in different groups; plain ``concat_ws`` would skip NULLs and
merge them. Levels 6 and 7 are always -1 and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_LEVELS = tuple(f"cat_level{i}_id" for i in range(1, 6))


def category_path(levels: tuple[str, ...] = CATEGORY_LEVELS) -> Column:
    return F.concat_ws(
        "_", *[F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in levels]
    )
