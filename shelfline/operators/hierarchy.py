"""The store and product hierarchy: item, dept, cat, store, state and chain-wide total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_levels(
    df: DataFrame,
    levels: Sequence[str],
    level_col: str = "level",
    node_col: str = "node",
) -> DataFrame:
    """Explode each row into one row per hierarchy level, with its node at that level.

    The node is the row's ``<level>_id``, or ``ALL`` for the ``total`` level. Follow this with an
    aggregation: map-side partial aggregation combines rows before the shuffle, avoiding hot keys.
    """
    nodes = (
        F.struct(
            F.lit(level).alias(level_col),
            (F.lit("ALL") if level == "total" else F.col(f"{level}_id")).alias(
                node_col
            ),
        )
        for level in levels
    )
    return df.select("*", F.inline(F.array(*nodes)))
