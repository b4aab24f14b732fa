"""Top-k selection, globally or per group. Each task prunes its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillbook.functions.columns import ColumnOrName


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows by `order_by`, with a 1-based rank in a leading `place` column."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str = "seq"
) -> DataFrame:
    """Return the row with the highest `version_col` for each key."""
    return top_k_per_group(df, key, [desc(version_col)], 1).drop("place")
