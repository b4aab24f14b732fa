"""Deterministic, hash-based sampling of a bounded number of rows for model fitting."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import lit, pmod, xxhash64


def uniform(salt: str, *key_cols: str) -> Column:
    """Hash `key_cols` to a uniform value in [0, 1). Different salts give independent values."""
    return pmod(xxhash64(lit(salt), *key_cols), lit(2**53)) / 2**53


def collect_sample(
    df: DataFrame, random_rank: Column, size: int, *columns: Column | str
) -> list[Row]:
    """Collect `columns` for at most `size` rows. `random_rank` is a row's random position within its stratum.

    Rows ranked at or above `size` are filtered out during the scan. Otherwise every task would send its own
    top `size` rows.
    """
    candidates_df = df.where(random_rank < size).select(
        random_rank.alias("turn"), *columns
    )
    return candidates_df.orderBy(*candidates_df.columns).limit(size).collect()
