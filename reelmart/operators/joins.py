"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Null keys match each other. Adaptive query execution (AQE) broadcasts the lookup table if it is
    small at runtime, and otherwise splits the skewed partitions of ``df``. Splitting requires both
    sides to come directly from a shuffle, which a plain join to an aggregate on the same key rules
    out. The null-safe comparison produces a different join key, so it always forces that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(key).distinct(), key, "left_anti")


def assign_salt(is_hot: Column, *hash_cols: str) -> Column:
    """Assign hot-key rows a hash-based salt that is deterministic across retries."""
    return F.when(is_hot, F.pmod(F.hash(*hash_cols), F.lit(NUM_SALTS))).otherwise(0)


def explode_salts(is_hot: Column) -> Column:
    """Replicate hot-key rows once per salt, to join with rows salted by :func:`assign_salt`."""
    return F.explode(F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0)))


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left join ``left`` to a possibly skewed ``right``. Null keys never match.

    AQE cannot split the right side of a left join, so its most frequent keys are salted. Only the
    hot-key list is broadcast, capped at ``MAX_HOT_KEYS``; other keys are joined unsalted.
    """
    right = right.filter(F.col(key).isNotNull())
    hot_keys = F.broadcast(
        right.groupBy(key)
        .count()
        .filter(F.col("count") > hot_key_rows)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.lit(True).alias("_hot"))
    )
    is_hot = F.col("_hot").isNotNull()
    salted_right = right.join(hot_keys, key, "left").select(
        *right.columns,
        assign_salt(is_hot, *right.columns).alias("_salt"),
        F.lit(True).alias("_matched"),
    )
    replicated_left = left.join(hot_keys, key, "left").withColumn(
        "_salt", explode_salts(is_hot)
    )
    return (
        replicated_left.join(salted_right, [key, "_salt"], "left")
        .filter(F.col("_matched").isNotNull() | ~is_hot)
        .drop("_hot", "_salt", "_matched")
    )
