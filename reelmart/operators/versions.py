"""SCD Type 2 version history built from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_SECONDS = 60 * 60


def version_history(
    observations: DataFrame, key: str, timestamp_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive observations with equal ``attributes`` into versions.

    Each version has ``version_no``, ``valid_from`` and ``valid_to``. A key must have at most one
    observation per timestamp. To avoid putting all of a key's observations in one window partition,
    changes are detected within hourly blocks. A second window over one summary row per block then
    merges the versions that span block boundaries and numbers them.
    """
    state = F.col("state")
    valid_from = F.col("valid_from")
    window = Window.partitionBy(key, "block").orderBy(valid_from)
    changes = (
        observations.select(
            key,
            F.floor(F.unix_seconds(timestamp_col) / _BLOCK_SECONDS).alias("block"),
            F.col(timestamp_col).alias("valid_from"),
            F.struct(*attributes).alias("state"),
        )
        .withColumn("before", F.lag(state).over(window))
        .filter(~state.eqNullSafe(F.col("before")))
        .withColumns(
            {
                "change_no": F.row_number().over(window),
                "until": F.lead(valid_from).over(window),
            }
        )
    )

    blocks = changes.groupBy(key, "block").agg(
        F.count("*").alias("changes"),
        F.min_by(state, valid_from).alias("first_state"),
        F.max_by(state, valid_from).alias("last_state"),
        F.min(valid_from).alias("first_change"),
        F.min("until").alias("second_change"),
    )
    asc_window = Window.partitionBy(key).orderBy("block")
    desc_window = Window.partitionBy(key).orderBy(F.desc("block"))
    frame = (Window.unboundedPreceding, -1)
    is_continuation = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(asc_window))
        .cast("int")
    )
    first_version_start = F.when(
        F.col("carried") == 0, F.col("first_change")
    ).otherwise(F.col("second_change"))
    version_offset = F.sum(F.col("changes") - F.col("carried")).over(
        asc_window.rowsBetween(*frame)
    )
    boundaries = blocks.withColumn("carried", is_continuation).select(
        key,
        "block",
        "carried",
        F.coalesce(version_offset, F.lit(0)).alias("started_before"),
        F.min(first_version_start)
        .over(desc_window.rowsBetween(*frame))
        .alias("next_start"),
    )

    version_in_block = F.col("change_no") - F.col("carried")
    return (
        changes.join(boundaries, [key, "block"])
        .filter(version_in_block > 0)
        .select(
            key,
            (F.col("started_before") + version_in_block)
            .cast("int")
            .alias("version_no"),
            "state.*",
            valid_from,
            F.coalesce("until", "next_start").alias("valid_to"),
        )
    )
