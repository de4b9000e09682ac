"""Helpers for adding group aggregates to rows when the grouping key may be heavily skewed."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Each salt takes one bit of a 64-bit mask.
SALTS = 64
# Rows are counted in SLOTS hash buckets. A bucket is skewed if its count exceeds twice the mean plus CROWD_ROWS.
SLOTS, CROWD_ROWS = 4096, 100_000
# Target rows per sort task. Adaptive query execution (AQE) coalesces small partitions but does not split large ones.
SORT_ROWS = 400_000


def with_group_aggregates(
    rows: DataFrame,
    key: list[str],
    salt_by: str,
    *aggregates: Column,
    within: DataFrame | None = None,
) -> DataFrame:
    """Add ``group_size`` and the ``aggregates`` to each row that shares its ``key`` with another row.

    The added columns are null for single-row groups and for keys containing a null. If ``within`` is given
    (a DataFrame with a subset of the key columns), they are also null for groups with no match in it.

    A window would send each group to a single task. So would joining an aggregate back on its key, as
    Spark does not split a skewed join that directly follows an aggregation. Instead, rows are salted on the
    ``salt_by`` column, and each aggregate is replicated only to the salts that occur in its group.
    This splits a hot key into 64 parts, which AQE can split further.
    """
    salted_df = rows.withColumn("salt", pmod(F.hash(salt_by), SALTS))
    agg_df = (
        salted_df.groupBy(*key)
        .agg(
            *aggregates,
            F.count("*").alias("group_size"),
            bit_or(call_function("shiftleft", lit(1).cast("long"), col("salt"))).alias(
                "salts"
            ),
        )
        .filter(col("group_size") > 1)
    )
    if within is not None:
        agg_df = agg_df.join(within, within.columns, "left_semi")
    group_salts = F.filter(
        sequence(lit(0), lit(SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    replicated_df = agg_df.withColumn("salt", explode(group_salts)).drop("salts")
    return salted_df.join(replicated_df, [*key, "salt"], "left").drop("salt")


class GroupSizes(NamedTuple):
    """Skew predicate and partition count for shuffling a DataFrame by key.

    ``is_crowded`` is the predicate returned by ``detect_skewed_keys``. ``tasks`` is the number of tasks needed to sort
    the rows in memory, or None if ``spark.sql.shuffle.partitions`` is sufficient.
    """

    is_crowded: Column | None
    tasks: int | None

    @classmethod
    def of(cls, rows: DataFrame, key: list[str]) -> "GroupSizes":
        bucket = pmod(xxhash64(*key), lit(SLOTS))
        counts = dict(rows.groupBy(bucket).count().collect())
        total = sum(counts.values())
        skewed_buckets = [
            bucket_id
            for bucket_id, count in counts.items()
            if count > CROWD_ROWS + 2 * total / SLOTS
        ]
        tasks = math.ceil(total / SORT_ROWS)
        default_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            bucket.isin(skewed_buckets) if skewed_buckets else None,
            tasks if tasks > default_tasks else None,
        )


def detect_skewed_keys(rows: DataFrame, key: list[str]) -> Column | None:
    """Return a predicate matching every key with too many rows for one task, or None if there is no skew.

    The predicate may also match a few keys that are not skewed.
    """
    return GroupSizes.of(rows, key).is_crowded


def repartition_by_key(
    rows: DataFrame, key: list[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``key`` into ``num_partitions`` partitions, or use the session default if None."""
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def with_group_totals(
    rows: DataFrame, key: list[str], totals: dict[str, Column], crowded: bool
) -> DataFrame:
    """Add per-group ``totals`` to each row. Input already partitioned by ``key`` is not reshuffled.

    Set ``crowded`` if the key may be skewed: the totals are then aggregated separately and joined back.
    Checkpointing first lets AQE split the skewed join.
    """
    if not crowded:
        return rows.withColumns(
            {
                name: total.over(Window.partitionBy(*key))
                for name, total in totals.items()
            }
        )
    rows = rows.checkpoint()
    totals_df = rows.groupBy(*key).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return rows.join(totals_df.checkpoint(), key, "left")
