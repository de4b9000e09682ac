"""Key lookups for a batch of bookings, at a cost that scales with the batch size rather than the store size.

Three progressively finer filters limit the read. The batch's key ranges prune partitions. Intervals of its booking
numbers are pushed down to the Parquet scan, which can skip row groups and pages outside them because rows are
sorted by booking number. A semi join with a bitmap of the numbers then keeps exactly the batch's bookings.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    pmod,
    struct,
)

from forwardbook.functions.screens import (
    build_bitmap,
    bitmap_join_condition,
    max_bitmap_words,
)
from forwardbook.schemas import BOOKING_KEY
from forwardbook.sources.store import (
    BOOKING_STATE,
    BOOKINGS_PER_RANGE,
    BROADCAST_ROW_LIMIT,
    CANCELLED_BOOKINGS,
    Partition,
    Table,
    ensure_checkpoint_dir,
    key_range,
    read_partitions,
    require_key_ranges,
)

# Maximum number of intervals pushed down to the scan. Above this limit, the closest ones are merged.
PUSHED_SPANS = 32
# Booking numbers per slice of a key range, sized so that a mask with one bit per slice fits in a long.
SLICE_NUMBERS = BOOKINGS_PER_RANGE // 50


class KeyRangeStats(NamedTuple):
    """Batch statistics for one key range: row count, min and max booking number, and a bitmask of non-empty slices."""

    rows: int
    low: int
    high: int
    slices: int

    def spans(self) -> Iterator[tuple[int, int]]:
        """Yield intervals covering all the booking numbers, or a single one if they wrapped around into this range."""
        range_start = self.low - self.low % BOOKINGS_PER_RANGE
        if self.high >= range_start + BOOKINGS_PER_RANGE:
            yield self.low, self.high
            return
        for bit_run in re.finditer("1+", f"{self.slices:b}"[::-1]):
            start, stop = (range_start + SLICE_NUMBERS * bit for bit in bit_run.span())
            yield max(start, self.low), min(stop - 1, self.high)


@dataclass(frozen=True)
class BatchKeys:
    """A batch's booking keys, which may contain duplicates, and their statistics per tenant and key range."""

    bookings: DataFrame
    ranges: dict[Partition, KeyRangeStats]

    @classmethod
    def of(cls, rows: DataFrame) -> "BatchKeys":
        """Build the batch keys from ``rows``, which must be deterministic because every lookup re-evaluates it."""
        bookings = rows.select(*BOOKING_KEY).dropna()
        slice_index = floor(
            pmod("enquiry_no", lit(BOOKINGS_PER_RANGE)) / SLICE_NUMBERS
        ).cast("int")
        slice_bit = call_function("shiftleft", lit(1).cast("long"), slice_index)
        # Only one row per tenant and key range is collected to the driver, regardless of batch size.
        range_stats = bookings.groupBy("tenant_id", key_range()).agg(
            count("*"), F.min("enquiry_no"), F.max("enquiry_no"), bit_or(slice_bit)
        )
        return cls(
            bookings,
            {row[:2]: KeyRangeStats(*row[2:]) for row in range_stats.collect()},
        )

    @property
    def tenants(self) -> set[str]:
        return {tenant for tenant, _ in self.ranges}

    @property
    def is_small(self) -> bool:
        """Whether the bitmap of the batch's booking numbers is small enough to broadcast."""
        word_counts = [
            min(stats.rows, max_bitmap_words(stats.low, stats.high))
            for stats in self.ranges.values()
        ]
        return sum(word_counts) <= BROADCAST_ROW_LIMIT

    def in_spans(self) -> Column:
        """Return a booking number predicate that covers the whole batch and can be pushed down to the scan."""
        spans = []
        for low, high in sorted(
            span for stats in self.ranges.values() for span in stats.spans()
        ):
            if spans and low <= spans[-1][1] + 1:
                low, high = spans[-1][0], max(spans.pop()[1], high)
            spans.append((low, high))
        if not spans:
            return lit(False)
        gaps = sorted(
            ((left[1], right[0]) for left, right in pairwise(spans)),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                spans[0][0],
                spans[-1][1],
                *(bound for gap in gaps[: PUSHED_SPANS - 1] for bound in gap),
            ]
        )
        return reduce(
            or_,
            [
                col("enquiry_no").between(low, high)
                for low, high in zip(bounds[::2], bounds[1::2])
            ],
        )

    def read(self, store: str, table: Table) -> DataFrame:
        """Read the rows for the batch's bookings from a table partitioned by tenant, or by tenant and key range."""
        spark = self.bookings.sparkSession
        partitions = {partition[: len(table.folders)] for partition in self.ranges}
        require_key_ranges(spark, store, table, partitions)
        # The bitmap is small relative to the table, and broadcasting it avoids shuffling the table.
        bitmap = build_bitmap(self.bookings, *BOOKING_KEY)
        df = read_partitions(spark, store, table, partitions).filter(self.in_spans())
        return df.join(
            broadcast(bitmap) if self.is_small else bitmap,
            bitmap_join_condition(*BOOKING_KEY),
            "left_semi",
        )


def look_up_state(store: str, keys: BatchKeys) -> DataFrame:
    """Return the stored record for each known booking: its state row if ``is_live``, otherwise its cancellation."""
    live_df = keys.read(store, BOOKING_STATE).withColumn("is_live", lit(True))
    cancelled_df = keys.read(store, CANCELLED_BOOKINGS).withColumn(
        "is_live", lit(False)
    )
    # A state row means the booking was reinstated after any cancellation. Otherwise use the latest cancellation.
    entry = struct(
        "is_live",
        "version_at",
        "booking_month",
        "data_hash",
        "created_on",
        "updated_on",
    )
    combined_df = live_df.unionByName(cancelled_df, allowMissingColumns=True)
    return (
        combined_df.groupBy(*BOOKING_KEY)
        .agg(F.max(entry).alias("entry"))
        .select(*BOOKING_KEY, "entry.*")
    )


def find_bookings(store: str, batch: DataFrame) -> DataFrame:
    """Return one row per batch booking, flagged ``found`` and with its month and hash if it is live in the store.

    Does not modify the store. An empty batch returns no rows, and nothing is found if the store has no state table.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    bookings = batch.select(*BOOKING_KEY).distinct().checkpoint()
    found = col("is_live").eqNullSafe(True).alias("found")
    return bookings.join(
        look_up_state(store, BatchKeys.of(bookings)), BOOKING_KEY, "left"
    ).select("tenant_id", "enquiry_no", found, "booking_month", "data_hash")
