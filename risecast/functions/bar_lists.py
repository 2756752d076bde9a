"""Small arrays of versioned bars, so a job can retain a few bars instead of the full history."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from risecast.functions.evaluation import bind
from risecast.schemas import BAR_VERSION

VERSIONED_BAR_FIELDS = "time date, version struct<fetched_at timestamp, bar_id bigint>"
FOLD_BLOCK_SIZE = 64


def versioned_bar(*payload: Column | str) -> Column:
    """Build a versioned bar struct from the current row. These structs sort by time."""
    return F.struct("time", F.struct(*BAR_VERSION).alias("version"), *payload)


def merge_bar_lists(existing: Column, incoming: Column) -> Column:
    """Upsert incoming bars into the existing array, returning one bar per day, oldest first.

    An incoming bar replaces an existing one only if its version is higher, so the merge is
    idempotent.
    """

    def is_new_or_updated(new: Column) -> Column:
        return ~F.exists(
            existing, lambda old: (old.time == new.time) & (old.version >= new.version)
        )

    def is_current(old: Column) -> Column:
        return ~F.exists(
            incoming, lambda new: (new.time == old.time) & (new.version > old.version)
        )

    return F.sort_array(
        F.concat(F.filter(existing, is_current), F.filter(incoming, is_new_or_updated))
    )


def last_elements(elements: Column, count: int) -> Column:
    """Return the last ``count`` elements in order, or all of them if there are fewer."""
    return F.reverse(F.slice(F.reverse(elements), 1, count))


def scan_array(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan of a non-empty array, returning the state after each value.

    Appending to an array copies it, so the states are accumulated in small blocks.
    """

    def append_state(states: Column, value: Column) -> Column:
        last_state = F.element_at(states, -1)
        return F.concat(
            states, F.transform(F.array(last_state), lambda acc: step(acc, value))
        )

    def scan(array: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            last_state = F.slice(F.element_at(blocks, -1), -1, 1)
            states = F.aggregate(
                F.slice(array, start, FOLD_BLOCK_SIZE), last_state, append_state
            )
            return F.concat(blocks, F.array(F.slice(states, 2, FOLD_BLOCK_SIZE)))

        block_starts = F.sequence(F.lit(1), F.size(array), F.lit(FOLD_BLOCK_SIZE))
        states = F.flatten(
            F.aggregate(block_starts, F.array(F.array(initial)), append_block)
        )
        return F.slice(states, 2, F.size(array))

    return bind(values, scan)
