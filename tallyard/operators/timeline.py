"""Previous and next state lookups per key, with skew handling for hot keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import clock
from tallyard.operators.skew import HotKeys

SLICE_SECONDS = clock.MINUTE


def with_adjacent_states(
    df: DataFrame, key_col: str, value_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Return one state per ``key_col`` and ``ts``, keeping the maximum ``value_col``.

    ``previous`` and ``next`` are structs with the timestamp and value of the key's adjacent states.

    Rows of non-hot keys are shuffled and sorted once. Hot keys are partitioned into short time
    slices that are sorted independently; ``slice`` holds the slice index and is 0 for other keys.
    Each slice is padded with the nearest state on either side so lag and lead work across slices.
    """
    df = df.select(key_col, "ts", value_col)
    is_hot = hot_keys.holds([key_col])
    sliced_df = df.filter(~is_hot).withColumns(
        {"slice": F.lit(0), "borrowed": F.lit(False)}
    )
    if hot_keys:
        sliced_df = sliced_df.unionByName(
            _get_states_by_time_slice(df.filter(is_hot), key_col, value_col)
        )

    time_window = Window.partitionBy(key_col, "slice").orderBy("ts", F.desc(value_col))
    is_first_per_ts = ~F.lag("ts").over(time_window).eqNullSafe(F.col("ts"))
    adjacent_states = {
        direction: F.struct(
            *(
                offset_fn(name).over(time_window).alias(name)
                for name in ("ts", value_col)
            )
        )
        for direction, offset_fn in (("previous", F.lag), ("next", F.lead))
    }
    return (
        sliced_df.withColumn("is_state", is_first_per_ts)
        .filter("is_state")
        .withColumns(adjacent_states)
        .filter(~F.col("borrowed"))
        .drop("is_state", "borrowed")
    )


def _get_states_by_time_slice(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each slice's states, plus the nearest state on either side flagged as ``borrowed``.

    The window has one row per slice, so its size scales with the time range, not the row count.
    """
    time_slice = clock.floor_divide(
        clock.seconds_since_origin(F.col("ts")), SLICE_SECONDS
    )
    states_df = (
        df.groupBy(key_col, "ts")
        .agg(F.max(value_col).alias(value_col))
        .withColumn("slice", time_slice)
    )

    state = F.struct("ts", value_col)
    bounds_df = states_df.groupBy(key_col, "slice").agg(
        F.min(state).alias("first"), F.max(state).alias("last")
    )
    slice_window = Window.partitionBy(key_col).orderBy("slice")
    adjacent_states = F.array_compact(
        F.array(F.lag("last").over(slice_window), F.lead("first").over(slice_window))
    )
    padding_df = bounds_df.withColumn("around", adjacent_states).select(
        key_col, "slice", F.inline("around")
    )
    return states_df.withColumn("borrowed", F.lit(False)).unionByName(
        padding_df.withColumn("borrowed", F.lit(True))
    )
