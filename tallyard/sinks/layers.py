"""Merge-on-read tables that append one delta layer per batch.

Write cost scales with batch size rather than table size. Similarly sized layers are periodically
compacted, which keeps both the layer count and write amplification logarithmic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.sinks.store import Snapshot, Transaction

LAYER_COLUMN = "layer"

# Compact a layer with all newer layers once their total size reaches this multiple of its size.
FOLD_FACTOR = 3


def append(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append ``df`` as a new ``layer`` identified by the commit number.

    During compaction, ``merge_fn`` reduces multiple layers to a minimal equivalent set of rows.
    """
    if layers_to_compact := _select_layers_to_compact(transaction.sizes(table)):
        compacted_df = merge_fn(
            transaction.read(table, layers_to_compact.__contains__).drop(LAYER_COLUMN)
        )
        _write_layer(transaction, table, compacted_df, layers_to_compact)
    _write_layer(transaction, table, df, [str(transaction.number)])


def add_counts(
    transaction: Transaction, table: str, df: DataFrame, counter_cols: Sequence[str]
) -> None:
    """Add the incoming ``counter_cols`` to the stored totals, keyed by all other columns."""
    append(
        transaction, table, df, lambda layers_df: _sum_counters(layers_df, counter_cols)
    )


def read_counts(
    snapshot: Snapshot, table: str, counter_cols: Sequence[str]
) -> DataFrame:
    """Read counter totals, each with a ``<name>_before`` column excluding the latest batch."""
    is_latest = F.col(LAYER_COLUMN) == snapshot.number
    before_cols = {
        f"{name}_before": F.when(is_latest, 0).otherwise(F.col(name))
        for name in counter_cols
    }
    return _sum_counters(
        snapshot.read(table).withColumns(before_cols).drop(LAYER_COLUMN),
        [*counter_cols, *before_cols],
    )


def _sum_counters(df: DataFrame, counter_cols: Sequence[str]) -> DataFrame:
    key_cols = [name for name in df.columns if name not in counter_cols]
    return df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in counter_cols)
    )


def _select_layers_to_compact(layer_sizes: dict[str, int]) -> list[str]:
    layers = sorted(layer_sizes, key=int)
    for index, oldest in enumerate(layers):
        if (
            sum(layer_sizes[newer] for newer in layers[index + 1 :])
            >= FOLD_FACTOR * layer_sizes[oldest]
        ):
            return layers[index:]
    return []


def _write_layer(
    transaction: Transaction, table: str, df: DataFrame, replaced_layers: list[str]
) -> None:
    layer_df = df.withColumn(LAYER_COLUMN, F.lit(int(replaced_layers[-1])))
    transaction.rewrite(
        table, layer_df, LAYER_COLUMN, replaced_layers.__contains__, gather=False
    )
