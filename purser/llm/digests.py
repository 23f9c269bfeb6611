"""SHA-256 digests of ordered groups of rows, used to summarize large outputs in reports."""

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema

EMPTY_DIGEST = sha256().hexdigest()


def digest_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: Column,
    separator: str,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute a ``sha256`` per ``key`` over its ordered values joined by ``separator``, skipping null values.

    ``totals`` must be non-null and are aggregated in the same pass: integers are summed and strings concatenated.
    Hashing is sequential, so each group streams through a single task, which holds one batch in memory at a time.
    """
    totals = totals or {}
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order_by)
    sorted_df = sorted_df.select(
        key,
        coalesce(concat(lit(separator), value_col), lit("")).alias("sha256"),
        *[expr.alias(name) for name, expr in totals.items()],
    )
    schema = to_arrow_schema(sorted_df.schema)
    separator_len = len(separator.encode())

    def to_record_batch(groups: Sequence[list]) -> pa.RecordBatch:
        records = [
            (group_key, digest.hexdigest(), *sums)
            for group_key, digest, _, sums in groups
        ]
        return pa.record_batch([list(column) for column in zip(*records)], schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: list[list] = []
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            offsets = np.append(0, runs.run_ends.to_numpy())
            columns = [_aggregate_runs(column, offsets) for column in batch.columns[1:]]
            for group_key, text, *sums in zip(runs.values.to_pylist(), *columns):
                if groups and groups[-1][0] == group_key:
                    _, digest, started, prev_sums = groups.pop()
                    sums = [prev + current for prev, current in zip(prev_sums, sums)]
                else:
                    digest, started = sha256(), False
                digest.update(text.encode()[0 if started else separator_len :])
                groups.append([group_key, digest, started or bool(text), sums])
            if len(groups) > 1:
                yield to_record_batch(groups[:-1])
                del groups[:-1]
        if groups:
            yield to_record_batch(groups)

    return sorted_df.mapInArrow(digest_partition, sorted_df.schema)


def _aggregate_runs(values: pa.Array, offsets: np.ndarray) -> list:
    if pa.types.is_integer(values.type):
        return np.add.reduceat(values.to_numpy(), offsets[:-1]).tolist()
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values), pa.scalar("", values.type)
    ).to_pylist()
