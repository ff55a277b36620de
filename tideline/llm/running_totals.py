"""Running totals within keys of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from tideline.session import materialize


def in_order(rows: DataFrame, *by: str | Column) -> DataFrame:
    """Store ``rows`` sorted over all partitions, so that a key with very many rows lies in several of them."""
    return materialize(rows.repartitionByRange(*by).sortWithinPartitions(*by))


def running_totals(rows: DataFrame, key: str, columns: list[str], xor: bool = False) -> DataFrame:
    """Replace each of ``columns`` by its total over this row and those before it that are equal in ``key``.

    ``rows`` comes from ``in_order`` with ``key`` as its first order; key and columns are longs, not
    null. The total is a sum or, with ``xor``, an exclusive or. The boolean column ``last`` is added and
    marks each key's last row. The driver gets one row for each partition.
    """
    add, take_away = (np.bitwise_xor, np.bitwise_xor) if xor else (np.add, np.subtract)
    longs = lambda batch: np.stack([batch[c].to_numpy() for c in columns])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                keys = batch[key].to_numpy()
                first = keys[0] if first is None else first
                total = add(add.reduce(longs(batch)[:, keys == keys[-1]], axis=1), total if last == keys[-1] else 0)
                last = keys[-1]
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (TaskContext.get().partitionId(), first, last, *total)], names)

    names = ["part", "first_key", "last_key", *(f"total_{i}" for i in range(len(columns)))]
    parts = sorted(tuple(r) for r in rows.mapInArrow(ends, ", ".join(f"{n} long" for n in names)).collect())

    def total_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        follower = next((r[1] for r in parts if r[0] > part), None)
        open_key, carried, held = None, None, None

        def totals(batch: pa.RecordBatch, following: int | None) -> pa.RecordBatch:
            nonlocal open_key, carried
            keys = batch[key].to_numpy()
            if open_key is None:
                open_key = keys[0]
                carried = add.reduce(np.array([r[3:] for r in parts if r[0] < part and r[2] == open_key], np.int64).reshape(-1, len(columns)), axis=0)
            begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(begin, append=len(keys))
            sums = add.accumulate(longs(batch), axis=1)
            base = np.concatenate([np.zeros((len(columns), 1), np.int64), sums], axis=1)[:, begin]
            if keys[0] == open_key:
                base[:, 0] = take_away(base[:, 0], carried)
            sums = take_away(sums, np.repeat(base, sizes, axis=1))
            open_key, carried = keys[-1], sums[:, -1]
            last = np.append(keys[1:] != keys[:-1], following is None or following != keys[-1])
            made = dict(zip(columns, sums))
            return pa.RecordBatch.from_arrays([*(pa.array(made[c]) if c in made else batch[c] for c in batch.schema.names), pa.array(last)], [*batch.schema.names, "last"])

        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield totals(held, batch[key][0].as_py())
                held = batch
        if held is not None:
            yield totals(held, follower)

    return rows.mapInArrow(total_up, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", last boolean")
