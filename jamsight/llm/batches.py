"""Running a Python function over the text column of a table, batch by batch."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from jamsight.session import fresh_path

SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``size`` bytes of text each (``SLICE_BYTES``), one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // (size or SLICE_BYTES)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Gives freed memory back to the system; Python workers live on after a task and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def extend(df: DataFrame, make: Callable, fields: str, column: str = "text",
           drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that a Python function derives from a text column.

    ``make()`` runs once per task and returns a function from the texts of a
    slice (an Arrow array) to one Arrow array per field of the DDL in ``fields``.  A column of
    ``df`` that has a new field's name, in any letter case, is replaced.
    """
    fields = StructType.fromDDL(fields)
    new = {f.name.lower() for f in fields}
    df = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in new or c == column])
    keep = [f for f in df.schema if f.name not in drop and f.name.lower() not in new]
    names = [f.name for f in keep]
    added = [f.name for f in fields]

    def run(batches):
        derive = make()
        for batch in batches:
            for part in text_slices(batch, column):
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + derive(part.column(column)), names + added)
        del derive
        release_memory()

    schema = StructType([StructField(f.name, f.dataType) for f in keep] + list(fields))
    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str = "llm") -> DataFrame:
    """``df`` written to the shared work folder and read again, which cuts its lineage."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ChunkTable(dict):
    """What a function computes for distinct chunks of text; each is computed once while it is kept.

    ``compute`` gives one value per chunk of a list.  When entries of ``cost``
    bytes each and their chunks would take more than ``room`` bytes, earlier
    ones are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], cost: int = 180, room: int = 80 << 20):
        super().__init__()
        self.compute, self.cost, self.room, self.taken = compute, cost, room, 0

    def learn(self, chunks: set[str]) -> None:
        """Makes sure that the table holds all of ``chunks``."""
        new = list(chunks - self.keys())
        size = sum(map(len, new)) + self.cost * len(new)
        if self and self.taken + size > self.room:
            self.clear()
            self.taken = 0
            return self.learn(chunks)
        self.taken += size
        self.update(zip(new, self.compute(new)))
