"""Per-text Python work over Arrow batches, for steps that column expressions cannot state."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Iterator, Sequence
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

# Rows handed to the Python function at once; texts are held as Python strings meanwhile.
SLICE_ROWS = 1000


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this Python process first asked for ``key``.

    A Python worker runs many tasks, but each task unpickles its own copy of the code, so module
    variables start afresh every time. Only what hangs on the interpreter itself stays.
    """
    name = "quadlens_kept_in_worker"
    kept = vars(sys.modules.setdefault(name, ModuleType(name)))
    if key not in kept:
        kept[key] = make()
    return kept[key]


def annotate(
    df: DataFrame,
    inputs: Sequence[str],
    outputs: Sequence[StructField],
    start: Callable[[], Callable[..., Sequence]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``outputs``, computed from the columns ``inputs``, to the columns ``keep``.

    ``start`` runs once per task and returns a function from one list per input column to one
    list per output column. ``keep`` defaults to all columns. Where a kept column has the name
    of an output, the output replaces it. Rows are neither added nor dropped.
    """
    names = [f.name for f in outputs]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    source = df.select(
        *(F.col(quoted(c)) for c in kept),
        *(F.col(quoted(c)).alias(f"__in{i}") for i, c in enumerate(inputs)),
    )
    schema = StructType([df.schema[c] for c in kept] + list(outputs))
    types = [to_arrow_type(f.dataType) for f in outputs]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in stream:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                columns = part.columns
                made = compute(*(c.to_pylist() for c in columns[len(kept) :]))
                yield pa.RecordBatch.from_arrays(
                    columns[: len(kept)]
                    + [pa.array(m, type=t) for m, t in zip(made, types, strict=True)],
                    names=kept + names,
                )

    return source.mapInArrow(run, schema)
