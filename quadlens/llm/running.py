"""Running totals that no single key or task holds up.

A window function puts a whole segment into one task. Here the rows are dealt out by ranges of
their order instead, so that a long segment spans many tasks. Each task totals its own rows, and
what a segment has in earlier tasks is added from a table of one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadlens.sources.storage import job_dir, new_version_id, write_version

_AGGREGATES = {"sum": F.sum, "max": F.max, "xor": F.bit_xor}
_PART = "__part"


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder: a lost executor costs no step before it."""
    spark = df.sparkSession
    return spark.read.parquet(write_version(df, job_dir(spark, "steps", new_version_id())))


def _together(kind: str, before: Column, here: Column) -> Column:
    if kind == "max":
        return F.greatest(before, here)  # a null counts for nothing
    before, here = F.coalesce(before, F.lit(0)), F.coalesce(here, F.lit(0))
    return before + here if kind == "sum" else before.bitwiseXOR(here)


class Ordered:
    """The rows of ``df``, dealt out by ``segment`` and, within it, by ``order``.

    Neither may hold nulls, and both together should tell rows apart. ``rows`` has the columns of
    ``df`` and all totals added so far.
    """

    def __init__(self, df: DataFrame, segment: list[str], order: list[str]):
        self._segment, self._order = segment, order
        dealt = df.repartitionByRange(*segment, *order)
        self._rows = stored(dealt.withColumn(_PART, F.spark_partition_id()))

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_PART)

    def add(self, **totals: tuple[str, Column]) -> None:
        """Add a column for each of ``totals``, given as a kind and what to total.

        It holds that total over all earlier rows of the same segment. Kinds are sum, max and xor.
        A first row has 0, or null for max. The result is stored, so that a later call that builds
        on it repeats no work.
        """
        rows, key = self._rows, [_PART, *self._segment]
        segment = F.struct(F.lit(0), *self._segment)
        # Only the last segment of a task can go on in the next one.
        last = rows.groupBy(_PART).agg(F.max(segment).alias("last"))
        ends = (
            rows.join(F.broadcast(last), _PART)
            .where(segment == F.col("last"))
            .groupBy(*key)
            .agg(*(_AGGREGATES[kind](of).alias(name) for name, (kind, of) in totals.items()))
        )
        so_far = Window.partitionBy(*self._segment).orderBy(_PART)
        carried = ends.select(
            F.lead(_PART).over(Window.orderBy(_PART)).alias(_PART),
            *self._segment,
            *(
                _AGGREGATES[kind](name).over(so_far).alias(f"{name}__before")
                for name, (kind, _) in totals.items()
            ),
        )
        here = Window.partitionBy(*key).orderBy(*self._order)
        here = here.rowsBetween(Window.unboundedPreceding, -1)
        added = rows.select(
            "*", *(_AGGREGATES[kind](of).over(here).alias(name) for name, (kind, of) in totals.items())
        ).join(F.broadcast(carried), key, "left")
        self._rows = stored(
            added.select(
                *rows.columns,
                *(
                    _together(kind, F.col(f"{name}__before"), F.col(name)).alias(name)
                    for name, (kind, _) in totals.items()
                ),
            )
        )
