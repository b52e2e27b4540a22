"""Data quality of typed literals: invalid lexical forms and numeric value ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlens.functions.xsd import NUMERIC, XSD, is_valid_lexical, numeric_value


def _typed_literals(quads: DataFrame) -> DataFrame:
    return quads.where(
        (F.col("object.kind") == "literal") & F.col("object.datatype").isNotNull()
    ).select(
        "subject",
        "predicate",
        F.col("object.value").alias("text"),
        F.col("object.datatype").alias("datatype"),
    )


def invalid_typed_literals(quads: DataFrame) -> DataFrame:
    """Object literals of a checked XML Schema datatype whose text is not a valid lexical form,
    one row per occurrence: subject, predicate, raw text, datatype."""
    lits = _typed_literals(quads)
    return lits.where(is_valid_lexical(F.col("text"), F.col("datatype")) == F.lit(False))


def numeric_value_ranges(quads: DataFrame) -> DataFrame:
    """Per (predicate, numeric datatype): valid literal count and min, max, mean of the values
    read as doubles; NaN and infinities count as valid but stay out of min, max and mean."""
    numeric_types = [XSD + t for t in NUMERIC]
    lits = _typed_literals(quads).where(F.col("datatype").isin(numeric_types))
    valid = lits.where(is_valid_lexical(F.col("text"), F.col("datatype")))
    v = numeric_value(F.col("text"))
    finite = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return (
        valid.select("predicate", "datatype", finite.alias("x"))
        .groupBy("predicate", "datatype")
        .agg(
            F.count("*").alias("n_valid"),
            F.min("x").alias("min_value"),
            F.max("x").alias("max_value"),
            F.avg("x").alias("avg_value"),
        )
    )
