"""The types of the fields in headerless comma-separated lines, found in one pass.

Each value has a narrowest type in the order int, bigint, double, string.  A
field's values are counted by that type, and such counts add up: over tasks,
files or days.  They give both the type that every value fits and the one that
all but a few strays fit.  The strays are listed with their place, so that they
can be mended at their source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlens.schema import RECORD_NAMES
from clusterlens.sources.landing import split_lines, text_lines

#: Types from narrow to wide; a value that fits one fits all after it.
TYPES = ["int", "bigint", "double", "string"]
#: Share of a field's values, in percent, that its usual type must fit.
USUAL_PERCENT = 99


def narrowest_type(value: Column) -> Column:
    """Place in TYPES of the narrowest type that a text fits, as it stands."""
    whole = value.rlike(r"\A[+-]?[0-9]+\z")
    return (
        F.when(whole & value.try_cast("int").isNotNull(), 0)
        .when(whole & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), 2)
        .otherwise(3)
    )


def field_values(lines: DataFrame, names: Sequence[str] = RECORD_NAMES) -> DataFrame:
    """(source_file, line_no, position, value, level) of every non-empty field.

    Lines are cleaned and split as in the ingest; those that are skipped there or
    have another number of fields are left out.  ``level`` is the place in TYPES.
    """
    whole = split_lines(lines, names).where(~F.col("__skip") & (F.size("__f") == len(names)))
    values = whole.select("source_file", "line_no", F.posexplode("__f").alias("position", "value")).where("value != ''")
    return values.withColumn("position", F.col("position") + 1).withColumn("level", narrowest_type(F.col("value")))


def type_counts(values: DataFrame) -> DataFrame:
    """(position, level, n) of field values; the counts of several inputs can be added up."""
    return values.groupBy("position", "level").agg(F.count("*").alias("n"))


def types_of_counts(counts: DataFrame, names: Sequence[str] = RECORD_NAMES, percent: int = USUAL_PERCENT) -> DataFrame:
    """One row per field: position, field, n_values, inferred_type, usual_type, n_breaking.

    ``inferred_type`` is the narrowest type of all values, ``usual_type`` that of
    at least ``percent`` of them, and ``n_breaking`` values do not fit the latter.
    A field without values has type string.
    """
    fields = counts.sparkSession.createDataFrame(list(enumerate(names, 1)), "position int, field string")
    fits = [F.coalesce(F.sum(F.when(F.col("level") <= i, F.col("n"))), F.lit(0)).alias(f"fit{i}") for i in range(len(TYPES))]
    found = fields.join(counts.groupBy("position").agg(*fits), "position", "left").fillna(0)
    total = F.col(f"fit{len(TYPES) - 1}")

    def first(enough) -> Column:
        out = F.lit(TYPES[-1])
        for i in reversed(range(len(TYPES) - 1)):
            out = F.when((total > 0) & enough(F.col(f"fit{i}")), TYPES[i]).otherwise(out)
        return out

    usual = first(lambda fit: fit * 100 >= total * percent)
    fitting = F.coalesce(*[F.when(F.col("usual_type") == t, F.col(f"fit{i}")) for i, t in enumerate(TYPES)])
    return found.withColumn("usual_type", usual).select(
        "position", "field", total.alias("n_values"), first(lambda fit: fit == total).alias("inferred_type"), "usual_type", (total - fitting).alias("n_breaking")
    )


def breaking_values(values: DataFrame, types: DataFrame) -> DataFrame:
    """(source_file, line_no, position, field, value) of the field values that do not fit their field's usual type."""
    level = F.array_position(F.lit(TYPES), F.col("usual_type")) - 1
    allowed = types.where("n_breaking > 0").select("position", "field", level.alias("allowed"))
    return values.join(allowed, "position").where("level > allowed").select("source_file", "line_no", "position", "field", "value")


def inferred_layout(spark: SparkSession, path: str, names: Sequence[str] = RECORD_NAMES, percent: int = USUAL_PERCENT) -> list[tuple[str, str]]:
    """Names and usual types of the fields of headerless CSV files, for ``read_csv`` and ``parse_lines``."""
    types = types_of_counts(type_counts(field_values(text_lines(spark, path), names)), names, percent)
    return [(r["field"], r["usual_type"]) for r in types.orderBy("position").collect()]
