"""Data quality checks that return violations of constraints that file storage cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from gavelpoint.operators.relational import explode_matching_labels


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that a job depends on."""


def find_nulls(df: DataFrame, id_col: str, required_cols: Sequence[str]) -> DataFrame:
    """Return ``row_id`` and ``column_name`` for every null in a required column."""
    return find_missing_values(
        df, id_col, {name: col(name).isNull() for name in required_cols}
    )


def find_missing_values(
    df: DataFrame, id_col: str, missing_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return ``row_id`` and ``column_name`` wherever a column's missing-value condition is true."""
    return explode_matching_labels(df, "column_name", missing_conditions).select(
        col(id_col).alias("row_id"), "column_name"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key_value`` with its number of ``occurrences``."""
    return _count_by_key(df, key).filter(col("occurrences") > 1)


def find_orphans(
    df: DataFrame, id_col: str, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``row_id`` and ``missing_id`` for each non-null foreign key not in ``parent_df``."""
    return (
        df.filter(col(foreign_key).isNotNull())
        .select(col(id_col).alias("row_id"), col(foreign_key).alias("missing_id"))
        .join(
            parent_df.select(parent_key),
            col("missing_id") == col(parent_key),
            "left_anti",
        )
    )


def with_foreign_key_violation(df: DataFrame, **parents: DataFrame) -> DataFrame:
    """Add ``broken_constraint``, naming the first foreign key with no match in its parent table."""
    joined, violations = df, []
    for foreign_key, parent_df in parents.items():
        match_col = f"found_{foreign_key}"
        joined = joined.join(
            parent_df.select(foreign_key, lit(True).alias(match_col)),
            foreign_key,
            "left",
        )
        violations.append(when(col(match_col).isNull(), f"{foreign_key}_foreign_key"))
    return joined.select(*df.columns, coalesce(*violations).alias("broken_constraint"))


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` if ``key`` contains nulls or duplicates."""
    is_invalid = col("key_value").isNull() | (col("occurrences") > 1)
    violation = _count_by_key(df, key).filter(is_invalid).first()
    if violation:
        reason = (
            "is null"
            if violation.key_value is None
            else f"{violation.key_value} is repeated"
        )
        raise ConstraintError(f"{key} {reason}")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` for each column in a single pass."""
    counts = df.agg(
        count("*").alias("row_count"), *(count(name).alias(name) for name in df.columns)
    )
    return counts.unpivot("row_count", df.columns, "column_name", "filled").select(
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(col(key).alias("key_value")).agg(count("*").alias("occurrences"))
