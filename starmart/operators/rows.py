"""Row-level operators: rule-based splitting, dropping and patching rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REASON = "reject_reason"


@dataclass(frozen=True)
class Cleaned:
    """Result of a cleaner: the kept rows and every removed row with its reason.

    ``rejected`` holds the raw columns plus ``reject_reason``; together with
    ``kept`` (and any rows collapsed as repeats) it accounts for every input row.
    """

    kept: DataFrame
    rejected: DataFrame


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true, else null."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def split_by_rules(
    df: DataFrame,
    raw_columns: list[str],
    rules: list[tuple[str, Column]],
    output: list[Column],
) -> Cleaned:
    """Evaluate the rules once per row; rows failing none are projected to ``output``.

    No shuffle: both outputs are narrow projections of the same input.
    """
    evaluated = df.withColumn(REASON, first_failed_rule(rules))
    kept = evaluated.filter(F.col(REASON).isNull()).select(*output)
    rejected = evaluated.filter(F.col(REASON).isNotNull()).select(
        *[F.col(f"`{c}`") for c in raw_columns], F.col(REASON)
    )
    return Cleaned(kept, rejected)


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail when a named column is missing (``drop`` would silently ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")


def drop_rows_by_id(spark: SparkSession, df: DataFrame, id_column: str, ids: list[int]) -> DataFrame:
    """Remove rows whose id is listed; ids no row has are ignored, null ids kept.

    The id list is a caller-supplied constant, so it is broadcast and the
    table itself is never shuffled.
    """
    require_columns(df, [id_column])
    id_type = df.schema[id_column].dataType
    listed = spark.createDataFrame([(i,) for i in ids], f"`{id_column}` {id_type.simpleString()}")
    return df.join(F.broadcast(listed), on=id_column, how="left_anti").select(*df.columns)


def patch_cells(
    spark: SparkSession,
    df: DataFrame,
    id_column: str,
    corrections: list[tuple[object, str, str | None]],
) -> DataFrame:
    """Overwrite listed cells ``(row id, column, new value)``; null is a valid new value.

    Corrections are pivoted to one row per id with a flag per corrected
    column, broadcast, and left-joined, so unlisted cells and rows pass
    through unchanged.
    """
    require_columns(df, [id_column] + [c for _, c, _ in corrections])
    targets = sorted({c for _, c, _ in corrections})
    id_type = df.schema[id_column].dataType.simpleString()
    rows = []
    for row_id, column, value in corrections:
        rows.append(tuple([row_id] + [x for t in targets for x in ((value, True) if t == column else (None, False))]))
    fields = [f"`{id_column}` {id_type}"]
    for t in targets:
        fields += [f"`_new_{t}` {df.schema[t].dataType.simpleString()}", f"`_set_{t}` boolean"]
    fixes = spark.createDataFrame(rows, ", ".join(fields))
    # Several corrections of one id collapse to one row: any flag set wins.
    agg = []
    for t in targets:
        agg += [
            F.max_by(F.col(f"_new_{t}"), F.col(f"_set_{t}")).alias(f"_new_{t}"),
            F.max(F.col(f"_set_{t}")).alias(f"_set_{t}"),
        ]
    fixes = fixes.groupBy(id_column).agg(*agg)
    joined = df.join(F.broadcast(fixes), on=id_column, how="left")
    out = []
    for c in df.columns:
        if c in targets:
            out.append(F.when(F.coalesce(F.col(f"_set_{c}"), F.lit(False)), F.col(f"_new_{c}")).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return joined.select(*out)
