"""Value labels, variable labels and factor levels.

A codebook (value labels and variable labels) is small by construction: one row per labelled
code. It is collected to the driver once, behind a row-count check, and applied as literal map
expressions, so decoding a table of any size is a projection inside whole-stage codegen with
no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CODEBOOK_ROWS = 100_000


def _bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a codebook")
    return rows


@dataclass(frozen=True)
class Codebook:
    """Value labels per variable as (code, label) pairs in code order, and variable labels.

    Labels are trimmed of surrounding white space with case kept; repeated rows count once.
    When one code carries several different labels, the smallest label text is used.
    """

    value_labels: dict[str, list[tuple[int, str]]] = field(default_factory=dict)
    variable_labels: dict[str, str] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, value_labels: DataFrame | None, var_labels: DataFrame | None) -> "Codebook":
        vl: dict[str, dict[int, str]] = {}
        if value_labels is not None:
            rows = _bounded_collect(
                value_labels.where(F.col("variable").isNotNull() & F.col("code").isNotNull())
                .groupBy("variable", "code")
                .agg(F.min(F.trim(F.col("label"))).alias("label")),
                MAX_CODEBOOK_ROWS, "value label table")
            for r in rows:
                if r["label"] is not None:
                    vl.setdefault(r["variable"], {})[int(r["code"])] = r["label"]
        labels: dict[str, str] = {}
        positions: dict[str, int] = {}
        if var_labels is not None:
            rows = _bounded_collect(var_labels, MAX_CODEBOOK_ROWS, "variable label table")
            for r in rows:
                labels[r["variable"]] = (r["label"] or "").strip()
                if r["position"] is not None:
                    positions[r["variable"]] = int(r["position"])
        return cls({k: sorted(v.items()) for k, v in vl.items()}, labels, positions)

    def is_labelled(self, variable: str) -> bool:
        return variable in self.value_labels

    def levels(self, variable: str) -> list[str]:
        """Distinct labels of a variable in code order (first occurrence wins)."""
        seen: list[str] = []
        for _, label in self.value_labels.get(variable, []):
            if label not in seen:
                seen.append(label)
        return seen

    def label_of(self, variable: str) -> str:
        return self.variable_labels.get(variable, "")

    def decode(self, column: str | Column, variable: str) -> Column:
        """Map codes of `variable` to their labels; unlabelled codes and nulls become null."""
        pairs = self.value_labels.get(variable, [])
        col = F.col(column) if isinstance(column, str) else column
        if not pairs:
            return F.lit(None).cast("string")
        mapping = F.create_map(*chain.from_iterable((F.lit(c), F.lit(lab)) for c, lab in pairs))
        return F.try_element_at(mapping, col.cast("int"))

    def has_label(self, column: str | Column, variable: str) -> Column:
        codes = [c for c, _ in self.value_labels.get(variable, [])]
        col = F.col(column) if isinstance(column, str) else column
        return col.cast("int").isin(codes) if codes else F.lit(False)


def level_index(column: str | Column, levels: list[str]) -> Column:
    """One-based position of a factor value among its levels, as DOUBLE; null when unknown."""
    col = F.col(column) if isinstance(column, str) else column
    if not levels:
        return F.lit(None).cast("double")
    mapping = F.create_map(*chain.from_iterable((F.lit(v), F.lit(float(i + 1))) for i, v in enumerate(levels)))
    return F.try_element_at(mapping, col)


def with_labels(column: Column, name: str, label: str, levels: list[str] | None = None,
                ordered: bool = False) -> Column:
    """Alias `column` as `name`, carrying its variable label and factor levels as metadata."""
    meta: dict = {"label": label}
    if levels is not None:
        meta["levels"] = list(levels)
        meta["ordered"] = bool(ordered)
    return column.alias(name, metadata=meta)


def column_levels(df: DataFrame, name: str) -> list[str] | None:
    """Factor levels recorded in a column's metadata, or None for a plain column."""
    return df.schema[name].metadata.get("levels")


def sorted_distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Sorted distinct non-null values of a low-cardinality column (at most `limit`)."""
    rows = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.lit(1).alias("_one"))
            .limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(r[column] for r in rows)
