"""Table specifications: columns, types, defaults and constraints.

Writers use a spec for its schema. Parquet does not enforce constraints, so ``operators.constraints`` uses the same
spec to count the rows that violate them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.columns import quoted

# Sentinel for fields that default to the load timestamp.
RUN_TIME = "run time"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points, and ``default`` is a SQL expression or ``RUN_TIME``."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    ``checks`` maps a column to a row-level SQL predicate. ``foreign_keys`` maps a column to the referenced table,
    whose column must have the same name. ``ranged_by`` names an integer or date column used for range partitioning,
    so that a batch reads and rewrites only the affected ranges.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    ranged_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(column.name)} {column.data_type}" for column in self.fields
        )

    def extended(self, name: str, *extra_fields: Field, **overrides) -> "TableSpec":
        """Return a copy of this spec named ``name``, with ``extra_fields`` appended and ``overrides`` applied."""
        return replace(self, name=name, fields=self.fields + extra_fields, **overrides)

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the columns of ``df`` to match the schema, followed by ``extra_cols``."""
        casts = (
            f"CAST({quoted(column.name)} AS {column.data_type}) AS {quoted(column.name)}"
            for column in self.fields
        )
        return df.selectExpr(*casts, *map(quoted, extra_cols))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Spark optimizes it out of joins and unions."""
        nulls = ", ".join(
            f"CAST(NULL AS {column.data_type}) AS {quoted(column.name)}"
            for column in self.fields
        )
        return spark.sql(f"SELECT {nulls} LIMIT 0")


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from ``name=type`` pairs."""
    return tuple(Field(name, data_type) for name, data_type in types.items())


def required(**types: str) -> tuple[Field, ...]:
    """Build non-nullable fields from ``name=type`` pairs."""
    return tuple(
        Field(name, data_type, required=True) for name, data_type in types.items()
    )
