"""Report violations of relational constraints on tables that don't enforce them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, column, quoted, stack_rows
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.profiling import (
    count_original_rows,
    union_with_labels,
    union_all,
    deduplicate_with_counts,
)
from tillhouse.specs import TableSpec

_CHECK_RESULT_COLUMNS = ["column_name", "constraint_type", "violations", "total_rows"]


def get_row_constraints(spec: TableSpec) -> list[tuple[str, str, str]]:
    """Return (column, type, SQL violation predicate) for each 'not_null', 'max_length' and 'check' constraint.

    As in SQL, nulls satisfy 'max_length' and 'check' constraints.
    """
    constraints = [
        (field.name, "not_null", f"{quoted(field.name)} IS NULL")
        for field in spec.fields
        if field.required
    ]
    constraints += [
        (field.name, "max_length", f"length({quoted(field.name)}) > {field.max_length}")
        for field in spec.fields
        if field.max_length is not None
    ]
    return constraints + [
        (name, "check", f"NOT ({condition})") for name, condition in spec.checks.items()
    ]


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each constraint from ``get_row_constraints`` in a single scan."""
    total = F.count("*")
    checks = [
        (name, kind, F.expr(f"count_if({predicate})"), total)
        for name, kind, predicate in get_row_constraints(spec)
    ]
    if not checks:
        return df.agg(
            stack_rows(_CHECK_RESULT_COLUMNS, [("", "", total, total)])
        ).limit(0)
    return df.agg(stack_rows(_CHECK_RESULT_COLUMNS, checks))


def check_unique(df: DataFrame, key: Sequence[str], primary: bool = False) -> DataFrame:
    """Return one result row counting duplicates of ``key``. For a primary key, any null key column is a violation."""
    has_null = (
        any_of(column(name).isNull() for name in key) if primary else F.lit(False)
    )
    violations = count_original_rows() - F.count_if(~has_null)
    check = (
        ",".join(key),
        "primary_key" if primary else "unique",
        violations,
        count_original_rows(),
    )
    return deduplicate_with_counts(df.select(*map(quoted, key))).agg(
        stack_rows(_CHECK_RESULT_COLUMNS, [check])
    )


def find_duplicate_keys(
    df: DataFrame, key: str, timestamp_col: str = "updated_at"
) -> DataFrame:
    """Return each duplicated ``key_value`` with its counts of rows, distinct rows and distinct timestamps.

    One distinct row means exact duplicates; fewer timestamps than distinct rows means conflicting rows tie on time.
    """
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    per_timestamp = deduplicate_with_counts(
        join_dimension(df, duplicate_keys, key, "left_semi")
    ).groupBy(key, timestamp_col)
    per_timestamp = per_timestamp.agg(
        F.sum("_copies").alias("_copies"), F.count("*").alias("_variants")
    )
    return per_timestamp.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"),
        F.sum("_variants").alias("distinct_rows"),
        F.count("*").alias("distinct_times"),
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null ``key`` has no match in the parent."""
    return join_dimension(
        child.dropna(subset=key), parent.select(key).distinct(), key, "left_anti"
    ).select(*child.columns)


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each non-null child key missing from the parent as ``missing_id``, with its child ``row_count``."""
    key_counts = (
        child.dropna(subset=key).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "missing_id")


def find_foreign_key_orphans(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``find_orphan_keys`` for every foreign key declared in ``specs``. ``tables`` is keyed by table name."""

    def find_table_orphans(spec: TableSpec) -> DataFrame:
        orphans = {
            key: find_orphan_keys(tables[spec.name], tables[parent], key)
            for key, parent in spec.foreign_keys.items()
        }
        return union_with_labels(orphans, "column_name")

    return union_with_labels(
        {spec.name: find_table_orphans(spec) for spec in specs if spec.foreign_keys}
    )


def integrity_report(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the violating rows for every declared constraint of every table."""

    def check_table(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        results = [
            check_constraints(df, spec),
            *(check_unique(df, key) for key in spec.unique),
        ]
        if spec.primary_key:
            results.append(check_unique(df, spec.primary_key, primary=True))
        results += [
            _check_foreign_key(df, tables[parent], key)
            for key, parent in spec.foreign_keys.items()
        ]
        return union_all(results)

    return union_with_labels({spec.name: check_table(spec) for spec in specs})


def _check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    parent_keys = parent.select(key, F.lit(True).alias("_known")).distinct()
    orphan_count = count_original_rows(
        F.col(key).isNotNull() & F.col("_known").isNull()
    )
    check = stack_rows(
        _CHECK_RESULT_COLUMNS,
        [(key, "foreign_key", orphan_count, count_original_rows())],
    )
    return (
        deduplicate_with_counts(child.select(key))
        .join(parent_keys, key, "left")
        .agg(check)
    )
