"""Data contracts: the schema, quality rules and delivery SLA of a dataset, and how violations are handled."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    ColumnNames,
    all_matching_labels,
    as_list,
    column,
    first_matching_label,
    quoted,
    stack_rows,
    timestamp_ntz_literal,
)
from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.parsing import SALES_DATE_FORMATS
from tillhouse.operators.cleaning import coerce_columns
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.validation import DataQualityError, require_columns

# Actions on a contract breach: reject the file, route the record to an exception table, or only send an alert.
STOP = "stop"
EXCEPTION = "exception"
ALERT = "alert"


def quarantine(
    df: DataFrame, rejection_rules: Mapping[str, Column], run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted and rejected DataFrames; every row appears in exactly one.

    ``rejection_rules`` maps each ``rejection_reason`` to its condition. The first matching reason is recorded.
    """
    reason = first_matching_label(rejection_rules)
    audit_columns = {
        "rejection_reason": reason,
        "rejected_at": timestamp_ntz_literal(run_time),
    }
    return df.where(reason.isNull()), df.where(reason.isNotNull()).withColumns(
        audit_columns
    )


def union_with_destination(
    accepted: DataFrame, other: DataFrame, other_destination: str
) -> DataFrame:
    """Union both outputs of a split, labelling each row with its ``destination``."""
    return accepted.withColumn("destination", F.lit("accepted")).unionByName(
        other.withColumn("destination", F.lit(other_destination)),
        allowMissingColumns=True,
    )


@dataclass(frozen=True)
class Rule:
    """A row-level rule, violated when the SQL condition ``broken_when`` is true after type coercion."""

    name: str
    broken_when: str
    critical: bool = False


@dataclass(frozen=True)
class UniqueRule:
    """A uniqueness rule, violated when an earlier row, valid or not, has the same non-null value in ``column``."""

    name: str
    column: str
    critical: bool = False


@dataclass(frozen=True)
class DataContract:
    """The required ``columns`` of a dataset with their types, and its ordered row-level rules.

    A missing required column or a critical rule violation stops the load; other failing rows become exceptions.
    Missing ``optional_columns`` are filled with nulls. ``order_by`` is the unique column that defines row order.
    A day's file is due ``deadline`` after the start of that day. Breaches are reported to the ``owner`` (the data
    producer) and the ``consumer``. ``actions`` overrides the default action by breach name.
    """

    columns: Mapping[str, str]
    rules: tuple[Rule | UniqueRule, ...]
    optional_columns: Mapping[str, str] = field(default_factory=dict)
    order_by: str = "row_no"
    date_formats: tuple[str, ...] = SALES_DATE_FORMATS
    deadline: timedelta = timedelta(days=1, hours=1)
    owner: str | None = None
    consumer: str | None = None
    actions: Mapping[str, str] = field(default_factory=dict)

    @property
    def action_by_breach(self) -> dict[str, str]:
        """The action for each type of delivery failure and for each rule."""
        delivery_actions = {
            "unreadable": STOP,
            "missing_columns": STOP,
            "malformed": EXCEPTION,
            "overdue": ALERT,
        }
        rule_actions = {
            rule.name: STOP if rule.critical else EXCEPTION for rule in self.rules
        }
        return {**delivery_actions, **rule_actions, **self.actions}


def apply_contract(
    df: DataFrame, contract: DataContract, unique_within: ColumnNames = ()
) -> DataFrame:
    """Coerce every row to the contract's types, adding ``broken_rules`` and, for failing rows, the ``raw`` values.

    Uniqueness is checked within each ``unique_within`` group. Raises ``DataQualityError`` immediately if required
    columns are missing.
    """
    require_columns(df, list(contract.columns))
    typed = df.withColumn("raw", F.struct(*map(quoted, df.columns)))
    typed = typed.withColumns(
        {
            name: F.lit(None)
            for name in contract.optional_columns
            if name not in df.columns
        }
    )
    joined = typed = coerce_columns(
        typed, {**contract.columns, **contract.optional_columns}, contract.date_formats
    )
    violations = {}
    group_columns = as_list(unique_within)
    for rule in contract.rules:
        if isinstance(rule, Rule):
            violations[rule.name] = F.expr(rule.broken_when)
            continue
        # Join back only the duplicated keys, which are few enough to broadcast for most deliveries.
        first_row_col = f"_first{len(violations)}"
        value = column(rule.column)
        key = (
            F.when(value.isNotNull(), F.to_json(F.struct(value, *group_columns)))
            if group_columns
            else value
        )
        keyed = typed.withColumn("_key", key)
        key_stats = keyed.groupBy("_key").agg(
            F.min(contract.order_by).alias(first_row_col), F.count("*").alias("_rows")
        )
        joined = join_dimension(
            joined.withColumn("_key", key),
            key_stats.where("_rows > 1").drop("_rows"),
            "_key",
            "left",
            keyed,
        )
        violations[rule.name] = F.col(contract.order_by) > F.col(first_row_col)
    validated = joined.select(
        *map(quoted, typed.columns),
        all_matching_labels(violations).alias("broken_rules"),
    )
    return validated.withColumn(
        "raw", F.when(F.col("broken_rules").isNotNull(), F.col("raw"))
    )


def count_rule_violations(validated: DataFrame, contract: DataContract) -> DataFrame:
    """Count the rows that violate each rule in any DataFrame with a ``broken_rules`` column."""
    counts = [
        (
            rule.name,
            rule.critical,
            F.count_if(F.find_in_set(F.lit(rule.name), F.col("broken_rules")) > 0),
        )
        for rule in contract.rules
    ]
    return validated.agg(stack_rows(["rule", "critical", "broken_rows"], counts))


def enforce_contract(
    validated: DataFrame, contract: DataContract
) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``apply_contract`` into typed accepted rows and raw exception rows with ``broken_rules``.

    Raises ``DataQualityError`` if any row violates a critical rule.
    """
    if any(rule.critical for rule in contract.rules):
        failures = (
            count_rule_violations(validated, contract)
            .where("critical AND broken_rows > 0")
            .collect()
        )
        if failures:
            raise DataQualityError(
                *(
                    f"{row.broken_rows} rows break the critical rule {row.rule}"
                    for row in failures
                )
            )
    is_valid = F.col("broken_rules").isNull()
    return validated.where(is_valid).drop("raw", "broken_rules"), validated.where(
        ~is_valid
    ).select("raw.*", "broken_rules")


def check_arrivals(
    deliveries: DataFrame, start_date: date, end_date: date, deadline: timedelta
) -> DataFrame:
    """Classify each feed's daily delivery as 'on_time', 'late' or 'missing'.

    ``deliveries`` has ``feed``, ``business_date`` and ``arrived_at``. The earliest arrival is on time if it is strictly
    less than ``deadline`` after the start of the business date. Every feed that ever delivered is expected daily.
    """
    day = F.col("business_date")
    per_day = deliveries.groupBy(
        "feed", F.when(day.between(start_date, end_date), day).alias("business_date")
    ).agg(
        F.struct(F.count("*").alias("files"), F.min("arrived_at").alias("first")).alias(
            "arrivals"
        )
    )
    # The collected list is bounded: at most one entry per day in the date range.
    entries = F.collect_list(F.when(day.isNotNull(), F.struct(day, "arrivals")))
    per_feed = per_day.groupBy("feed").agg(F.map_from_entries(entries).alias("by_day"))
    arrivals = F.try_element_at("by_day", day)
    on_time = arrivals["first"] < day.cast("timestamp_ntz") + F.lit(deadline)
    return per_feed.withColumn(
        "business_date", explode_date_range(start_date, end_date)
    ).select(
        "feed",
        day,
        F.coalesce(arrivals["files"], F.lit(0)).alias("file_count"),
        arrivals["first"].alias("first_arrival"),
        first_matching_label(
            {"on_time": on_time, "late": ~on_time, "missing": F.lit(True)}
        ).alias("arrival_status"),
    )
