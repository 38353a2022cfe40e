"""Draft a data contract for a new source by profiling its rows and delivery history.

A draft is a table of clauses for the source's owners to review: ``column_name``, ``clause`` and ``proposal``, with
the ``conforming`` and ``checked`` row or delivery counts as evidence. To allow for dirty data, a clause is
proposed when nearly all rows or deliveries satisfy it.
"""

import json
import math
import re
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    first_matching_label,
    quoted,
    sql_string,
    stack_rows,
)
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.functions.parsing import (
    SALES_DATE_FORMATS,
    parse_as,
    parse_date,
    parse_decimal,
    parse_integer,
)
from tillhouse.operators.data_contracts import DataContract, Rule, UniqueRule
from tillhouse.operators.profiling import union_all, value_frequencies
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.runtime import materialized

_CLAUSE_COLUMNS = ["clause", "proposal", "conforming", "checked"]


def draft_column_clauses(
    df: DataFrame, tolerance: float = 0.05, rare_threshold: float = 0.01
) -> DataFrame:
    """Infer each column's 'type' and any 'date_formats', 'required', 'unique', 'minimum' and 'allowed_values' clauses.

    A clause is proposed if the fraction of applicable rows violating it is at most ``tolerance``. 'allowed_values'
    lists a string column's values with a relative frequency of at least ``rare_threshold``. Each remaining value gets
    a 'rare_value' clause and stays allowed unless that clause is removed. 'minimum_unless' names a boolean column
    that flags rows allowed to be negative, such as refunds.
    """
    value = F.col("column_value")
    format_checks = {
        date_format: parse_date(value, [date_format]).isNotNull()
        for date_format in SALES_DATE_FORMATS
    }
    frequencies = materialized(value_frequencies(df, df.columns), "value-frequencies")
    values = frequencies.withColumn("date_format", first_matching_label(format_checks))
    is_category = value.isNotNull() & (
        F.col("row_count") >= F.col("filled_rows") * rare_threshold
    )
    count_conditions = {
        "rows": F.lit(True),
        "filled": value.isNotNull(),
        "booleans": value.isin("true", "false"),
        "integers": parse_integer(value).isNotNull(),
        "numbers": parse_decimal(value).isNotNull(),
        "dates": F.col("date_format").isNotNull(),
        "categorised": is_category,
    }
    profile = values.groupBy("column_name").agg(
        *(
            F.sum(F.when(cond, F.col("row_count")).otherwise(0)).alias(name)
            for name, cond in count_conditions.items()
        ),
        F.count(value).alias("different"),
        F.collect_set("date_format").alias("formats"),
        F.sort_array(F.collect_list(F.when(is_category, value))).alias("categories"),
    )

    non_null_count = F.col("filled")
    type_count_cols = {
        "boolean": "booleans",
        "bigint": "integers",
        AMOUNT_TYPE: "numbers",
        "date": "dates",
    }
    best_count = F.greatest(*type_count_cols.values())
    is_typed = (non_null_count > 0) & (best_count >= non_null_count * (1 - tolerance))
    best_type = first_matching_label(
        {dtype: F.col(name) == best_count for dtype, name in type_count_cols.items()}
    )
    typed_profile = profile.withColumn(
        "type", F.when(is_typed, best_type).otherwise("string")
    )

    col_type = F.col("type")
    formats_seen = F.array_intersect(F.lit(list(SALES_DATE_FORMATS)), "formats")
    has_categories = (col_type == "string") & (non_null_count > 0)
    clauses = [
        (
            "type",
            col_type,
            F.when(is_typed, best_count).otherwise(non_null_count),
            non_null_count,
        ),
        (
            "date_formats",
            F.when(col_type == "date", F.to_json(formats_seen)),
            F.col("dates"),
            non_null_count,
        ),
        ("required", F.when(non_null_count > 0, "true"), non_null_count, F.col("rows")),
        (
            "unique",
            F.when(col_type.isin("bigint", "string") & (non_null_count > 1), "true"),
            F.col("different"),
            non_null_count,
        ),
        (
            "allowed_values",
            F.when(has_categories, F.to_json("categories")),
            F.col("categorised"),
            non_null_count,
        ),
    ]
    draft = typed_profile.select(
        "column_name", stack_rows(_CLAUSE_COLUMNS, clauses)
    ).dropna(subset="proposal")
    draft = materialized(
        draft.where(F.col("conforming") >= F.col("checked") * (1 - tolerance)),
        "clauses",
    )

    categorical_cols = draft.where("clause = 'allowed_values'")
    rare_df = frequencies.where(value.isNotNull() & ~is_category).join(
        categorical_cols, "column_name", "left_semi"
    )
    types = dict(
        draft.where("clause = 'type'").select("column_name", "proposal").collect()
    )
    flags = [name for name in types if types[name] == "boolean"]
    min_clauses = [
        _draft_minimum_clauses(df, name, flags, tolerance)
        for name in types
        if types[name] == AMOUNT_TYPE
    ]
    rare_df = rare_df.select(
        "column_name", F.lit("rare_value"), value, "row_count", "filled_rows"
    ).toDF(*draft.columns)
    return union_all([draft, rare_df, *min_clauses])


def _draft_minimum_clauses(
    df: DataFrame, name: str, flags: list[str], tolerance: float
) -> DataFrame:
    """Propose a minimum of zero for an amount column, exempting any ``flags`` whose rows are mostly negative."""
    amount = parse_as(name, AMOUNT_TYPE)
    counts = {
        flag: (
            F.count_if(parse_as(flag, "boolean") & (amount < 0)),
            F.count(F.when(parse_as(flag, "boolean"), amount)),
        )
        for flag in flags
    }
    exempt_counts = {
        flag: F.when(2 * negative > flagged, negative)
        for flag, (negative, flagged) in counts.items()
    }
    conforming = F.count_if(amount >= 0) + F.array_max(
        F.array(F.lit(0), *exempt_counts.values())
    )
    within_tolerance = conforming >= F.count(amount) * (1 - tolerance)
    clauses = [
        (
            "minimum_unless",
            F.when(within_tolerance & exempt_counts[flag].isNotNull(), flag),
            *counts[flag],
        )
        for flag in flags
    ]
    clauses.append(
        ("minimum", F.when(within_tolerance, "0"), conforming, F.count(amount))
    )
    return df.agg(
        stack_rows(
            ["column_name", *_CLAUSE_COLUMNS], [(name, *clause) for clause in clauses]
        )
    ).dropna()


def draft_arrival_clauses(
    deliveries: DataFrame, on_time_rate: float = 0.8
) -> DataFrame:
    """Propose the median arrival of each day's first file, and the earliest full-hour deadline meeting ``on_time_rate``.

    'usual_arrival' and 'deadline' are formatted like '01:00 on day +1', with days counted from the business date.
    """
    delay = (F.min("arrived_at") - F.col("business_date").cast("timestamp_ntz")).cast(
        "bigint"
    )
    delays = deliveries.groupBy("feed", "business_date").agg(
        F.floor(delay / 60).alias("minutes")
    )
    median, quantile = exact_quantiles(delays, "minutes", [0.5, on_time_rate])
    proposals = {
        "usual_arrival": math.ceil(median or 0),
        "deadline": (math.floor(quantile or 0) // 60 + 1) * 60,
    }
    on_time_checks = {
        "usual_arrival": F.col("minutes") <= proposals["usual_arrival"],
        "deadline": F.col("minutes") < proposals["deadline"],
    }
    clauses = [
        (
            "*",
            name,
            _format_arrival_time(proposals[name]),
            F.count_if(cond),
            F.count("*"),
        )
        for name, cond in on_time_checks.items()
    ]
    return delays.agg(stack_rows(["column_name", *_CLAUSE_COLUMNS], clauses)).where(
        "checked > 0"
    )


def _format_arrival_time(minutes: int) -> str:
    return f"{minutes // 60 % 24:02}:{minutes % 60:02} on day {minutes // (24 * 60):+}"


def draft_contract(
    df: DataFrame,
    deliveries: DataFrame,
    tolerance: float = 0.05,
    rare_threshold: float = 0.01,
) -> DataFrame:
    """Combine a source's column clauses and arrival clauses into one draft."""
    clauses = draft_column_clauses(df, tolerance, rare_threshold).unionByName(
        draft_arrival_clauses(deliveries)
    )
    return clauses.orderBy("column_name", "clause", "proposal")


def adopt_draft(draft: DataFrame, order_by: str = "row_no") -> DataContract:
    """Convert a reviewed draft into an enforceable ``DataContract``."""
    types, rules, options = {}, [], {}
    clauses = sorted(draft.select("column_name", "clause", "proposal").collect())

    def get_proposals(name: str, clause: str) -> list[str]:
        return [row.proposal for row in clauses if row[:2] == (name, clause)]

    for name, clause, proposal in clauses:
        if clause == "type":
            types[name] = proposal
        elif clause == "required":
            rules.append(Rule(f"missing_{name}", f"{quoted(name)} IS NULL"))
        elif clause == "unique":
            rules.append(UniqueRule(f"duplicate_{name}", name))
        elif clause == "minimum":
            not_exempt = "".join(
                f" AND {quoted(flag)} IS NOT TRUE"
                for flag in get_proposals(name, "minimum_unless")
            )
            rules.append(
                Rule(f"low_{name}", f"{quoted(name)} < {float(proposal)}{not_exempt}")
            )
        elif clause == "allowed_values":
            allowed = ", ".join(
                map(
                    sql_string, json.loads(proposal) + get_proposals(name, "rare_value")
                )
            )
            rules.append(Rule(f"unknown_{name}", f"{quoted(name)} NOT IN ({allowed})"))
        elif clause == "date_formats":
            options["date_formats"] = tuple(
                dict.fromkeys((*options.get("date_formats", ()), *json.loads(proposal)))
            )
        elif clause == "deadline":
            hours, minutes, days = map(int, re.findall(r"[+-]?\d+", proposal))
            options["deadline"] = timedelta(days=days, hours=hours, minutes=minutes)
    return DataContract(columns=types, rules=tuple(rules), order_by=order_by, **options)
