"""Dimension and fact loading.

Each loader takes the stored table and a batch of source rows and returns only the rows to write: for
``AppendTable.append`` if it is insert-only, and for ``UpsertTable.merge`` otherwise. Loaders are idempotent: replaying
a batch returns no rows, except that ``load_dimension`` always treats a null key as new. If the stored table is pruned
to the rows the batch can affect, pass the full table as ``after`` so that new surrogate keys continue its sequence.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    all_matching_labels,
    first_matching_label,
    timestamp_ntz_literal,
)
from tillhouse.functions.dates import date_key, explode_date_range
from tillhouse.operators.cleaning import stage_clean, filter_without_pushdown
from tillhouse.operators.dedup import dedup_keep_latest
from tillhouse.operators.history import choose_time_buckets, build_version_periods
from tillhouse.operators.joins import (
    hot_keys,
    join_dimension,
    join_dimensions,
    prefilter_by_keys,
)
from tillhouse.operators.numbering import StoredTables, assign_surrogate_keys
from tillhouse.runtime import checkpointed

# The default dimension member for null or unmatched natural keys.
UNKNOWN_KEY = -1
UNKNOWN_NAME = "Unknown"


def raw_column_name(name: str) -> str:
    """Return the name of the staging column that preserves a cleaned column's raw value."""
    return f"raw_{name}"


@dataclass(frozen=True)
class DimensionSpec:
    """The keys, attributes and text cleaning rules for loading a dimension from a change extract."""

    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    trim: tuple[str, ...] = ()
    lower: tuple[str, ...] = ()
    changed_at: str = "updated_at"

    def staged(self, changes: DataFrame, run_time: datetime) -> DataFrame:
        """Clean and timestamp all rows. Raw values are retained because they break ties during deduplication."""
        with_raw = changes.withColumns(
            {raw_column_name(name): F.col(name) for name in self.trim + self.lower}
        )
        return stage_clean(with_raw, self.trim, self.lower, run_time)

    def latest(self, changes: DataFrame) -> DataFrame:
        """Return the latest row per natural key, cleaned. Accepts raw or staged rows."""
        return self._collapse(changes, [self.natural_key], [self.changed_at])

    def moments(self, changes: DataFrame) -> DataFrame:
        """Return one cleaned row per natural key and change timestamp. Accepts raw or staged rows."""
        return self._collapse(changes, [self.natural_key, self.changed_at], [])

    def versions(self, changes: DataFrame) -> DataFrame:
        """Build the full version history from ``changes``: one row per actual change, with its validity period."""
        bucket_sizes = choose_time_buckets(changes, self.natural_key)
        return build_version_periods(
            self.moments(changes),
            self.natural_key,
            self.attributes,
            self.changed_at,
            bucket_sizes,
        )

    def _collapse(
        self, changes: DataFrame, keys: list[str], order_by: list[str]
    ) -> DataFrame:
        raw_columns = (
            F.col(
                raw_column_name(name)
                if raw_column_name(name) in changes.columns
                else name
            )
            for name in self.attributes
        )
        df = changes.select(self.natural_key, *raw_columns, self.changed_at)
        df = df.toDF(self.natural_key, *self.attributes, self.changed_at)
        return stage_clean(dedup_keep_latest(df, keys, order_by), self.trim, self.lower)


def find_new_members(
    staged: DataFrame, stored: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the ``staged`` rows whose ``key`` isn't in ``stored``. A null key always counts as new.

    ``sample_from`` is a DataFrame that is cheaper to read than ``staged`` and contains all of its keys.
    """
    batch = staged if sample_from is None else sample_from
    existing_keys = prefilter_by_keys(stored.select(key), batch, key).distinct()
    return join_dimension(staged, existing_keys, key, "left_anti", batch).select(
        *staged.columns
    )


def load_dimension(
    stored: DataFrame, staged: DataFrame, dimension: DimensionSpec, run_time: datetime
) -> DataFrame:
    """Return the members to append in an insert-only load, marked active and created at ``run_time``.

    These are the distinct staged rows whose natural key isn't stored, so a new key with conflicting attributes
    produces several members. Deduplicate by key first to avoid this.
    """
    member_columns = [dimension.natural_key, *dimension.attributes]
    new_members = find_new_members(
        staged.select(*member_columns).distinct(), stored, dimension.natural_key, staged
    )
    keyed = assign_surrogate_keys(
        new_members, dimension.surrogate_key, member_columns, after=stored
    )
    return keyed.withColumns(
        {"is_active": F.lit(True), "created_date": timestamp_ntz_literal(run_time)}
    )


def build_date_dim(df: DataFrame, date_col: str, fill_gaps: bool = False) -> DataFrame:
    """Build a date dimension from ``date_col``. With ``fill_gaps``, include every day from the first to the last."""
    if fill_gaps:
        date_range = df.agg(
            F.min(date_col).alias("first"), F.max(date_col).alias("last")
        )
        dates = date_range.select(
            explode_date_range(F.col("first"), F.col("last")).alias("full_date")
        )
    else:
        dates = (
            filter_without_pushdown(df, F.col(date_col).isNotNull())
            .select(F.col(date_col).alias("full_date"))
            .distinct()
        )
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.date_format("full_date", "MMMM").alias("month_name"),
    )


def scd1(
    stored: DataFrame,
    changes: DataFrame,
    dimension: DimensionSpec,
    after: StoredTables | None = None,
) -> DataFrame:
    """Return the rows to upsert into an SCD Type 1 dimension.

    A member's latest row overwrites all its attributes, even with nulls, unless the stored row is newer.
    Existing members keep their surrogate keys, and new members are assigned keys in natural key order.
    """
    key = dimension.natural_key
    timestamp_col = dimension.changed_at
    surrogate_key = dimension.surrogate_key
    state = F.struct(timestamp_col, *dimension.attributes)
    stored_state = F.col("_stored")
    existing = prefilter_by_keys(stored, changes, key).select(
        key, surrogate_key, state.alias("_stored")
    )
    members = dimension.latest(changes).join(existing, key, "left")
    upserts = members.where(stored_state.isNull() | (state > stored_state)).drop(
        "_stored"
    )
    return assign_surrogate_keys(
        upserts, surrogate_key, key, after=stored if after is None else after
    )


def _get_current_versions(
    stored: DataFrame, changes: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return the current versions that ``changes`` may affect, in the extract's schema plus the surrogate key."""
    current = prefilter_by_keys(
        stored.where("is_current"), changes, dimension.natural_key
    )
    changed_at = F.col("effective_from").alias(dimension.changed_at)
    return current.select(
        dimension.surrogate_key,
        dimension.natural_key,
        *dimension.attributes,
        changed_at,
    )


def _flag_stale_changes(
    changes: DataFrame, existing: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Add ``_is_stale``, which is true if a change is no newer than the matching row in ``existing``."""
    key = dimension.natural_key
    changed_at = F.col(dimension.changed_at)
    joined = join_dimension(
        changes, existing.select(key, changed_at.alias("_known_at")), key, "left"
    )
    return joined.withColumn(
        "_is_stale", (changed_at <= F.col("_known_at")).eqNullSafe(True)
    ).drop("_known_at")


def scd2(
    stored: DataFrame,
    changes: DataFrame,
    dimension: DimensionSpec,
    after: StoredTables | None = None,
    every_change: bool = True,
    set_aside: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return the rows to upsert into an SCD Type 2 dimension: newly closed versions and new versions.

    Closed versions keep their surrogate keys, and no-op changes are ignored. Rows no newer than their member's current
    version are excluded, because facts already reference the stored periods; they are passed unmodified to the
    ``set_aside`` callback. If ``every_change`` is false, only each member's latest row in the batch is considered.
    """
    key = dimension.natural_key
    timestamp_col = dimension.changed_at
    surrogate_key = dimension.surrogate_key
    current = _get_current_versions(stored, changes, dimension)
    flagged = _flag_stale_changes(changes, current, dimension)
    if set_aside:
        flagged = checkpointed(flagged)
        set_aside(flagged.where("_is_stale").drop("_is_stale"))
    new_changes = flagged.where("NOT _is_stale")
    new_changes = (
        dimension.moments(new_changes)
        if every_change
        else dimension.latest(new_changes)
    )
    timeline = current.unionByName(new_changes, allowMissingColumns=True)
    bucket_sizes = choose_time_buckets(changes, key) if every_change else ()
    versions = build_version_periods(
        timeline, key, dimension.attributes, timestamp_col, bucket_sizes
    )
    new_or_closed = versions.where(F.col(surrogate_key).isNull() | ~F.col("is_current"))
    return assign_surrogate_keys(
        new_or_closed,
        surrogate_key,
        [key, "effective_from"],
        stored if after is None else after,
    )


def build_scd3_upserts(
    stored: DataFrame, changes: DataFrame, dimension: DimensionSpec, tracked_col: str
) -> DataFrame:
    """Return the rows to upsert into an SCD Type 3 dimension that keeps one attribute's current and previous values.

    The dimension has the natural key, ``current_<tracked_col>``, ``previous_<tracked_col>``, ``moved_at`` and the
    timestamp of the member's last row; rows no newer than that are ignored. Transitions to or from null are changes.
    """
    key = dimension.natural_key
    timestamp_col = dimension.changed_at
    current_col = f"current_{tracked_col}"
    previous_col = f"previous_{tracked_col}"
    existing = prefilter_by_keys(stored, changes, key)
    new_changes = _flag_stale_changes(changes, existing, dimension).where(
        "NOT _is_stale"
    )
    new_changes = dimension.moments(new_changes).select(key, tracked_col, timestamp_col)
    timeline = new_changes.union(existing.select(key, current_col, timestamp_col))
    versions = build_version_periods(
        timeline, key, [tracked_col], timestamp_col, choose_time_buckets(changes, key)
    )

    # Each closed version is a candidate for the previous value. The stored one is kept if there is no newer change.
    candidates = (
        versions.select(
            key,
            F.when(F.col("is_current"), F.col(tracked_col)).alias(current_col),
            F.col(tracked_col).alias(previous_col),
            F.col("effective_to").alias("moved_at"),
        )
        .unionByName(
            existing.select(key, previous_col, "moved_at"), allowMissingColumns=True
        )
        .unionByName(new_changes.drop(tracked_col), allowMissingColumns=True)
    )
    members = candidates.groupBy(key).agg(
        F.max(current_col).alias(current_col),
        F.max_by(previous_col, "moved_at").alias(previous_col),
        F.max("moved_at").alias("moved_at"),
        F.max(timestamp_col).alias(timestamp_col),
    )
    return members.dropna(subset=timestamp_col)


def get_rows_to_upsert(
    stored: DataFrame, batch: DataFrame, key: str, timestamp_col: str = "updated_at"
) -> DataFrame:
    """Return the latest row per key in ``batch``, if the key is new or the row supersedes the stored one.

    Rows are compared as in ``dedup_keep_latest``, so batch order doesn't matter. The ``replaces`` struct holds the
    stored row, or null for a new key.
    """
    sort_columns = [
        timestamp_col,
        *(name for name in batch.columns if name not in (key, timestamp_col)),
    ]
    existing = prefilter_by_keys(stored, batch, key).select(
        key, F.struct(*stored.columns).alias("replaces")
    )
    supersedes_stored = F.struct(*sort_columns) > F.struct(
        *(F.col("replaces")[name].alias(name) for name in sort_columns)
    )
    return (
        dedup_keep_latest(batch, key, timestamp_col)
        .join(existing, key, "left")
        .where(F.col("replaces").isNull() | supersedes_stored)
    )


def diff_against_target(
    staged: DataFrame, target: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Classify each key as new, changed, unchanged or absent. Both inputs must have one row per key.

    ``changed_columns`` lists the ``compare_columns`` that differ, using null-safe equality.
    """
    staged_row = F.col("_staged")
    target_row = F.col("_target")
    joined = staged.select(key, F.struct(*compare_columns).alias("_staged")).join(
        target.select(key, F.struct(*compare_columns).alias("_target")),
        key,
        "full_outer",
    )
    change_types = {
        "new": target_row.isNull(),
        "absent": staged_row.isNull(),
        "changed": staged_row != target_row,
        "unchanged": F.lit(True),
    }
    changed_columns = all_matching_labels(
        {
            name: ~staged_row[name].eqNullSafe(target_row[name])
            for name in compare_columns
        }
    )
    return joined.select(
        key,
        first_matching_label(change_types).alias("change_type"),
        F.when(staged_row != target_row, changed_columns).alias("changed_columns"),
    )


def with_unknown_member(
    members: DataFrame, surrogate_key: str, name_col: str
) -> DataFrame:
    """Return the dimension with exactly one Unknown member, labelled in ``name_col`` with its other attributes null."""
    unknown = members.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_KEY).alias(surrogate_key), F.lit(UNKNOWN_NAME).alias(name_col)
    )
    return members.where(F.col(surrogate_key) != UNKNOWN_KEY).unionByName(
        unknown, allowMissingColumns=True
    )


def map_unknown_member(
    df: DataFrame, members: DataFrame, dimension: DimensionSpec, name_col: str
) -> DataFrame:
    """Look up each row's surrogate key and ``name_col``, falling back to the Unknown member.

    ``match_status`` is 'matched', 'missing' for a null natural key, or 'not_found'. No rows are dropped.
    """
    key = dimension.natural_key
    surrogate_key = F.col(dimension.surrogate_key)
    status = first_matching_label(
        {
            "matched": surrogate_key.isNotNull(),
            "missing": F.col(key).isNull(),
            "not_found": F.lit(True),
        }
    )
    return join_dimension(
        df, members.select(key, surrogate_key, name_col), key, "left"
    ).withColumns(
        {
            "match_status": status,
            name_col: F.when(surrogate_key.isNull(), UNKNOWN_NAME).otherwise(
                F.col(name_col)
            ),
            dimension.surrogate_key: F.coalesce(surrogate_key, F.lit(UNKNOWN_KEY)),
        }
    )


def resolve_surrogate_keys(
    df: DataFrame,
    dimensions: Mapping[DimensionSpec, DataFrame],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Look up the surrogate key of each dimension. Each dimension must have one row per natural key.

    An inner join drops unmatched rows; a left join keeps them with a null surrogate key.
    """
    key_lookups = {
        spec.natural_key: table.select(spec.natural_key, spec.surrogate_key)
        for spec, table in dimensions.items()
    }
    return join_dimensions(df, key_lookups, how, sample_from)


def load_fact(
    existing: DataFrame,
    accepted: DataFrame,
    key: str,
    surrogate_key: str,
    after: StoredTables | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the facts to append: the latest accepted row for each ``key`` that isn't in ``existing``.

    Surrogate keys are assigned in key order, reusing the range partitioning used for deduplication. If a key is hot,
    rows are deduplicated with map-side aggregation before that shuffle. ``sample_from`` is a DataFrame that is cheaper
    to read and has the same key distribution.
    """
    if hot_keys(accepted if sample_from is None else sample_from, key):
        accepted = dedup_keep_latest(accepted, key)
    new_facts = accepted.join(
        existing.select(key), key, "left_anti"
    ).repartitionByRange(key)
    sorted_facts = dedup_keep_latest(new_facts, key).sortWithinPartitions(key)
    return assign_surrogate_keys(
        sorted_facts, surrogate_key, after=existing if after is None else after
    )
