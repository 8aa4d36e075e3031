"""End-of-week table versions (SCD Type 2), without storing a full snapshot per week.

Rows added or superseded by an update carry a validity struct: the week range [``since``, ``until``) and ``held``,
whether the key existed in the table during that range. All other rows have a null validity and are always valid.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import any_of, is_true, named_struct, single_bit_mask
from quayside.functions.dates import utc_week
from quayside.scaling.joins import isin_null_safe, lookup_join, bloom_filter_join
from quayside.scaling.ranking import cumulative_window
from quayside.scaling.sizing import find_hot_keys
from quayside.scaling.timeline import latest_updates, update_sort_key
from quayside.sources.workspace import materialize

_VALIDITY_PREFIX = "validity_of_"


def build_weekly_versions(
    name: str, snapshot: DataFrame, updates: DataFrame, key: str, first_week: date
) -> DataFrame:
    """Return every row version valid at the end of ``first_week`` or of any later week in which updates arrive.

    A key's versions cover all weeks without gaps, so a left join matches a row of nulls where the key did not exist.
    """
    week = F.greatest(utc_week("received_at"), F.lit(first_week))
    by_week = Window.partitionBy(key).orderBy("week")
    validity = f"{_VALIDITY_PREFIX}{name}"
    changes = updates.withColumn("week", week)
    if hot_keys := find_hot_keys(updates, key):
        # Both windows below share one shuffle by key, so first reduce hot keys to one row per week to limit skew.
        is_hot = isin_null_safe(key, hot_keys)
        changes = changes.where(~is_hot).unionByName(
            latest_updates(changes.where(is_hot), key, "week")
        )
    new_versions = materialize(
        latest_updates(changes.repartition(key), key, "week")
        .withColumn("newest", F.max(update_sort_key()).over(cumulative_window(by_week)))
        .where(update_sort_key() == F.col("newest"))
        .withColumn(
            validity,
            named_struct(
                since="week",
                until=F.lead("week").over(by_week),
                held=~F.col("is_deleted"),
            ),
        )
        .select(*snapshot.columns, validity)
    )
    updated_keys = new_versions.groupBy(key).agg(
        F.min(f"{validity}.since").alias("until")
    )

    def initial_validity(key_exists: bool) -> Column:
        interval = named_struct(
            since=F.lit(first_week), until="until", held=F.lit(key_exists)
        )
        return F.when(F.col("until").isNotNull(), interval).alias(validity)

    join = partial(lookup_join, on=[key], keys_from=snapshot)
    baseline = bloom_filter_join(snapshot, updated_keys, [key], join).select(
        *snapshot.columns, initial_validity(True)
    )
    new_keys = updated_keys.join(
        snapshot.select(key).distinct(), key, "left_anti"
    ).select(key, initial_validity(False))
    return baseline.union(new_versions).unionByName(
        materialize(new_keys), allowMissingColumns=True
    )


def get_validity_columns(rows: DataFrame) -> list[str]:
    """Return the validity column names, one per versioned source table; empty for unversioned tables."""
    return [name for name in rows.columns if name.startswith(_VALIDITY_PREFIX)]


def get_final_updates(versions: DataFrame) -> DataFrame:
    """Return the latest update for each key, including deletes.

    ``versions`` comes from :func:`build_weekly_versions` and must include ``update_id``.
    """
    (validity,) = get_validity_columns(versions)
    return versions.where(
        F.col("update_id").isNotNull() & F.col(validity)["until"].isNull()
    ).drop(validity)


def in_each_week(rows: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Explode each row into one per ``batch_week`` in which all of its versions are valid.

    Weeks in which the key does not exist in the first versioned table are excluded.
    """
    week = F.col("batch_week")
    validity_cols = [F.col(name) for name in get_validity_columns(rows)]
    out_of_range = [
        (week < validity["since"]) | (week >= validity["until"])
        for validity in validity_cols
    ]
    key_missing = [~validity["held"] for validity in validity_cols[:1]]
    weekly_rows = rows.withColumn("batch_week", F.explode(F.lit(list(weeks))))
    return weekly_rows.where(
        ~is_true(any_of([F.lit(False), *out_of_range, *key_missing]))
    )


def distinct_by_week(
    weekly_rows: DataFrame, col_name: str, weeks: Sequence[date]
) -> DataFrame:
    """Return a column's distinct values per ``batch_week``, given the output of :func:`in_each_week`.

    Each value is shuffled with a bitmask of its weeks instead of once per week.
    """
    week_index = F.floor(F.unix_date("batch_week") / 7)
    word_index = F.shiftright(week_index, 6)
    mask = single_bit_mask(week_index)
    bitmasks = weekly_rows.groupBy(col_name, word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_bit_set = (F.col("_word") == word_index) & (F.col("_bits").bitwiseAND(mask) != 0)
    return (
        in_each_week(bitmasks, weeks).where(is_bit_set).select("batch_week", col_name)
    )
