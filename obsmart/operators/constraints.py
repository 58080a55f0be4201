"""Primary key, foreign key and not-null checks, implemented as queries because Parquet does not enforce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from obsmart.functions.bitmaps import count_distinct_in_word, bitmap_word_index
from obsmart.operators.dimensions import PLACEHOLDER_NAME, find_invalid_entries
from obsmart.operators.staging import (
    round_values,
    filter_usable_rows,
    with_trimmed_codes,
)
from obsmart.schemas import ENTRIES, OBSERVATION_KEY, STAGED
from obsmart.sources.scratch import materialize


def find_orphan_codes(staged: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Return series codes of usable rows missing from the catalogue, with row counts and date ranges per batch."""
    row_id = col("row_id")
    return (
        filter_usable_rows(staged)
        .groupBy("batch_id", "series_id", bitmap_word_index(row_id))
        .agg(
            count_distinct_in_word(row_id).alias("rows"),
            F.min("date_id").alias("first"),
            F.max("date_id").alias("last"),
        )
        .join(dim_series, "series_id", "left_anti")
        .groupBy("batch_id", "series_id")
        .agg(
            F.sum("rows").alias("orphan_rows"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Return the keys duplicated within a batch, with the count and range of their values.

    Duplicates are rare, so a cheap aggregate finds them first and only their rows go through the distinct counts.
    """
    key_cols = ["batch_id", *OBSERVATION_KEY]
    usable_rows = filter_usable_rows(staged).select(*key_cols, "row_id", "value")
    duplicate_keys = (
        usable_rows.groupBy(key_cols)
        .agg((F.min("row_id") < F.max("row_id")).alias("is_repeated"))
        .filter("is_repeated")
    )
    return (
        round_values(
            usable_rows.join(
                materialize(duplicate_keys), key_cols, "left_semi"
            ).distinct()
        )
        .groupBy(key_cols)
        .agg(
            count("*").alias("copies"),
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_missing_fields(entries: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per required field missing from a catalogue entry or staged observation."""
    entry_violations = find_invalid_entries(entries).select(
        lit(ENTRIES.name).alias("table_name"),
        col("entry_id").alias("row_key"),
        explode("missing_columns").alias("column_name"),
    )
    missing_code = isnull("series_id")
    missing_date = isnull("date_id")
    missing_value = isnull("value") | isnan("value")
    missing_cols = array(
        when(missing_code, "series_id"),
        when(missing_date, "date_id"),
        when(missing_value, "value"),
    )
    staged_violations = (
        with_trimmed_codes(staged)
        .filter(missing_code | missing_date | missing_value)
        .select(
            lit(STAGED.name).alias("table_name"),
            col("row_id").alias("row_key"),
            explode(array_compact(missing_cols)).alias("column_name"),
        )
    )
    return entry_violations.unionByName(staged_violations.distinct())


def _evaluate_rules(df: DataFrame, **rules: tuple[Column, Column]) -> DataFrame:
    """Return one row per rule. Each rule is a pair of aggregates counting checked rows and violations."""
    results = [
        struct(
            lit(rule).alias("rule"),
            zeroifnull(checked).alias("checked"),
            zeroifnull(violations).alias("violations"),
        )
        for rule, (checked, violations) in rules.items()
    ]
    return df.agg(array(*results).alias("verdicts")).select(inline("verdicts"))


def audit_star_schema(
    dim_series: DataFrame, dim_date: DataFrame, facts: DataFrame
) -> DataFrame:
    """Check the star schema against nine rules. Facts are aggregated before being joined to the dimensions."""
    per_series = facts.groupBy("series_id").agg(
        count("*").alias("facts"),
        count_distinct("date_id").alias("keys"),
        count("value").alias("valued"),
        count("fetched_at").alias("timed"),
        count_if(col("release_date") < col("date_id")).alias("early"),
    )
    per_date = facts.groupBy("date_id").agg(count("*").alias("facts"))
    fact_count = F.sum("facts")
    dim_count = count("listed")
    orphan_count = F.sum(when(isnull("listed"), col("facts")))
    unused_count = count_if(isnull("facts"))
    series_results = _evaluate_rules(
        per_series.join(
            dim_series.withColumn("listed", lit(True)), "series_id", "full"
        ),
        duplicate_key=(fact_count, fact_count - F.sum("keys")),
        unknown_series=(fact_count, orphan_count),
        null_value=(fact_count, fact_count - F.sum("valued")),
        null_fetched_at=(fact_count, fact_count - F.sum("timed")),
        released_early=(fact_count, F.sum("early")),
        no_observations=(dim_count, unused_count),
        placeholder_name=(dim_count, count_if(col("series_name") == PLACEHOLDER_NAME)),
    )
    date_results = _evaluate_rules(
        per_date.join(dim_date.withColumn("listed", lit(True)), "date_id", "full"),
        unknown_date=(fact_count, orphan_count),
        unused_date=(dim_count, unused_count),
    )
    return series_results.unionByName(date_results)
