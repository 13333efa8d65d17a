"""Tools for drafting a rule suite: column profiling, sample evaluation and ranges inferred from data."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from itemflow.frames import create_local_df
from itemflow.operators.rules import (
    DAILY_SUITE,
    Rule,
    count_breaches,
    rules_table,
    run_rules,
)
from itemflow.operators.statistics import (
    TrimmedRange,
    profile_columns,
    seeded_sample,
    trim_outliers,
)
from itemflow.schemas import AMOUNT_COLUMNS, DOUBLE, INT, LONG, STRING, record
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace

RANGE_EVALUATION_SCHEMA = record(
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    kept_count=LONG,
    rounds=INT,
    serving_unexpected=LONG,
)


def evaluate_suite_on_sample(
    items: DataFrame,
    suite: Sequence[Rule] = DAILY_SUITE,
    sample_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the percentage of items that violate each rule from a random sample."""
    return run_rules(
        seeded_sample(items, "item_id", sample_size, seed), suite
    ).selectExpr(
        "rule_name",
        "element_count AS sample_rows",
        "unexpected_percent AS percent_estimate",
    )


def build_range_rules(
    ranges: Sequence[TrimmedRange], suite_name: str = "item_trimmed"
) -> list[Rule]:
    """Build a rule with inclusive bounds for each non-empty range."""
    return [
        Rule(
            rule_id,
            suite_name,
            "between",
            col_range.column_name,
            col_range.min_value,
            col_range.max_value,
        )
        for rule_id, col_range in enumerate(ranges, start=1)
        if col_range.kept_count
    ]


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalog column."""
    return profile_columns(read_input(spark, data_dir, "catalog_items"))


def sampled_suite_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily suite's failure rates from a sample of 1,000 catalog items."""
    return evaluate_suite_on_sample(read_input(spark, data_dir, "catalog_items"))


def trimmed_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalog's outlier-trimmed amount ranges as rules and evaluate them on the serving table."""
    ranges = trim_outliers(read_input(spark, data_dir, "catalog_items"), AMOUNT_COLUMNS)
    rules = build_range_rules(ranges)
    Namespace.fresh(spark, "quality").table("drafted_rules").replace(
        rules_table(spark, rules)
    )

    violations = count_breaches(read_input(spark, data_dir, "serving_items"), rules)
    counts_by_rule = dict(violations.select("rule_id", "unexpected_count").collect())
    counts_by_column = {
        rule.column_name: counts_by_rule[rule.rule_id] for rule in rules
    }
    results = [
        (*astuple(col_range), counts_by_column.get(col_range.column_name, 0))
        for col_range in ranges
    ]
    return create_local_df(spark, results, RANGE_EVALUATION_SCHEMA)
