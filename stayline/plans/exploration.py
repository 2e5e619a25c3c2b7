"""Jobs for exploratory data analysis of the customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import exploration
from stayline.plans import inputs
from stayline.runtime import materialize
from stayline.sources.sinks import Output
from stayline.sources.tables import read_table


def churn_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each customer segment."""
    return exploration.churn_by_category(inputs.customers(spark, data_dir))


def numeric_summary_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tenure and charges for churned and retained customers, with quartiles, whiskers and outliers."""
    return exploration.numeric_summary(inputs.customers(spark, data_dir))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramér's V for every pair of categorical columns, including the label."""
    return exploration.cramers_v(inputs.customers(spark, data_dir))


def contract_tenure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot churn rate and customer count by contract type and tenure bucket."""
    return exploration.contract_by_tenure(inputs.customers(spark, data_dir))


def market_trend(
    spark: SparkSession, data_dir: str, *, input_path: str | None = None
) -> DataFrame:
    """Reshape the national subscription series (Parquet or CSV) into one row per year, in millions."""
    return exploration.yearly_subscriptions(
        read_table(spark, data_dir, "market_series", input_path)
    )


def exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory report tables, and return a summary comparing churned and retained customers."""
    trend = market_trend(spark, data_dir)
    customers = materialize(inputs.customers(spark, data_dir))
    output_tables = Output.for_job(spark, output_dir, "exploration_report").tables(
        label_distribution=exploration.label_distribution(customers),
        churn_rate_by_category=exploration.churn_by_category(customers),
        numeric_summary_by_churn=exploration.numeric_summary(customers),
        association_matrix=exploration.cramers_v(customers),
        contract_tenure_pivot=exploration.contract_by_tenure(customers),
        market_trend=trend,
    )
    return exploration.profile_churners(
        customers, output_tables["numeric_summary_by_churn"]
    )


JOBS = (
    churn_rate_by_category,
    numeric_summary_by_churn,
    association_matrix,
    contract_tenure_pivot,
    market_trend,
    exploration_report,
)
