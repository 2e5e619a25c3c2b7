"""Descriptive statistics for cleaned customer data and the market subscription time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.features import TENURE_BUCKETS
from stayline.functions.numbers import safe_divide
from stayline.functions.sql import (
    array,
    with_expressions,
    explode_rows,
    lit,
    aliased_columns,
)
from stayline.operators.quantiles import (
    percentile,
    ranked_values,
    squared_deviations,
    string_value_counts,
)
from stayline.runtime import create_local_df, materialize, get_parallelism
from stayline.schema import ALLOWED_VALUES, CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES

PLAN_TYPES = ("total", "postpaid", "prepaid")
ASSOCIATION_LEVELS = {**ALLOWED_VALUES, "churn": (0, 1)}

# Key indicators whose shares are compared between churners and non-churners.
CHURN_INDICATORS = {
    "month_to_month_share": "contract = 'Month-to-month'",
    "fiber_share": "internet_service = 'Fiber optic'",
    "electronic_check_share": "payment_method = 'Electronic check'",
}


def label_distribution(customers: DataFrame, **extra: str) -> DataFrame:
    """Compute the count and share of each churn label, plus any extra aggregates."""
    counts = customers.groupBy("churn").agg(
        *aliased_columns(n_customers="count(*)", **extra)
    )
    return counts.selectExpr(
        "churn",
        "n_customers",
        "n_customers / sum(n_customers) OVER () AS share",
        *extra,
    )


def profile_churners(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare churners and non-churners by their ``numeric_summary`` medians and churn indicator shares."""
    medians = {
        f"median_{name}": f"max(if(column_name = '{name}', q2, NULL))"
        for name in NUMERIC_ATTRIBUTES
    }
    shares = label_distribution(
        customers,
        **{
            name: f"avg(int({condition}))"
            for name, condition in CHURN_INDICATORS.items()
        },
    )
    profile = shares.join(
        summary.groupBy("churn").agg(*aliased_columns(**medians)), "churn"
    )
    return profile.select("churn", "n_customers", "share", *medians, *CHURN_INDICATORS)


def churn_by_category(
    customers: DataFrame, columns: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> DataFrame:
    """Compute each category's churn rate and its share of all customers and of all churners."""
    counts = (
        string_value_counts(customers, columns, ["churn"])
        .filter("n > 0")
        .withColumnRenamed("value", "category")
    )
    totals = counts.groupBy("column_name", "category").agg(
        *aliased_columns(n_customers="sum(n)", n_churners="sum(n * churn)")
    )
    return with_expressions(
        totals,
        churn_rate="n_churners / n_customers",
        customer_share=safe_divide(
            "n_customers", "sum(n_customers) OVER (PARTITION BY column_name)"
        ),
        churner_share=safe_divide(
            "n_churners", "sum(n_churners) OVER (PARTITION BY column_name)"
        ),
    )


def numeric_summary(
    customers: DataFrame, columns: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Compute moments, exact quartiles, box-plot whiskers and outlier counts per column and churn label."""
    group_cols = ["column_name", "churn"]
    ranked_df = materialize(ranked_values(customers, columns, ["churn"]))
    agg_exprs = {
        "n_customers": "sum(n)",
        "mean_value": "max(mean)",
        "std_value": f"sqrt(try_divide({squared_deviations()}, sum(n) - 1))",
        "min_value": "min(value)",
        **{name: f"max({name})" for name in ("q1", "q2", "q3")},
        "max_value": "max(value)",
        "whisker_low": "least(min(if(value >= low_fence, value, NULL)), max(q1))",
        "whisker_high": "greatest(max(if(value <= high_fence, value, NULL)), max(q3))",
        "n_outliers": "sum(if(value BETWEEN low_fence AND high_fence, 0, n))",
    }
    # Two rows per summarized column, so they can be broadcast.
    fences = with_expressions(
        ranked_df.groupBy(*group_cols).agg(
            *aliased_columns(q1=percentile(25), q2=percentile(50), q3=percentile(75))
        ),
        low_fence="round(q1 - 1.5D * (q3 - q1), 6)",
        high_fence="round(q3 + 1.5D * (q3 - q1), 6)",
    )
    return (
        ranked_df.join(F.broadcast(fences), group_cols)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**agg_exprs))
    )


def cramers_v(
    customers: DataFrame, levels: Mapping[str, Sequence] = ASSOCIATION_LEVELS
) -> DataFrame:
    """Compute bias-corrected Cramer's V (Bergsma, 2013) for every ordered pair of the columns in ``levels``."""
    columns = list(levels)
    pairs = list(combinations(columns, 2))
    cells = with_expressions(
        _contingency_cells(customers, levels, pairs),
        total="sum(n) OVER (PARTITION BY pair)",
        margins="double(sum(n) OVER (PARTITION BY pair, a)) * sum(n) OVER (PARTITION BY pair, b)",
        a_share="sum(n) OVER (PARTITION BY pair, a) / sum(n) OVER (PARTITION BY pair)",
        b_share="sum(n) OVER (PARTITION BY pair, b) / sum(n) OVER (PARTITION BY pair)",
    )
    # Empty cells contribute their expected count to chi-square. In a 2x2 table all four cells deviate from their
    # expected counts by the same amount, which Yates' continuity correction reduces.
    pair_stats = cells.groupBy("pair").agg(
        *aliased_columns(
            n="sum(n)",
            r="size(collect_set(a))",
            k="size(collect_set(b))",
            plain="sum(pow(n, 2) / margins) - 1",
            miss="greatest(max(abs(n - margins / total)) - 0.5D, 0) / sum(n)",
            evenness="max(a_share * (1 - a_share) * b_share * (1 - b_share))",
        )
    )
    phi_squared = f"if(r = 2 AND k = 2, try_divide(pow(miss, 2), evenness), plain) - {safe_divide('(r - 1) * (k - 1)', 'n - 1')}"
    min_dof = f"least(r - {safe_divide('pow(r - 1, 2)', 'n - 1')}, k - {safe_divide('pow(k - 1, 2)', 'n - 1')}) - 1"
    associations = pair_stats.selectExpr(
        "pair",
        f"sqrt({safe_divide(f'greatest({phi_squared}, 0)', f'greatest({min_dof}, 0)')}) AS v",
    )

    pair_ids = {frozenset(pair): pair_id for pair_id, pair in enumerate(pairs)}
    matrix_rows = [
        (a, b, pair_ids.get(frozenset((a, b)))) for a in columns for b in columns
    ]
    matrix = create_local_df(
        customers.sparkSession,
        matrix_rows,
        "column_a string, column_b string, pair bigint",
    )
    return matrix.join(associations, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "if(column_a = column_b, 1D, coalesce(v, 0D)) AS cramers_v",
    )


def contract_by_tenure(customers: DataFrame) -> DataFrame:
    """Pivot customer count and churn percentage into one row per contract and two columns per tenure bucket."""
    agg_exprs, rows = {}, []
    for row_no, contract in enumerate(ALLOWED_VALUES["contract"], start=1):
        row = {"contract": lit(contract), "row_no": lit(row_no)}
        for low, high in TENURE_BUCKETS:
            label = f"if(contract = {lit(contract)} AND tenure BETWEEN {low} AND {high}, churn, NULL)"
            for name, expr in (
                (f"n_{low}_{high}", f"count({label})"),
                (f"pct_{low}_{high}", f"100 * avg({label})"),
            ):
                row[name] = f"{name}_{row_no}"
                agg_exprs[row[name]] = expr
        rows.append(row)
    return customers.agg(*aliased_columns(**agg_exprs)).select(explode_rows(rows))


def yearly_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return one row per year with each plan's latest reported subscriptions, in millions."""
    agg_exprs = {
        f"{plan}_millions": f"max_by(subscriptions, if(plan_type = '{plan}', report_date, NULL)) / 1e6D"
        for plan in PLAN_TYPES
    }
    return subscriptions.groupBy(*aliased_columns(report_year="year(report_date)")).agg(
        *aliased_columns(**agg_exprs)
    )


def _contingency_cells(
    customers: DataFrame,
    levels: Mapping[str, Sequence],
    pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return the non-empty contingency table cells for all column pairs as ``pair, a, b, n``.

    Customers are pre-aggregated by category combination, so the cost of exploding into pairs depends on the
    number of combinations rather than the row count.
    """
    radix = max(map(len, levels.values())) + 1
    index_cols = aliased_columns(
        **{
            name: f"int(array_position({lit(values)}, {name}))"
            for name, values in levels.items()
        }
    )
    combination_counts = (
        customers.groupBy(*index_cols)
        .count()
        .repartition(get_parallelism(customers.sparkSession))
    )
    cell_codes = array(
        f"{pair_id * radix * radix} + {a} * {radix} + {b}"
        for pair_id, (a, b) in enumerate(pairs)
    )
    cells = (
        combination_counts.selectExpr(f"explode({cell_codes}) AS code", "count")
        .groupBy("code")
        .agg(*aliased_columns(n="sum(count)"))
    )
    decoded_cells = cells.selectExpr(
        f"code div {radix * radix} AS pair",
        f"code div {radix} % {radix} AS a",
        f"code % {radix} AS b",
        "n",
    )
    return decoded_cells.repartition("pair")
