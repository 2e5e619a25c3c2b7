"""Campaign economics: cost and profit by score threshold, and contact selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.numbers import bucket_index, ceil_percent, safe_divide
from stayline.functions.risk import (
    TIERS,
    customer_value,
    expected_offer_profit,
    tier_counts,
)
from stayline.functions.sql import (
    with_expressions,
    explode_rows,
    lit,
    aliased_columns,
    is_in,
)
from stayline.operators.ordering import rank, top_n_per_group
from stayline.operators.quantiles import percentiles
from stayline.settings import ECONOMICS, Economics

# One hundred evenly spaced thresholds from 0.01 to 0.99.
THRESHOLD_GRID = (*(0.01 + i * (0.98 / 99) for i in range(99)), 0.99)

# The score percentile used as each budget's contact cutoff, and fixed baseline thresholds for comparison.
BUDGET_PERCENTILES = {"budget_top30": 70, "budget_top20": 80}
BASELINE_THRESHOLDS = {"contact_all": 0.0, "contact_none": 1.01, "default_half": 0.5}

# Parameter grid for the sensitivity analysis.
SUCCESS_PERCENTS = (20, 30, 40)
OFFER_COSTS = (40, 50, 60)

OUTCOME_COLUMNS = (
    "threshold",
    "n_contacted",
    "contact_rate",
    "churners_contacted",
    "capture_rate",
    "total_cost",
    "revenue",
    "net_profit",
    "profit_per_1k",
)


def contact_totals(
    scores: DataFrame,
    thresholds: Sequence[float],
    economics: Economics = ECONOMICS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate contact totals per distinct threshold from rows with ``y_true``, ``prob`` and ``monthly_charges``.

    A single scan buckets the rows into bands between thresholds, then each threshold sums the bands above it.
    Cost and success rate are applied later, so any number of scenarios can reuse these totals.
    """
    edges = sorted(set(map(float, thresholds)))
    value_expr = customer_value(economics)
    value_aggs = aliased_columns(
        value=f"sum(if(y_true = 1, {value_expr}, 0))",
        expected=f"sum(prob * {value_expr})",
    )
    bands = scores.groupBy(*by, *aliased_columns(band=bucket_index("prob", edges)))
    bands = bands.agg(
        *aliased_columns(n="count(*)", churners="sum(y_true)"), *value_aggs
    )
    per_threshold_df = (
        bands.groupBy(*by)
        .agg(
            *aliased_columns(
                bands="sort_array(collect_list(struct(band, n, churners, value, expected)), false)"
            )
        )
        .selectExpr(*by, "bands", f"posexplode({lit(edges)}) AS (edge, threshold)")
    )

    def sum_bands_above(edge: str, field: str, zero: str = "0L") -> str:
        return f"aggregate(filter(bands, b -> b.band > {edge}), {zero}, (total, b) -> total + b.{field})"

    return per_threshold_df.select(
        *by,
        "threshold",
        *aliased_columns(
            n_rows=sum_bands_above("-1", "n"),
            n_churners=sum_bands_above("-1", "churners"),
            n_contacted=sum_bands_above("edge", "n"),
            churners_contacted=sum_bands_above("edge", "churners"),
            value_contacted=sum_bands_above("edge", "value", "0D"),
            value_expected=sum_bands_above("edge", "expected", "0D"),
        ),
    )


def threshold_curve(totals: DataFrame, economics: Economics = ECONOMICS) -> DataFrame:
    """Return the campaign outcome at each grid threshold, with a zero-based ``grid_no`` index."""
    indexed_df = with_expressions(
        totals, grid_no=f"int(array_position({lit(THRESHOLD_GRID)}, threshold)) - 1"
    )
    return _apply_economics(indexed_df.filter("grid_no >= 0"), economics).select(
        "grid_no", *OUTCOME_COLUMNS
    )


def best_threshold(totals: DataFrame, economics: Economics = ECONOMICS) -> float | None:
    """Return the most profitable grid threshold, or ``None`` if there are no rows to evaluate."""
    best_row = _select_best_threshold(
        threshold_curve(totals.filter("n_rows > 0"), economics)
    ).first()
    return best_row.threshold if best_row else None


def find_threshold(scores: DataFrame, economics: Economics = ECONOMICS) -> float | None:
    """Compute ``best_threshold`` directly from scored rows."""
    return best_threshold(contact_totals(scores, THRESHOLD_GRID, economics), economics)


def sensitivity_analysis(
    totals: DataFrame,
    success_percents: Sequence[int] = SUCCESS_PERCENTS,
    offer_costs: Sequence[int] = OFFER_COSTS,
) -> DataFrame:
    """Return the best grid threshold and its outcome for every combination of success rate and offer cost."""
    scenario_rows = explode_rows(
        {"success_percent": lit(percent), "offer_cost": lit(cost)}
        for percent, cost in product(success_percents, offer_costs)
    )
    grid_df = totals.filter(is_in("threshold", THRESHOLD_GRID)).select(
        "*", scenario_rows
    )
    by = ["success_percent", "offer_cost"]
    best_df = _select_best_threshold(
        _with_campaign_metrics(grid_df, "(success_percent / 100)", "offer_cost"), by
    )
    return best_df.select(
        *by, "threshold", "contact_rate", "capture_rate", "net_profit", "profit_per_1k"
    )


def pivot_sensitivity(
    scenarios: DataFrame, success_percents: Sequence[int] = SUCCESS_PERCENTS
) -> DataFrame:
    """Pivot ``profit_per_1k`` from ``sensitivity_analysis`` to a row per offer cost and a column per success rate."""
    pivoted_df = (
        scenarios.groupBy("offer_cost")
        .pivot("success_percent", list(success_percents))
        .agg(F.max("profit_per_1k"))
    )
    return pivoted_df.toDF(
        "offer_cost", *(f"success_{percent}" for percent in success_percents)
    )


def backtest(
    scores: DataFrame,
    by: str,
    scenarios: Sequence[Mapping],
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Return the expected profit, realised profit and best profit on the grid for each group and scenario.

    Each scenario specifies ``success_percent``, ``offer_cost`` and a ``threshold`` that must be on the grid.
    """
    totals = contact_totals(
        scores, [0.0, *THRESHOLD_GRID], economics, [by]
    ).withColumnRenamed("threshold", "cutoff")
    profit_df = with_expressions(
        totals.selectExpr("*", f"inline({lit(scenarios)})"),
        expected_profit="success_percent / 100 * value_expected - offer_cost * n_contacted",
        realised_profit="success_percent / 100 * value_contacted - offer_cost * n_contacted",
    )
    outcome_columns = (
        "n_contacted",
        "churners_contacted",
        "expected_profit",
        "realised_profit",
    )
    best_outcome_expr = "min(if(cutoff > 0, struct(0D - round(realised_profit, 2), cutoff, realised_profit), NULL))"
    return profit_df.groupBy(by, "success_percent", "offer_cost", "threshold").agg(
        *aliased_columns(
            n_customers="max(n_rows)",
            **{
                name: f"max(if(cutoff = threshold, {name}, NULL))"
                for name in outcome_columns
            },
            contact_all_profit="max(if(cutoff = 0, realised_profit, NULL))",
            best_threshold=f"{best_outcome_expr}.cutoff",
            best_profit=f"{best_outcome_expr}.realised_profit",
        )
    )


def budget_cutoffs(scores: DataFrame) -> dict[str, float]:
    """Return each budget's contact cutoff as an exact ``prob`` percentile, or an empty dict for empty input."""
    return percentiles(scores, "prob", BUDGET_PERCENTILES)


def strategy_outcomes(
    totals: DataFrame, cutoffs: Mapping[str, float], economics: Economics = ECONOMICS
) -> DataFrame:
    """Return the outcome and precision per named cutoff (no rows for empty input). ``totals`` must cover every cutoff."""
    strategy_rows = explode_rows(
        {"strategy": lit(name), "_cutoff": lit(float(cutoff))}
        for name, cutoff in cutoffs.items()
    )
    matched_df = totals.select("*", strategy_rows).filter(
        "n_rows > 0 AND threshold = _cutoff"
    )
    precision = aliased_columns(
        precision_at_tau=safe_divide("churners_contacted", "n_contacted")
    )
    return _apply_economics(matched_df, economics).select(
        "strategy", *OUTCOME_COLUMNS, *precision
    )


def compare_strategies(
    scores: DataFrame,
    threshold: float,
    economics: Economics = ECONOMICS,
    budgets: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compare the campaign at ``threshold`` with budget-capped ones on the same rows. Pass ``budgets`` if precomputed."""
    cutoffs = {
        "profit_optimal": threshold,
        **(budget_cutoffs(scores) if budgets is None else budgets),
    }
    outcomes = strategy_outcomes(
        contact_totals(scores, list(cutoffs.values()), economics), cutoffs, economics
    )
    return outcomes.select(
        "strategy",
        "threshold",
        "n_contacted",
        "contact_rate",
        "capture_rate",
        "precision_at_tau",
        "profit_per_1k",
    )


def tier_summary(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and share of every ``risk_tier`` per group, including empty tiers."""
    count_exprs = tier_counts("risk_tier")
    tier_rows = explode_rows(
        {
            "risk_tier": lit(tier),
            "n_records": count_column,
            "share": safe_divide(count_column, "_records"),
        }
        for tier, count_column in zip(TIERS, count_exprs)
    )
    return (
        scored_df.groupBy(*by)
        .agg(*aliased_columns(_records="count(*)", **count_exprs))
        .select(*by, tier_rows)
    )


def project_campaigns(
    scored_df: DataFrame,
    by: Sequence[str],
    cutoffs: Mapping[str, float],
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Estimate cost and profit per group and strategy before outcomes are known.

    ``projected_profit`` optimistically assumes that every contact is a churner with a flat customer value.
    ``expected_profit`` weights each contact by their own churn probability and monthly charges.
    """
    agg_exprs = {"_records": "count(*)"}
    for i, cutoff in enumerate(cutoffs.values()):
        agg_exprs[f"_targeted_{i}"] = f"count_if(churn_probability >= {lit(cutoff)})"
        agg_exprs[f"_gain_{i}"] = (
            f"sum(if(churn_probability >= {lit(cutoff)}, _gain, 0))"
        )
    totals = (
        with_expressions(
            scored_df, _gain=expected_offer_profit("churn_probability", economics)
        )
        .groupBy(*by)
        .agg(*aliased_columns(**agg_exprs))
    )
    cost = float(economics.offer_cost)
    retained_value = economics.success_rate * economics.flat_value
    strategy_rows = explode_rows(
        {
            "strategy": lit(strategy),
            "cutoff": lit(float(cutoff)),
            "n_records": "_records",
            "n_targeted": f"_targeted_{i}",
            "campaign_cost": f"_targeted_{i} * {lit(cost)}",
            "projected_profit": f"_targeted_{i} * {lit(retained_value - cost)}",
            "expected_profit": f"_gain_{i}",
        }
        for i, (strategy, cutoff) in enumerate(cutoffs.items())
    )
    return totals.select(*by, strategy_rows)


def select_contacts_within_capacity(
    scored_df: DataFrame,
    by: Sequence[str],
    capacity_percent: int,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Select each group's top ``capacity_percent`` of contacts by expected profit, excluding unprofitable ones."""
    profit_df = with_expressions(
        scored_df,
        expected_profit=f"round({expected_offer_profit('churn_probability', economics)}, 7)",
    )
    ranked_df = rank(
        profit_df,
        by,
        ["expected_profit DESC", "record_id"],
        "contact_rank",
        size="_customers",
    )
    capacity_expr = ceil_percent("_customers", capacity_percent)
    return ranked_df.filter(
        f"contact_rank <= {capacity_expr} AND expected_profit > 0"
    ).drop("_customers")


def _apply_economics(totals: DataFrame, economics: Economics) -> DataFrame:
    return _with_campaign_metrics(
        totals, lit(economics.success_rate), lit(economics.offer_cost)
    )


def _with_campaign_metrics(
    totals: DataFrame, success_rate: str, offer_cost: str
) -> DataFrame:
    cost = f"double(n_contacted) * {offer_cost}"
    revenue = f"{success_rate} * value_contacted"
    return with_expressions(
        totals,
        contact_rate=safe_divide("n_contacted", "n_rows"),
        capture_rate=safe_divide("churners_contacted", "n_churners"),
        total_cost=cost,
        revenue=revenue,
        net_profit=f"{revenue} - {cost}",
        profit_per_1k=safe_divide(f"1000 * ({revenue} - {cost})", "n_rows"),
    )


def _select_best_threshold(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the most profitable threshold, lowest on ties. Rounding to cents keeps float error from breaking ties."""
    rounded_df = with_expressions(outcomes, _profit="round(net_profit, 2)")
    return top_n_per_group(
        rounded_df, by, ["_profit DESC", "threshold"], 1, "_place"
    ).drop("_profit", "_place")
