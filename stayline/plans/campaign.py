"""Jobs for contact threshold optimisation and retention campaign planning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.risk import TIERS, next_action, tier_thresholds
from stayline.functions.sql import with_expressions, lit, aliased_columns, is_in
from stayline.models.linear import LinearEnsemble
from stayline.models.reasons import Explainer, reason_columns
from stayline.operators import campaign, sketches
from stayline.operators.cleaning import get_latest_records
from stayline.operators.offers import apply_offers
from stayline.operators.ordering import rank
from stayline.plans import inputs
from stayline.runtime import run_concurrently, materialize
from stayline.schema import ATTRIBUTES
from stayline.settings import (
    ECONOMICS,
    OPERATING_THRESHOLD,
    STRATEGY_CUTOFFS,
    Economics,
)
from stayline.sources.sinks import Output, collect_report_rows

_CONTACT_LIST_COLUMNS = (
    "customer_id",
    "risk_rank",
    "record_id",
    "churn_probability",
    "risk_tier",
    "targeted",
    "next_action",
)
_CONTACT_DETAIL_COLUMNS = ("tenure", "contract", "monthly_charges")


def profit_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Compute campaign cost, retained revenue and profit at 100 contact thresholds, using out-of-fold scores."""
    return campaign.threshold_curve(
        _threshold_grid_totals(spark, data_dir), Economics(offer_cost, success_rate)
    )


def profit_sensitivity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Re-optimise the threshold for nine combinations of offer success rate and offer cost.

    Also writes profit per thousand customers to ``profit_by_cost_and_success`` as a 3x3 pivot table.
    """
    scenarios = materialize(
        campaign.sensitivity_analysis(_threshold_grid_totals(spark, data_dir))
    )
    writer = Output.for_job(spark, output_dir, "profit_sensitivity")
    writer.table("profit_by_cost_and_success", campaign.pivot_sensitivity(scenarios))
    return scenarios


def optimize_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    score: str = "prob_isotonic",
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Find the most profitable contact threshold and compare it with budget cutoffs and baselines.

    Writes ``threshold.json`` for ``publish_champion_model``, plus ``profit_curve`` and ``profit_sensitivity``.
    """
    scores = inputs.read_threshold_scores(spark, data_dir, input_path, score)
    writer = Output.for_job(spark, output_dir, "optimize_threshold")
    return write_threshold(scores, writer, Economics(offer_cost, success_rate))


def write_threshold(
    scores: DataFrame, writer: Output, economics: Economics
) -> DataFrame:
    """Write the ``optimize_threshold`` outputs. Once the budget cutoffs are computed, all tables share one scan."""
    comparison_thresholds = {
        **campaign.budget_cutoffs(scores),
        **campaign.BASELINE_THRESHOLDS,
    }
    totals = materialize(
        campaign.contact_totals(
            scores,
            [*campaign.THRESHOLD_GRID, *comparison_thresholds.values()],
            economics,
        )
    )
    best_threshold = campaign.best_threshold(totals, economics)
    threshold = best_threshold or OPERATING_THRESHOLD
    outcomes = campaign.strategy_outcomes(
        totals, {"profit_optimal": threshold, **comparison_thresholds}, economics
    )
    curve = campaign.threshold_curve(totals, economics)
    scenarios = campaign.sensitivity_analysis(totals)
    outcome_rows, _ = run_concurrently(
        writer.spark,
        [
            lambda: collect_report_rows(outcomes, "threshold"),
            lambda: writer.tables(profit_curve=curve, profit_sensitivity=scenarios),
        ],
    )
    outcomes_by_strategy = {row.pop("strategy"): row for row in outcome_rows}
    writer.json(
        "threshold",
        {
            "threshold": threshold,
            "optimised": best_threshold is not None,
            "risk_tiers": {
                tier: round(lower_bound, 4)
                for tier, lower_bound in tier_thresholds(threshold).items()
            },
            "costs": asdict(economics),
            "strategies": {
                name: row
                for name, row in outcomes_by_strategy.items()
                if name not in campaign.BASELINE_THRESHOLDS
            },
            "benchmarks": {
                name: row
                for name, row in outcomes_by_strategy.items()
                if name in campaign.BASELINE_THRESHOLDS
            },
        },
    )
    return outcomes.drop("precision_at_tau")


def targeting_strategies(
    spark: SparkSession,
    data_dir: str,
    *,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Compare the profit-optimal campaign with 30% and 20% budget caps on the holdout set."""
    economics = Economics(offer_cost, success_rate)
    threshold = (
        campaign.find_threshold(
            inputs.read_threshold_scores(spark, data_dir), economics
        )
        or OPERATING_THRESHOLD
    )
    return campaign.compare_strategies(
        inputs.holdout_scores(spark, data_dir), threshold, economics
    )


def campaign_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Project monthly cost and profit under the three targeting strategies, before outcomes are known."""
    scored = inputs.load_scored_records(spark, data_dir, model_dir)
    return campaign.project_campaigns(
        scored, ["batch_month"], STRATEGY_CUTOFFS, Economics(offer_cost, success_rate)
    )


def approx_capacity_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    capacities: Sequence[int] = (30, 20),
) -> DataFrame:
    """Estimate each month's customer count and the score cutoff for each contact capacity, given in percent."""
    predictions = LinearEnsemble.deployed(spark, data_dir, model_dir).predict(
        inputs.read_records_to_score(spark, data_dir)
    )
    return sketches.estimate_capacity_cutoffs(predictions, ["batch_month"], capacities)


def budget_contact_list(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    capacity_percent: int = 20,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Select the customers to contact each month by expected profit, up to the contact capacity."""
    latest_records = get_latest_records(
        inputs.load_scored_records(spark, data_dir, model_dir), ["batch_month"]
    )
    candidates = latest_records.select(
        "batch_month",
        "customer_id",
        "record_id",
        "churn_probability",
        "monthly_charges",
    )
    economics = Economics(offer_cost, success_rate)
    contacts = campaign.select_contacts_within_capacity(
        candidates, ["batch_month"], capacity_percent, economics
    )
    return contacts.drop("monthly_charges")


def backtest_campaign_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    success_percents: Sequence[int] = campaign.SUCCESS_PERCENTS,
    offer_costs: Sequence[int] = campaign.OFFER_COSTS,
    months_retained: int = ECONOMICS.months_retained,
) -> DataFrame:
    """Backtest each month's expected campaign profit against the profit implied by observed outcomes.

    For every pair of success rate and offer cost, the threshold is tuned on the out-of-fold scores and applied to
    each customer's latest record of the month, if it is labelled. The best threshold in hindsight is also reported.
    """
    if not success_percents or not offer_costs:
        raise ValueError(
            "A backtest needs at least one success rate and one offer cost"
        )
    economics = Economics(months_retained=months_retained)
    totals = campaign.contact_totals(
        inputs.read_threshold_scores(spark, data_dir),
        campaign.THRESHOLD_GRID,
        economics,
    )
    best_thresholds = campaign.sensitivity_analysis(
        totals, success_percents, offer_costs
    )
    scenarios = collect_report_rows(
        best_thresholds.select("success_percent", "offer_cost", "threshold")
    )
    labelled_records = get_latest_records(
        inputs.load_scored_records(spark, data_dir, model_dir), ["batch_month"]
    ).filter("churn IN (0, 1)")
    outcomes = with_expressions(
        labelled_records, y_true="churn", prob="churn_probability"
    )
    return campaign.backtest(outcomes, "batch_month", scenarios, economics)


def rank_retention_offers(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rescore every high-risk customer under each eligible offer, and rank offers by the resulting churn probability.

    The model captures correlation, not causation, so the ranking only suggests which offer to try first.
    """
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    scored = model.score(get_latest_records(inputs.records(spark, data_dir)))
    baseline_scores = materialize(
        scored.select(
            "customer_id", "record_id", *ATTRIBUTES, "churn_probability", "risk_tier"
        )
    )
    high_risk = baseline_scores.filter("risk_tier = 'High'").withColumnRenamed(
        "churn_probability", "unaltered"
    )
    rescored = model.score(apply_offers(high_risk)).select(
        *("customer_id", "offer", "record_id"),
        *aliased_columns(
            churn_probability="unaltered",
            offer_probability="churn_probability",
            offer_tier="risk_tier",
        ),
    )
    return with_expressions(
        rescored,
        offer_rank="row_number() OVER (PARTITION BY customer_id ORDER BY offer_probability, offer)",
    )


def export_campaign_list(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    cutoff: float | None = None,
    tiers: Sequence[str] = ("High", "Medium"),
) -> DataFrame:
    """Rank the whole customer base by its latest churn risk and export the chosen tiers to ``campaign_list.csv``.

    Customers are ``targeted`` from ``cutoff`` on, by default the model's own threshold. Ranks are those within
    the whole base, whichever tiers are kept.
    """
    if not tiers or not set(tiers) <= set(TIERS):
        raise ValueError(
            f"Tiers must be some of {', '.join(TIERS)}, got {tuple(tiers)}"
        )
    explainer = Explainer.deployed(spark, data_dir, model_dir)
    explained = with_expressions(
        explainer.score(get_latest_records(inputs.records(spark, data_dir))),
        targeted=f"churn_probability >= {lit(explainer.model.threshold if cutoff is None else cutoff)}",
        next_action=next_action("risk_tier"),
        top_reasons="sentences",
    )
    columns = (*_CONTACT_LIST_COLUMNS, "top_reasons", *_CONTACT_DETAIL_COLUMNS)
    customers = materialize(
        explained.select(*(name for name in columns if name != "risk_rank"))
    )
    ranked = rank(customers, [], ["churn_probability DESC", "record_id"], "risk_rank")
    campaign_list = ranked.filter(is_in("risk_tier", tiers)).select(*columns)
    flattened = with_expressions(campaign_list, **reason_columns("top_reasons")).drop(
        "top_reasons"
    )
    Output.for_job(spark, output_dir, "export_campaign_list").csv(
        "campaign_list", flattened
    )
    return campaign_list


def _threshold_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.contact_totals(
        inputs.read_threshold_scores(spark, data_dir), campaign.THRESHOLD_GRID
    )


JOBS = (
    profit_curve,
    profit_sensitivity,
    optimize_threshold,
    targeting_strategies,
    campaign_projection,
    approx_capacity_cutoffs,
    budget_contact_list,
    backtest_campaign_profit,
    rank_retention_offers,
    export_campaign_list,
)
