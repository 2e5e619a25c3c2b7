"""Jobs for model explanations at the record, risk tier and global level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.features import DERIVED_FEATURES
from stayline.functions.sql import array, with_expressions, lit, aliased_columns
from stayline.models import shapley
from stayline.models.linear import LinearEnsemble
from stayline.models.reasons import DEFAULT_TOP_REASONS, Explainer, deployed_rules
from stayline.models.tree_reasons import REASON_ARRAY_COLUMNS, with_reasons
from stayline.models.trees import TreeEnsemble, TreeLearner, load_settings
from stayline.models.validation import training_rows_without_folds
from stayline.operators.ordering import top_n_per_group
from stayline.plans import inputs
from stayline.runtime import run_concurrently, materialize, spread
from stayline.schema import ATTRIBUTES
from stayline.settings import SEED
from stayline.sources.sinks import Output, collect_report_rows


def feature_contributions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Decompose each uploaded record's log-odds into one contribution per model term."""
    explained = LinearEnsemble.deployed(spark, data_dir, model_dir).explain(
        inputs.read_records_to_score(spark, data_dir)
    )
    return explained.select("record_id", "contributions", "margin")


def reason_codes(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each record's top three distinct churn reason codes, with plain-language descriptions for agents."""
    return inputs.load_explained_records(spark, data_dir, model_dir).select(
        "record_id", "reason_groups", "sentences"
    )


def reason_mix_by_tier(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the share of records with each reason per month and risk tier, to guide offer design."""
    group_keys = ("batch_month", "risk_tier")
    exploded_reasons = inputs.load_explained_records(
        spark, data_dir, model_dir
    ).selectExpr(
        *group_keys, "posexplode_outer(reason_groups) AS (place, reason_group)"
    )
    # Each record has exactly one row at position 0 (NULL if it has no reasons), so n_first sums to the group's record count.
    counts = exploded_reasons.groupBy(*group_keys, "reason_group").agg(
        *aliased_columns(
            n_records="count(*)", n_first="count_if(coalesce(place, 0) = 0)"
        )
    )
    shares = with_expressions(
        counts,
        share=f"n_records / sum(n_first) OVER (PARTITION BY {', '.join(group_keys)})",
    )
    return shares.filter("reason_group IS NOT NULL")


def explain_model_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    top_n: int = 15,
    examples: int = 5,
) -> DataFrame:
    """Rank the deployed model's terms by mean absolute contribution across all customers.

    Writes the top terms to ``term_importance`` and the first few customers' reasons to ``sample_explanations.json``.
    """
    explainer = Explainer.deployed(spark, data_dir, model_dir)
    customers = materialize(inputs.customers(spark, data_dir))
    term_lookup = lit(
        [
            {"term_name": term.term_name, "feature": term.feature}
            for term in explainer.model.members[0].terms
        ]
    )
    term_contributions = explainer.model.explain(customers).selectExpr(
        "posexplode_outer(contributions) AS (term, contribution)"
    )
    means = _mean_effects(term_contributions, "term", "contribution").selectExpr(
        "*", f"inline(array({term_lookup}[term]))"
    )
    importance = top_n_per_group(
        means, [], ["mean_abs_contribution DESC", "term_name"], top_n, "importance_rank"
    ).select(
        "term_name",
        "importance_rank",
        "feature",
        "mean_abs_contribution",
        "mean_contribution",
    )
    samples = explainer.score(
        customers.orderBy("customer_id").limit(examples)
    ).selectExpr(
        "customer_id",
        "churn",
        "contract",
        "tenure",
        "monthly_charges",
        "sentences AS reasons",
    )
    writer = Output.for_job(spark, output_dir, "explain_model_report")
    output_table, _ = run_concurrently(
        spark,
        [
            lambda: writer.table("term_importance", importance),
            lambda: writer.json(
                "sample_explanations", collect_report_rows(samples, "customer_id")
            ),
        ],
    )
    return output_table


def boosted_tree_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    settings_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact Shapley values for boosted trees, and rank features by mean absolute attribution in log-odds.

    Explains the first member of the runner-up ensemble in ``model_dir`` if given; otherwise fits on all customers.
    Every customer's attributions, base value and margin are written to ``customer_attributions``.
    """
    model = _fit_boosted_model(spark, data_dir, model_dir, settings_path, seed)
    attributions = shapley.attributions(
        spread(materialize(inputs.customers(spark, data_dir)), "customer_id"), model
    )
    writer = Output.for_job(spark, output_dir, "boosted_tree_attributions")
    output_table = writer.table(
        "customer_attributions",
        attributions.select("customer_id", *shapley.ATTRIBUTION_COLUMNS),
    )
    feature_attributions = output_table.selectExpr(
        "explode(attributions) AS (feature, attribution)"
    )
    means = _mean_effects(feature_attributions, "feature", "attribution")
    return with_expressions(
        means,
        importance_rank="row_number() OVER (ORDER BY mean_abs_attribution DESC, feature)",
    )


def boosted_reason_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings_path: str | None = None,
    reasons: int = DEFAULT_TOP_REASONS,
    seed: int = SEED,
) -> DataFrame:
    """Return each record's top distinct reason codes from the boosted model, citing its tenure or charges for agents.

    Uses the same model as ``boosted_tree_attributions``. ``attributions`` covers the 19 attributes in schema order,
    followed by the eight derived retention features; together with ``base_value`` they sum to ``margin``.
    """
    rules = deployed_rules(spark, data_dir, model_dir)
    records = inputs.read_records_to_score(spark, data_dir)
    attributions = shapley.attributions(
        records, _fit_boosted_model(spark, data_dir, model_dir, settings_path, seed)
    )
    attribution_array = array(
        f"attributions[{lit(name)}]" for name in (*ATTRIBUTES, *DERIVED_FEATURES)
    )
    return with_reasons(attributions, rules, reasons).selectExpr(
        "record_id",
        "margin",
        "base_value",
        f"{attribution_array} AS attributions",
        *REASON_ARRAY_COLUMNS,
    )


def _fit_boosted_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings_path: str | None,
    seed: int,
) -> TreeEnsemble:
    if model_dir:
        return TreeEnsemble.load(spark, f"{model_dir}/runner_up")
    learner = TreeLearner(load_settings(spark, settings_path), seed=seed)
    return TreeEnsemble.fit(
        training_rows_without_folds(inputs.customers(spark, data_dir)), learner
    )


def _mean_effects(effects: DataFrame, group_key: str, effect_column: str) -> DataFrame:
    aggregations = {
        f"mean_abs_{effect_column}": f"avg(abs({effect_column}))",
        f"mean_{effect_column}": f"avg({effect_column})",
    }
    return effects.groupBy(group_key).agg(*aliased_columns(**aggregations))


JOBS = (
    feature_contributions,
    reason_codes,
    reason_mix_by_tier,
    explain_model_report,
    boosted_tree_attributions,
    boosted_reason_codes,
)
