"""Model publishing jobs and the end-to-end pipeline from raw snapshot to evaluated release."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.features import (
    ALL_FEATURES,
    NON_PROTECTED_FEATURES,
    RAW_FEATURES,
)
from stayline.functions.risk import risk_tier, rounded_probability
from stayline.functions.sql import with_expressions, lit
from stayline.models.boosting import BoostedTrees
from stayline.models.linear import METADATA_TABLE, LinearEnsemble
from stayline.models.logistic import LogisticLearner, fit_champion
from stayline.models.publishing import publish_model
from stayline.models.trees import TreeEnsemble, TreeLearner, load_settings
from stayline.models.validation import (
    PASSTHROUGH_COLUMNS,
    calibrated_out_of_fold,
    cv_holdouts,
    training_rows_with_folds,
    out_of_fold,
    training_rows,
)
from stayline.operators import metrics, sampling, scorecard
from stayline.plans import inputs
from stayline.plans.campaign import write_threshold
from stayline.plans.data_quality import validate_subscribers
from stayline.plans.evaluation import write_final_report, write_ranked_holdout
from stayline.plans.preparation import write_splits
from stayline.plans.training import record_experiments
from stayline.runtime import run_concurrently
from stayline.schema import TABLE_SCHEMAS
from stayline.settings import (
    ECONOMICS,
    FOLDS,
    MODEL_VERSION,
    OPERATING_THRESHOLD,
    SEED,
    SPLIT_SHARES,
    Economics,
)
from stayline.sources import files
from stayline.sources.sinks import Output, collect_report_rows
from stayline.sources.tables import table_path

log = logging.getLogger(__name__)

_SUMMARY_METRICS = ("pr_auc", "profit_per_1k")


def publish_champion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold_path: str | None = None,
    settings_path: str | None = None,
    report_path: str | None = None,
    version: str = MODEL_VERSION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save the calibrated champion and runner-up, then reload them and score all uploaded records.

    ``threshold_path``, ``settings_path`` and ``report_path`` take the outputs of ``optimize_threshold``,
    ``tune_boosted_trees`` and ``final_holdout_report``, respectively. The output directory can be passed to any
    scoring job as ``model_dir``.
    """
    threshold, economics = OPERATING_THRESHOLD, ECONOMICS
    if threshold_path:
        threshold_config = files.read_json(spark, threshold_path, "The threshold file")
        threshold, economics = threshold_config["risk_tiers"]["High"], Economics(
            **threshold_config["costs"]
        )
    report = (
        files.read_json(spark, report_path, "The test report") if report_path else None
    )
    settings = load_settings(spark, settings_path)
    records = inputs.read_records_to_score(spark, data_dir)

    training_df = training_rows(inputs.customers(spark, data_dir), seed, folds=folds)
    champion, runner_up = run_concurrently(
        spark,
        [
            lambda: replace(
                fit_champion(training_df, version, folds), threshold=threshold
            ),
            lambda: TreeEnsemble.fit(
                training_df, TreeLearner(settings, seed=seed), "isotonic", folds
            ),
        ],
    )
    output = Output.for_job(spark, output_dir, "publish_champion_model")
    runner_up.save(output.subfolder("runner_up"))
    publish_model(
        champion,
        output,
        seed,
        economics,
        runner_up=_describe_runner_up(settings),
        test_report=report,
    )

    champion_scores = LinearEnsemble.published(spark, output.folder).score(records)
    scores = TreeEnsemble.load(spark, output.path("runner_up")).predict(
        champion_scores, "runner_up"
    )
    runner_up_expr = f"{rounded_probability('runner_up')} AS runner_up_probability"
    return scores.selectExpr(
        "record_id", "churn_probability", runner_up_expr, "risk_tier", "model_version"
    )


def release_model_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    shares: Sequence[float] = SPLIT_SHARES,
    version: str = MODEL_VERSION,
    folds: int = FOLDS,
    seed: int = SEED,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Run the release pipeline: validate, split, cross-validate, select the threshold, fit, publish and test.

    Returns every customer's probability: out-of-fold for 'train' and 'val', and from the published model for
    'test', which is used only for evaluation. Each stage writes to a directory named after it. Rerunning with the
    same ``output_dir``, input and settings skips completed stages.
    """
    output = Output.for_job(spark, output_dir, "release_model_end_to_end")
    stages = _run_release_stages(
        output,
        data_dir,
        input_path,
        shares,
        version,
        folds,
        seed,
        Economics(offer_cost, success_rate),
    )
    threshold = stages.document("threshold", "threshold")["threshold"]
    output_columns = (
        "customer_id",
        "split_name",
        "y_true AS churn",
        "monthly_charges",
        "prob",
    )
    oof_scores = stages.table("out_of_fold", "oof_scores")
    holdout_scores = stages.table("test", "holdout_scores")
    all_scores = oof_scores.selectExpr(*output_columns).union(
        holdout_scores.selectExpr(*output_columns)
    )
    return with_expressions(
        all_scores, threshold=lit(threshold), risk_tier=risk_tier("prob", threshold)
    )


def evaluate_released_models(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    settings_path: str | None = None,
    shares: Sequence[float] = SPLIT_SHARES,
    version: str = MODEL_VERSION,
    folds: int = FOLDS,
    seed: int = SEED,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Run the release pipeline, fit the runner-up, and evaluate both models on the test set for the final report.

    Reuses the stages of ``release_model_end_to_end`` when given the same ``output_dir`` and settings. Writes the
    runner-up and test metrics to ``model``, ``experiment_scores`` to ``contenders``, and the holdout scores and all
    ``final_holdout_report`` outputs to ``report``. The cost parameters apply to the threshold and all profit metrics.

    Returns the test customers with both models' scores and the summary metrics repeated on every row.
    """
    output = Output.for_job(spark, output_dir, "evaluate_released_models")
    economics = Economics(offer_cost, success_rate)
    settings = load_settings(spark, settings_path)
    stages = _run_release_stages(
        output, data_dir, input_path, shares, version, folds, seed, economics
    )
    threshold = stages.document("threshold", "threshold")["threshold"]
    model_output = output.subfolder("model")

    def fit_comparison_models(stage_output: Output) -> None:
        training_df = stages.table("out_of_fold", "training_rows")
        holdouts = cv_holdouts(folds)
        tree_learner = TreeLearner(settings, seed=seed)
        baseline_learners = {scorecard.BASELINE: LogisticLearner(RAW_FEATURES)}
        fit_tasks = [
            lambda: tree_learner.fit(training_df, holdouts),
            lambda: out_of_fold(training_df, baseline_learners, folds),
        ]
        fold_models, baseline_scores = run_concurrently(spark, fit_tasks)
        # The same fold models are used for cross-validation and as the runner-up's ensemble members.
        oof_scores = tree_learner.score_withheld(training_df, holdouts, fold_models)
        challenger_scores = oof_scores.selectExpr(
            f"'{scorecard.CHALLENGER}' AS experiment", *PASSTHROUGH_COLUMNS, "prob"
        )
        runner_up, _ = run_concurrently(
            spark,
            [
                lambda: TreeEnsemble.assemble(
                    training_df, tree_learner, fold_models, "isotonic", oof_scores
                ),
                lambda: record_experiments(
                    stage_output,
                    baseline_scores.union(challenger_scores),
                    {**baseline_learners, scorecard.CHALLENGER: tree_learner},
                ),
            ],
        )
        runner_up.save(model_output.subfolder("runner_up"))

    def write_report(stage_output: Output) -> None:
        runner_up = TreeEnsemble.load(spark, model_output.path("runner_up"))
        scores = runner_up.predict(
            stages.table("test", "holdout_scores"), "prob_runner_up"
        )
        holdout = stage_output.table(
            "holdout_scores", scores.select(*TABLE_SCHEMAS["holdout_scores"])
        )
        experiments = stages.table("contenders", "experiment_scores")
        write_final_report(
            holdout, experiments, stage_output, threshold, economics, seed=seed
        )
        extra_metadata = {
            "runner_up": _describe_runner_up(settings),
            "test_report": stages.document("report", "final_report"),
        }
        model_output.json(
            METADATA_TABLE, stages.document("model", METADATA_TABLE) | extra_metadata
        )

    stages.run("contenders", fit_comparison_models, asdict(settings))
    stages.run("report", write_report)

    final_report, summary = stages.document("report", "final_report"), {
        "threshold": threshold
    }
    runner_up_metrics = next(
        (
            row
            for row in final_report["champion_vs_runner_up"]
            if row["model_name"] == "runner_up"
        ),
        {},
    )
    for name in _SUMMARY_METRICS:
        for suffix, field in {
            "": "estimate",
            "_lower": "ci_lower",
            "_upper": "ci_upper",
        }.items():
            summary[name + suffix] = final_report["metrics"].get(name, {}).get(field)
    summary |= {
        f"runner_up_{name}": runner_up_metrics.get(name) for name in _SUMMARY_METRICS
    }
    summary_exprs = {name: f"double({lit(value)})" for name, value in summary.items()}
    return with_expressions(stages.table("report", "holdout_scores"), **summary_exprs)


class StageRunner:
    """Runs pipeline stages sequentially, skipping those completed by an earlier run.

    Each stage writes a completion marker recording its dependencies: the job settings for the first stage, and the
    previous stage's run ID for the others. Rerunning a stage therefore invalidates all downstream stages.
    """

    def __init__(self, output: Output, settings: dict[str, Any]) -> None:
        self._output = output
        self._built_on: Any = settings

    def run(
        self,
        name: str,
        stage_fn: Callable[[Output], None],
        stage_settings: dict[str, Any] | None = None,
    ) -> None:
        if stage_settings:
            self._built_on = [self._built_on, stage_settings]
        spark = self._output.spark
        stage_output = self._output.subfolder(name)
        marker_path = stage_output.path("finished.json")
        marker = (
            files.read_json(spark, marker_path, "A stage marker")
            if files.exists(spark, marker_path)
            else {}
        )
        if marker.get("built_on") == self._built_on:
            log.info("Reusing the finished stage %s", name)
        else:
            # Clear the old marker first so that partially overwritten output is never treated as complete.
            files.write_json(spark, marker_path, {})
            stage_fn(stage_output)
            marker = {"built_on": self._built_on, "run": uuid.uuid4().hex}
            files.write_json(spark, marker_path, marker)
        self._built_on = marker["run"]

    def table(self, stage: str, name: str) -> DataFrame:
        """Read a Parquet table written by a stage."""
        return self._output.spark.read.parquet(
            table_path(self._output.path(stage), name)
        )

    def document(self, stage: str, name: str) -> Any:
        """Read a JSON file written by a stage."""
        return files.read_json(
            self._output.spark,
            self._output.path(f"{stage}/{name}.json"),
            f"The file '{name}'",
        )


def _run_release_stages(
    output: Output,
    data_dir: str,
    input_path: str | None,
    shares: Sequence[float],
    version: str,
    folds: int,
    seed: int,
    economics: Economics,
) -> StageRunner:
    """Run the stages from snapshot validation to champion evaluation, skipping any that are up to date."""
    sampling.validate_split_shares(shares)
    spark = output.spark
    source_path = files.require_path(
        spark, input_path or table_path(data_dir, "subscribers"), "The snapshot"
    )
    settings = {
        "shares": list(shares),
        "version": version,
        "folds": folds,
        "seed": seed,
    }
    stages = StageRunner(
        output,
        {"input": source_path, **files.fingerprint(spark, source_path), **settings},
    )

    def validate_snapshot(stage_output: Output) -> None:
        stage_output.json(
            "validation_report",
            collect_report_rows(
                validate_subscribers(spark, data_dir, input_path=input_path)
            ),
        )

    def split_snapshot(stage_output: Output) -> None:
        write_splits(
            inputs.read_snapshot(spark, data_dir, input_path),
            stage_output,
            shares,
            seed,
        )

    def cross_validate(stage_output: Output) -> None:
        train, val = (
            with_expressions(stages.table("splits", name), split_name=lit(name))
            for name in ("train", "val")
        )
        training_df = stage_output.table(
            "training_rows",
            training_rows_with_folds(train.union(val), seed, folds=folds),
        )
        scores = calibrated_out_of_fold(
            training_df,
            LogisticLearner(NON_PROTECTED_FEATURES),
            ["sigmoid"],
            folds=folds,
        )
        scores_with_split = scores.join(
            training_df.select("customer_id", "split_name"), "customer_id"
        )
        stage_output.table(
            "oof_scores", scores_with_split.withColumnRenamed("prob_sigmoid", "prob")
        )

    def select_threshold(stage_output: Output) -> None:
        write_threshold(
            stages.table("out_of_fold", "oof_scores"), stage_output, economics
        )

    def fit_and_publish(stage_output: Output) -> None:
        champion = fit_champion(
            stages.table("out_of_fold", "training_rows"), version, folds
        )
        high_risk_threshold = stages.document("threshold", "threshold")["risk_tiers"][
            "High"
        ]
        publish_model(
            replace(champion, threshold=high_risk_threshold),
            stage_output,
            seed,
            economics,
        )

    def evaluate_holdout(stage_output: Output) -> None:
        predictions = LinearEnsemble.published(spark, output.path("model")).predict(
            stages.table("splits", "test")
        )
        renamed = predictions.withColumnsRenamed(
            {"churn": "y_true", "probability": "prob", "uncalibrated": "prob_uncal"}
        )
        scores = stage_output.table(
            "holdout_scores", with_expressions(renamed, split_name="'test'")
        )
        _write_test_report(
            scores,
            stage_output,
            stages.document("threshold", "threshold")["threshold"],
            economics,
        )

    stages.run("validation", validate_snapshot)
    stages.run("splits", split_snapshot)
    stages.run("out_of_fold", cross_validate)
    stages.run("threshold", select_threshold, asdict(economics))
    stages.run("model", fit_and_publish)
    stages.run("test", evaluate_holdout)
    return stages


def _write_test_report(
    scores: DataFrame, output: Output, threshold: float, economics: Economics
) -> None:
    def write_metrics() -> None:
        metric_rows = collect_report_rows(
            metrics.evaluate(scores, metrics.RELEASE_METRICS, (), threshold, economics)
        )
        output.json(
            "test_measures",
            {
                "threshold": threshold,
                **(metric_rows[0] if metric_rows else {"n_rows": 0}),
            },
        )

    run_concurrently(
        output.spark,
        [write_metrics, lambda: write_ranked_holdout(scores, output, threshold)],
    )


def _describe_runner_up(settings: BoostedTrees) -> dict[str, Any]:
    return {
        "model": "boosted",
        "calibration": "isotonic",
        **asdict(settings),
        "features": asdict(ALL_FEATURES),
    }


JOBS = (publish_champion_model, release_model_end_to_end, evaluate_released_models)
