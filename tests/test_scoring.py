"""Tests for the inputs and outputs of the scoring, campaign and report jobs."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest

from stayline.models.linear import LinearEnsemble, Member, Term
from stayline.models.reasons import Explainer
from stayline.models.wording import ReasonRule
from stayline.plans import (
    campaign,
    evaluation,
    explanation,
    exploration,
    preparation,
    scoring,
)
from stayline.schema import TABLE_SCHEMAS
from stayline.sources.sinks import Output
from stayline.sources.tables import from_records
from tests import samples
from tests.support import (
    assert_matches_sql_definition,
    run_sql_definition,
    physical_plan,
    read_csv_parts,
    read_json,
)

NEW_CUSTOMER = samples.make_attributes(customer_id="NEW", tenure=1, total_charges=50.0)
LONG_TENURE_CUSTOMER = samples.make_attributes(
    customer_id="OLD", tenure=70, total_charges=3_500.0, contract="Two year"
)


def test_scores_in_memory_records(spark, small_dir):
    explainer = Explainer.deployed(spark, small_dir)
    new_row, long_tenure_row, no_id_row = explainer.score(
        from_records(spark, [NEW_CUSTOMER, LONG_TENURE_CUSTOMER, {}])
    ).collect()
    assert (
        new_row.churn_probability > long_tenure_row.churn_probability
        and no_id_row.customer_id == "UNKNOWN"
    )
    assert len(set(new_row.reason_groups)) == len(new_row.sentences) == 3
    assert explainer.score(from_records(spark, [])).isEmpty()


def test_model_with_few_groups_returns_fewer_reasons(spark):
    terms = (
        Term("tenure", "tenure", True, "", 0.0, 10.0, 1.0, -0.1),
        Term("new", "tenure_bucket", False, "0-6m", 0.0, 0.0, 1.0, 0.5),
    )
    rules = [
        ReasonRule("tenure", "at_most", 1.0, "age", "Just joined"),
        ReasonRule("new", "always", 0.0, "age", "New"),
    ]
    records_df = from_records(spark, [NEW_CUSTOMER, LONG_TENURE_CUSTOMER])
    for model_terms, expected in (
        (terms, [["Just joined"], ["New", "tenure"]]),
        (terms[1:], [["New"]] * 2),
        ((), [[], []]),
    ):
        explained_df = Explainer(
            LinearEnsemble("1", (Member(0.0, model_terms),)), rules
        ).score(records_df)
        assert [row.sentences for row in explained_df.collect()] == expected


@pytest.mark.parametrize(("seed", "groups"), [(1, 3), (2, 8), (3, 40)])
def test_reason_codes_match_sql_for_random_weights_and_rules(
    spark, small_dir, tmp_path, seed, groups
):
    rng = random.Random(seed)
    terms = samples.read_table_rows(small_dir, "model_terms")
    for term in terms:
        term.update(
            weight=rng.choice([-0.5, 0.0, 0.25, 0.5]),
            fill_value=rng.choice([0.0, 0.5, 1.0]),
        )
    rules = [
        {
            "rule_id": rule_id,
            "term_name": rng.choice(terms)["term_name"],
            "applies": rng.choice(["always", "negative", "at_most", "above"]),
            "cutoff": rng.uniform(0, 80),
            "reason_group": f"group {rng.randrange(groups)}",
            "sentence": f"sentence {rule_id}",
        }
        for rule_id in range(250)
    ]
    data_dir = samples.copy_tables(
        small_dir, tmp_path, model_terms=terms, reason_rules=rules
    )
    assert_matches_sql_definition(
        explanation.reason_codes(spark, data_dir), "reason_codes", data_dir
    )


def test_scoring_multi_file_table_only_projects_required_columns(
    spark, small_dir, tmp_path
):
    writer = Output(spark, str(tmp_path))
    records_df = spark.read.parquet(f"{small_dir}/batch_records.parquet")
    writer.table(
        "batch_records", records_df.repartition(spark.sparkContext.defaultParallelism)
    )
    LinearEnsemble.load(spark, small_dir).save(writer)
    plan = physical_plan(scoring.predict_churn_probability(spark, writer.folder))
    assert not any(
        token in plan
        for token in ("Exchange", "Join", "Python", "received_at", "gender")
    )


def test_scored_export_is_sorted_by_batch_and_rank(sliced, odd_dir, tmp_path):
    scored_pdf = scoring.score_batch_files(
        sliced, odd_dir, output_dir=str(tmp_path), top_n=3
    ).toPandas()
    exported = read_csv_parts(tmp_path / "scored.csv")
    sorted_pdf = scored_pdf.sort_values(["batch_id", "risk_rank"])
    actual = [(int(row["record_id"]), row["reason_1"]) for row in exported]
    assert actual == list(zip(sorted_pdf["record_id"], sorted_pdf["reason_1"]))
    assert set(TABLE_SCHEMAS["batch_records"]) < set(exported[0])

    summary = read_json(tmp_path / "summary.json")
    tier_counts = {tier["risk_tier"]: tier["n_records"] for tier in summary["tiers"]}
    assert tier_counts == scored_pdf["risk_tier"].value_counts().to_dict()
    top_probabilities = [row["churn_probability"] for row in summary["top_records"]]
    assert top_probabilities == scored_pdf["churn_probability"].nlargest(3).tolist()


@pytest.mark.parametrize("rows", [[LONG_TENURE_CUSTOMER, NEW_CUSTOMER], []])
def test_scores_plain_csv_as_single_batch(spark, small_dir, tmp_path, rows):
    pd.DataFrame(rows, columns=[*NEW_CUSTOMER, "agent no.", "probability"]).to_csv(
        tmp_path / "upload.csv", index=False
    )
    scored_df = scoring.score_batch_files(
        spark, small_dir, input_path=str(tmp_path / "upload.csv")
    )
    assert [(row.customer_id, row.risk_rank) for row in scored_df.collect()] == [
        ("NEW", 1),
        ("OLD", 2),
    ][: len(rows)]


def test_missing_model_file_error_includes_file_name(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="model_metadata"):
        scoring.score_batch_files(spark, small_dir, model_dir=str(tmp_path))
    (tmp_path / "model_metadata.json").write_text('{"threshold": 0.2}')
    with pytest.raises(FileNotFoundError, match="model_members"):
        scoring.score_batch_files(spark, small_dir, model_dir=str(tmp_path))


def test_writes_one_json_response_per_batch_request(spark, odd_dir, tmp_path):
    result_rows = scoring.answer_batch_requests(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    part_files = (tmp_path / "responses.jsonl").glob("part-*")
    responses = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]
    assert sorted((r["request_id"], r["status"]) for r in responses) == sorted(
        row[:2] for row in result_rows
    )
    fields = {
        frozenset(prediction)
        for response in responses
        for prediction in response.get("predictions", ())
    }
    assert fields == {
        frozenset(
            {
                "customer_id",
                "churn_probability",
                "risk_tier",
                "top_reasons",
                "model_version",
            }
        )
    }
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine.parquet")
    assert sorted(quarantine_pdf["request_id"]) == sorted(
        row.request_id for row in result_rows if row.status == 422
    )


def test_campaign_list_keeps_global_ranks_when_filtered_by_tier(
    sliced, odd_dir, tmp_path
):
    campaign_df = campaign.export_campaign_list(
        sliced, odd_dir, output_dir=str(tmp_path), cutoff=0.15, tiers=["Medium"]
    )
    expected = (
        run_sql_definition("export_campaign_list", odd_dir)
        .query("risk_tier == 'Medium'")
        .sort_values("risk_rank")
    )
    exported = read_csv_parts(tmp_path / "campaign_list.csv")
    actual = [(row["customer_id"], int(row["risk_rank"])) for row in exported]
    assert actual == list(zip(expected["customer_id"], expected["risk_rank"]))
    assert all(
        row.targeted == (row.churn_probability >= 0.15) for row in campaign_df.collect()
    )
    with pytest.raises(ValueError, match="Tiers"):
        campaign.export_campaign_list(sliced, odd_dir, tiers=["high"])


def test_holdout_export_is_sorted_by_rank(sliced, odd_dir, tmp_path):
    row_count = evaluation.export_holdout_scores(
        sliced, odd_dir, output_dir=str(tmp_path)
    ).count()
    exported = read_csv_parts(tmp_path / "scored_holdout.csv")
    assert [int(row["risk_rank"]) for row in exported] == list(range(1, row_count + 1))


def test_optimize_threshold_writes_selected_threshold_and_tables(
    spark, odd_dir, tmp_path
):
    strategies_df = campaign.optimize_threshold(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    best_threshold = (
        strategies_df.where("strategy = 'profit_optimal'").first().threshold
    )
    report = read_json(tmp_path / "threshold.json")
    assert report["risk_tiers"] == {
        "High": round(best_threshold, 4),
        "Medium": round(best_threshold / 2, 4),
        "Low": 0,
    }
    assert (
        report["threshold"],
        len(report["strategies"]),
        len(report["benchmarks"]),
    ) == (best_threshold, 3, 3)
    for name in ("profit_curve", "profit_sensitivity"):
        assert_matches_sql_definition(
            spark.read.parquet(str(tmp_path / f"{name}.parquet")), name, odd_dir
        )


def test_profit_sensitivity_writes_cost_by_success_pivot(spark, odd_dir, tmp_path):
    scenarios_pdf = campaign.profit_sensitivity(
        spark, odd_dir, output_dir=str(tmp_path)
    ).toPandas()
    pivot_pdf = (
        pd.read_parquet(tmp_path / "profit_by_cost_and_success.parquet")
        .set_index("offer_cost")
        .sort_index()
    )
    expected = scenarios_pdf.pivot(
        index="offer_cost", columns="success_percent", values="profit_per_1k"
    )
    assert pivot_pdf.values.tolist() == expected.values.tolist()


def test_error_analysis_respects_threshold_and_top_n(spark, odd_dir, tmp_path):
    top_errors_df = evaluation.error_analysis_report(
        spark, odd_dir, output_dir=str(tmp_path), threshold=0.6, top_n=2
    )
    predictions_pdf = pd.read_parquet(tmp_path / "typed_predictions.parquet")
    assert top_errors_df.count() == 4 and predictions_pdf["customer_id"].is_unique
    assert (predictions_pdf["error_type"] == "Correct").equals(
        (predictions_pdf["prob"] >= 0.6) == predictions_pdf["y_true"]
    )


def test_explanation_report_samples_first_customers_by_id(spark, odd_dir, tmp_path):
    explanation.explain_model_report(spark, odd_dir, output_dir=str(tmp_path))
    sample_rows = read_json(tmp_path / "sample_explanations.json")
    assert [row["customer_id"] for row in sample_rows] == sorted(
        run_sql_definition("clean_subscribers", odd_dir)["customer_id"]
    )[:5]
    assert {len(row["reasons"]) for row in sample_rows} == {3}


def test_exploration_report_writes_all_datasets(spark, odd_dir, tmp_path):
    exploration.exploration_report(spark, odd_dir, output_dir=str(tmp_path))
    assert pd.read_parquet(tmp_path / "label_distribution.parquet")[
        "share"
    ].sum() == pytest.approx(1)
    for job in set(exploration.JOBS) - {exploration.exploration_report}:
        assert_matches_sql_definition(
            spark.read.parquet(str(tmp_path / f"{job.__name__}.parquet")),
            job.__name__,
            odd_dir,
        )


def test_feature_matrix_maps_vector_positions_to_feature_names(
    spark, small_dir, tmp_path
):
    matrix_df = preparation.encode_feature_matrix(
        spark, small_dir, output_dir=str(tmp_path)
    )
    names = read_json(tmp_path / "feature_positions.json")
    assert names == matrix_df.schema["features"].metadata["positions"] and len(
        names
    ) == len(matrix_df.first().features)
    assert names[5:8] == ["num_services", "partner=No", "partner=Yes"]
