"""Build responses to scoring requests. As in the online service, any validation error rejects the entire request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayline.functions.risk import tier_counts
from stayline.functions.sql import with_expressions, aliased_columns, struct

ACCEPTED, REFUSED = 200, 422

# Maps each prediction field to its source column in the explained records.
PREDICTION_FIELDS = {
    "customer_id": "customer_id",
    "churn_probability": "churn_probability",
    "risk_tier": "risk_tier",
    "top_reasons": "sentences",
    "model_version": "model_version",
}

_HAS_VIOLATIONS = "size(violations) > 0"


def build_single_responses(
    explained: DataFrame, evidence: Mapping[str, str]
) -> DataFrame:
    """Build the ``status`` and prediction for each single-record request from its explained record.

    Rejected requests have ``violations`` and the named ``evidence`` columns instead of a prediction.
    """
    prediction_exprs = {
        name: f"if({_HAS_VIOLATIONS}, NULL, {column})"
        for name, column in PREDICTION_FIELDS.items()
    }
    evidence_exprs = {
        name: f"if({_HAS_VIOLATIONS}, {column}, NULL)"
        for name, column in evidence.items()
    }
    status = f"if({_HAS_VIOLATIONS}, {REFUSED}, {ACCEPTED})"
    return explained.select(
        "request_id",
        *aliased_columns(
            status=status, **prediction_exprs, violations="violations", **evidence_exprs
        ),
    )


def build_batch_responses(explained: DataFrame) -> DataFrame:
    """Build each request's ``status`` with tier counts and ``predictions`` by descending risk, or its ``faults``.

    The request log must be deduplicated first. Each request then has one payload, which bounds the collected arrays.
    """
    sortable_prediction = struct(
        order="-churn_probability",
        place="record_no",
        prediction=struct(**PREDICTION_FIELDS),
    )
    agg_exprs = {
        "total_customers": "int(count(record_no))",
        **{
            name: f"int({count})"
            for name, count in tier_counts("if(record_no > 0, risk_tier, NULL)").items()
        },
        "predictions": f"sort_array(collect_list(if(record_no > 0, {sortable_prediction}, NULL))).prediction",
    }
    errors = f"sort_array(collect_list(if({_HAS_VIOLATIONS}, struct(record_no, violations), NULL)))"
    requests = explained.groupBy("request_id").agg(
        *aliased_columns(**agg_exprs, faults=errors)
    )
    response_exprs = {name: f"if(size(faults) > 0, NULL, {name})" for name in agg_exprs}
    status = f"if(size(faults) > 0, {REFUSED}, {ACCEPTED})"
    return requests.select(
        "request_id", *aliased_columns(status=status, **response_exprs), "faults"
    )


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Return the records of requests with no violations. The request log must be deduplicated first."""
    flagged = with_expressions(
        records, _refused=f"bool_or({_HAS_VIOLATIONS}) OVER (PARTITION BY request_id)"
    )
    return flagged.filter("NOT _refused AND record_no > 0").drop("_refused")


def aggregate_request_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute additive per-group counts of requests, rejected requests and accepted records by risk tier.

    Probabilities are summed as integer ``basis_points``, so the total does not depend on partitioning or batching.
    """
    agg_exprs = {
        **tier_counts("if(record_no > 0, risk_tier, NULL)"),
        "basis_points": "sum(if(record_no > 0, bigint(rint(churn_probability * 1e4D)), 0))",
    }
    requests = scored.groupBy("request_id", *by).agg(
        *aliased_columns(refused=f"bool_or({_HAS_VIOLATIONS})", **agg_exprs)
    )
    accepted_totals = {name: f"sum(if(refused, 0, {name}))" for name in agg_exprs}
    return requests.groupBy(*by).agg(
        *aliased_columns(
            n_requests="count(*)", n_refused="count_if(refused)", **accepted_totals
        )
    )
