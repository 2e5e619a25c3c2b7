"""Spark ML stages for feature engineering, preprocessing and average precision.

They work in ``Pipeline`` and ``CrossValidator`` with any MLlib classifier, and are persisted along with it.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.features import (
    ALL_FEATURES,
    DERIVED_FEATURES,
    FeatureSet,
    with_features,
)
from stayline.operators.metrics import evaluate
from stayline.operators.preprocessing import Encoding

# 'scaled' suits linear models. 'one_hot' leaves numeric features unscaled. 'indexed' suits trees: it keeps one
# entry per feature and marks categorical ones as nominal, so a single split can separate any two sets of levels.
LAYOUTS = ("scaled", "one_hot", "indexed")


class RetentionFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the eight retention features, or passes rows through when disabled."""

    enabled = Param(
        Params._dummy(),
        "enabled",
        "whether to add the features",
        TypeConverters.toBoolean,
    )

    def __init__(self, enabled: bool = True) -> None:
        super().__init__()
        self._set(enabled=enabled)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_features(dataset, enabled=self.getOrDefault(self.enabled))


class _HasLayout(Params):
    layout = Param(
        Params._dummy(),
        "layout",
        f"one of {', '.join(LAYOUTS)}",
        TypeConverters.toString,
    )


class FeatureEncoderModel(
    Model, _HasLayout, DefaultParamsReadable, DefaultParamsWritable
):
    """Imputes missing values and encodes rows into the vector column ``features``."""

    statistics = Param(
        Params._dummy(),
        "statistics",
        "the fitted encoding as JSON",
        TypeConverters.toString,
    )

    def __init__(
        self, encoding: Encoding | None = None, layout: str = "scaled"
    ) -> None:
        super().__init__()
        self._set(layout=layout, statistics=(encoding or Encoding((), ())).to_json())

    @property
    def encoding(self) -> Encoding:
        return Encoding.from_json(self.getOrDefault(self.statistics))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoding = self.encoding
        layout = self.getOrDefault(self.layout)
        if layout == "indexed":
            features_expr, numeric, nominal = (
                encoding.indexed(),
                [c.name for c in encoding.numeric],
                encoding.categorical,
            )
        else:
            features_expr, numeric, nominal = (
                encoding.dense(scale=layout == "scaled"),
                encoding.positions,
                (),
            )
        attributes = {
            "numeric": [{"idx": idx, "name": name} for idx, name in enumerate(numeric)],
            "nominal": [
                {"idx": idx, "name": column.name, "num_vals": len(column.levels) + 1}
                for idx, column in enumerate(nominal, start=len(numeric))
            ],
        }
        non_empty_attrs = {
            attr_type: entries for attr_type, entries in attributes.items() if entries
        }
        metadata = {
            "ml_attr": {
                "attrs": non_empty_attrs,
                "num_attrs": len(numeric) + len(nominal),
            }
        }
        return dataset.select(
            "*",
            array_to_vector(F.expr(features_expr)).alias("features", metadata=metadata),
        )


class FeatureEncoder(
    Estimator, _HasLayout, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a ``FeatureEncoderModel`` by computing exact medians, modes, scales and levels."""

    numeric = Param(
        Params._dummy(),
        "numeric",
        "numeric feature columns",
        TypeConverters.toListString,
    )
    categorical = Param(
        Params._dummy(),
        "categorical",
        "categorical feature columns",
        TypeConverters.toListString,
    )

    def __init__(
        self, features: FeatureSet = ALL_FEATURES, layout: str = "scaled"
    ) -> None:
        super().__init__()
        if layout not in LAYOUTS:
            raise ValueError(
                f"The layout must be one of {', '.join(LAYOUTS)}, got {layout!r}"
            )
        self._set(
            numeric=features.numeric, categorical=features.categorical, layout=layout
        )

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        features = FeatureSet(
            tuple(self.getOrDefault(self.numeric)),
            tuple(self.getOrDefault(self.categorical)),
        )
        return FeatureEncoderModel(
            Encoding.fit(dataset, features), self.getOrDefault(self.layout)
        )


class AveragePrecision(
    Evaluator,
    HasLabelCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes exact step-wise PR-AUC. MLlib's ``areaUnderPR`` bins the scores and interpolates linearly."""

    def __init__(self, labelCol: str = "churn") -> None:
        super().__init__()
        self._set(labelCol=labelCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        scores_df = dataset.select(
            F.col(self.getLabelCol()).alias("y_true"),
            vector_to_array(self.getProbabilityCol())[1].alias("prob"),
        )
        metrics = evaluate(scores_df, ["pr_auc"]).first()
        return (
            float("nan")
            if metrics is None or metrics.pr_auc is None
            else metrics.pr_auc
        )


def churn_pipeline(
    classifier: Estimator, features: FeatureSet = ALL_FEATURES, layout: str = "scaled"
) -> Pipeline:
    """Build a pipeline that derives features from customer attributes, encodes them and applies ``classifier``."""
    uses_derived = any(name in DERIVED_FEATURES for name in features.names)
    return Pipeline(
        stages=[
            RetentionFeatures(uses_derived),
            FeatureEncoder(features, layout),
            classifier,
        ]
    )
