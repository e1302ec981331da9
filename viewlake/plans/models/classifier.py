"""A persisted logistic regression classifier over named feature columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.plans.models.registry import get_model_path, report_metrics, save_model
from viewlake.session import cached
from viewlake.sources.store import Store

SCORES_TABLE = "scores"
NUM_HASHED_FEATURES = 4096


@dataclass(frozen=True)
class Classifier:
    """Predicts the probability of a boolean ``label`` from features defined as SQL expressions.

    String features are categorical and numeric features are used as is. Feature hashing needs no
    vocabulary, so null and unseen values do not contribute to the score.
    """

    features: Mapping[str, str]
    label: str
    output: str
    penalty: float
    max_iterations: int = 25

    def train(self, df: DataFrame, store: Store) -> None:
        """Fit on the labelled rows and save the model. Nothing is saved if no row has a label.

        Identical examples are aggregated into one weighted row, which gives the same fit with a single table scan.
        """
        labelled_df = self._with_features(df.filter(F.col(self.label).isNotNull()))
        with cached(
            labelled_df.groupBy(*self.features, self._outcome()).count()
        ) as train_df:
            if not train_df.count():
                return
            hasher = FeatureHasher(
                numFeatures=NUM_HASHED_FEATURES,
                inputCols=list(self.features),
                outputCol="features",
            )
            regression = LogisticRegression(
                family="binomial",
                weightCol="count",
                regParam=self.penalty,
                maxIter=self.max_iterations,
                tol=1e-5,
            )
            with store.transaction() as txn:
                save_model(
                    store, txn, Pipeline(stages=[hasher, regression]).fit(train_df)
                )

    def score(self, df: DataFrame, store: Store, keep: Sequence[str]) -> DataFrame:
        """Write the ``keep`` columns and the predicted probability (0.5 if no model is saved) to `SCORES_TABLE`."""
        model_path = get_model_path(store)
        if model_path is None:
            scored_df = df.select(*keep, F.lit(0.5).alias(self.output))
        else:
            predictions_df = PipelineModel.load(model_path).transform(
                self._with_features(df)
            )
            scored_df = predictions_df.select(
                *keep, vector_to_array(F.col("probability"))[1].alias(self.output)
            )
        with store.transaction() as txn:
            txn.overwrite(SCORES_TABLE, scored_df)
        return store.read(SCORES_TABLE)

    def evaluate(self, held_out_df: DataFrame, store: Store) -> None:
        """Report the ROC AUC of the scored rows. It is undefined unless both classes are present."""
        labelled_df = held_out_df.filter(F.col(self.label).isNotNull())
        row_count, positive_count = labelled_df.agg(
            F.count("*"), F.count_if(self.label)
        ).first()
        auc = None
        if 0 < positive_count < row_count:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=self.output, weightCol="count"
            )
            auc = evaluator.evaluate(
                labelled_df.groupBy(self.output, self._outcome()).count()
            )
        report_metrics(store, held_out_rows=row_count, area_under_roc=auc)

    def _outcome(self) -> Column:
        return F.col(self.label).cast("double").alias("label")

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expression) for name, expression in self.features.items()}
        )
