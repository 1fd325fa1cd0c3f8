"""Spark ML baseline classifiers trained on downsampled images, used to sanity-check the grid search."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators import pictures
from foldline.operators.ordering import Ordered
from foldline.session import run_concurrently, choose_num_partitions

_IMAGE_SIZE = 8
_HIDDEN_UNITS = 16
_IMAGES_PER_TASK = 50_000


class Baselines:
    """Logistic regression and MLP baselines, fitted concurrently on (rel_path, label, content) rows."""

    def __init__(self, train: DataFrame, seed: int):
        # Index the training labels contiguously so the models cannot predict an unseen label.
        self._targets = Ordered.by(
            train.groupBy("label").count(), [], ["label"]
        ).numbered("target")
        n_classes, n_images = self._targets.agg(F.count("*"), F.sum("count")).first()
        if not n_classes:
            raise ValueError("There are no pictures to train the baselines on.")
        layers = [3 * _IMAGE_SIZE**2, _HIDDEN_UNITS, n_classes]
        estimators = {
            "logistic": LogisticRegression(
                labelCol="target", family="multinomial", regParam=0.1, maxIter=20
            ),
            "mlp": MultilayerPerceptronClassifier(
                labelCol="target", layers=layers, seed=seed, maxIter=40
            ),
        }
        self._width = choose_num_partitions(
            train.sparkSession, n_images / _IMAGES_PER_TASK
        )
        features_df = self._as_vectors(
            train.join(self._targets, "label"), "target"
        ).persist()
        try:
            fitted_models = run_concurrently(
                train.sparkSession,
                *[
                    partial(estimator.fit, features_df)
                    for estimator in estimators.values()
                ],
            )
        finally:
            features_df.unpersist()
        self.models = dict(zip(estimators, fitted_models))

    def predict(self, test: DataFrame) -> DataFrame:
        """Return one (model, rel_path, label, predicted) row per model and image."""
        features_df = self._as_vectors(test, "label")
        target_col = F.col("prediction").cast("bigint").alias("target")
        prediction_dfs = [
            model.transform(features_df).select(
                F.lit(name).alias("model"), "rel_path", "label", target_col
            )
            for name, model in self.models.items()
        ]
        labels_df = self._targets.select("target", F.col("label").alias("predicted"))
        return (
            reduce(DataFrame.union, prediction_dfs)
            .join(labels_df, "target")
            .drop("target")
        )

    def _as_vectors(self, df: DataFrame, label_col: str) -> DataFrame:
        """Convert images to ``features`` vectors, partitioned independently of the input's storage layout."""
        partitioned_df = df.select("rel_path", label_col, "content").repartition(
            self._width, "rel_path"
        )
        features_df = pictures.features(
            partitioned_df.sortWithinPartitions("rel_path"), _IMAGE_SIZE
        )
        return features_df.withColumn("features", array_to_vector(F.col("features")))
