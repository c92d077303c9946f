"""Training, scoring, saving and loading of models that estimate magnitude from the hypocenter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.errors import EmptyInputError

FEATURES = ("latitude", "longitude", "depth")
LABEL = "magnitude"
SEED = 42
# Tree learners cache about 200 bytes per row and store each partition as a single block.
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters."""

    trees: int = 20
    max_depth: int = 5
    seed: int = SEED

    def estimator(self) -> RandomForestRegressor:
        """Build an unfitted regressor with these hyperparameters."""
        return RandomForestRegressor(
            labelCol=LABEL, numTrees=self.trees, maxDepth=self.max_depth, seed=self.seed
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data with its row count (``size``) and mean magnitude (``mean``)."""

    rows: DataFrame
    size: int
    mean: float

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Fit a pipeline on all rows, with the feature assembler first and ``estimator`` second."""
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = Pipeline(stages=[assembler, estimator]).fit(self.rows)
        is_forest = isinstance(estimator, RandomForestRegressor)
        return _drop_empty_trees(model) if is_forest else model


@contextmanager
def training_set(quakes: DataFrame, *labels: str) -> Iterator[TrainingSet]:
    """Yield a training set of the finite ``quakes`` and any extra ``labels``, cached until exit.

    Training makes several passes over the data, so caching avoids parsing it on each one.
    The data is repartitioned if any partition has more than ``ROWS_PER_TASK`` rows.
    """
    df = quakes.select(*FEATURES, LABEL, *labels).persist()
    try:
        row_count, mean_magnitude = df.agg(F.count("*"), F.avg(LABEL)).collect()[0]
        if not row_count:
            raise EmptyInputError(
                "nothing to train on: no record is complete and finite"
            )
        if row_count > ROWS_PER_TASK and _max_partition_rows(df) > ROWS_PER_TASK:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            num_partitions = parallelism * math.ceil(
                row_count / ROWS_PER_TASK / parallelism
            )
            # Sort so that a retried task sees the same order and draws the same bootstrap samples.
            original_df, df = df, df.repartition(num_partitions).sortWithinPartitions(
                *df.columns
            )
            try:
                df.persist().count()
            finally:
                original_df.unpersist()
        yield TrainingSet(df, row_count, mean_magnitude)
    finally:
        df.unpersist()


def train_forest(
    quakes: DataFrame, forest: ForestConfig = ForestConfig()
) -> PipelineModel:
    """Train the random forest on all of the finite ``quakes``."""
    with training_set(quakes) as training_data:
        return training_data.fit(forest.estimator())


def score(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Add the model's prediction as column ``name`` to a batch or stream with finite features."""
    return model.transform(df).drop("features").withColumnRenamed("prediction", name)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model together with its feature order; ``path`` must not exist yet."""
    model.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model written by :func:`save_model`."""
    return PipelineModel.load(path)


def _max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _drop_empty_trees(model: PipelineModel) -> PipelineModel:
    """Rescale predictions to exclude trees whose bootstrap sample was empty.

    Such trees predict 0, which would bias the forest's mean below every training magnitude.
    """
    trees = model.stages[-1].trees
    zero_vector = Vectors.zeros(len(FEATURES))
    num_nonempty = sum(
        tree.numNodes > 1 or tree.predict(zero_vector) != 0 for tree in trees
    )
    if num_nonempty in (0, len(trees)):
        return model
    mean_sql = f"prediction * {len(trees)} / {num_nonempty} AS prediction"
    rescaler = SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {mean_sql} FROM __THIS__"
    )
    return PipelineModel([*model.stages, rescaler])
