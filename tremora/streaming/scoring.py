"""Score incoming reports with the saved random forest model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import feed, learning
from tremora.operators.history import MEASURES
from tremora.plans.models.inputs import training_quakes
from tremora.sources.store import TableStore
from tremora.sources.tables import stream_feed
from tremora.streaming.job import SnapshotJob, deduplicate_stream


class MagnitudeScorer(SnapshotJob):
    """Appends a prediction for each report exactly once and tracks daily error metrics.

    The model is trained on ``training_df`` and saved on the first run; every run scores with the
    reloaded model. Daily metrics are stored as running sums that each batch increments.
    """

    schema = """fetched_date date, report_count bigint, magnitudes double, predictions double,
                squared_errors double"""

    def __init__(self, training_df: DataFrame, location: str | None = None) -> None:
        super().__init__(training_df.sparkSession, location)
        self._quakes = training_df

    def model(self) -> PipelineModel:
        """Load the saved random forest model, training it first if none exists."""

        def train_and_save(store: TableStore) -> None:
            learning.save_model(
                learning.train_forest(self._quakes), store.path("forest")
            )

        return learning.load_model(self.pinned("model", train_and_save).path("forest"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fetched_date = F.expr("date(fetched_at) AS fetched_date")
        reports_df = feed.scorable_reports(stream_df, "report_no", fetched_date).drop(
            "date"
        )
        return learning.score(self.model(), deduplicate_stream(reports_df, "report_no"))

    def revise(self, table: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        increments_df = self.append("predictions", batch_id, batch).selectExpr(
            "fetched_date",
            "1",
            "magnitude",
            "prediction",
            "pow(prediction - magnitude, 2)",
        )
        sum_exprs = (F.sum(name).alias(name) for name in table.columns[1:])
        return table.union(increments_df).groupBy("fetched_date").agg(*sum_exprs)

    def result(self) -> DataFrame:
        return self.table().selectExpr(
            "fetched_date",
            "report_count",
            "magnitudes / report_count AS mean_magnitude",
            "predictions / report_count AS mean_prediction",
            "sqrt(squared_errors / report_count) AS rmse",
        )

    def predictions(self) -> DataFrame:
        """Return every report scored so far, with its ``prediction``."""
        numeric_ddl = ", ".join(f"{name} double" for name in (*MEASURES, "prediction"))
        return self.read(
            "predictions", f"report_no bigint, fetched_date date, {numeric_ddl}"
        )


def stream_magnitude_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the entire feed as a stream and return the model's daily error metrics."""
    return MagnitudeScorer(training_quakes(spark, data_dir)).catch_up(
        stream_feed(spark, data_dir)
    )
