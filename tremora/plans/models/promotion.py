"""Retrain the random forest quarterly and promote candidates that outperform the serving model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions.aggregates import rmse
from tremora.operators import feed, learning
from tremora.operators.learning import FEATURES, LABEL, ForestConfig
from tremora.plans.models.inputs import training_quakes
from tremora.sources.changes import ChangeLog
from tremora.sources.scratch import materialize, scratch_scope
from tremora.sources.tables import read_feed, create_small_dataframe
from tremora.sources.versions import VersionedStore

log = logging.getLogger(__name__)

_MODEL = "forest"
_SCORES_SCHEMA = """
    version int, quarter date, train_rows bigint, test_rows bigint, baseline_rmse double,
    candidate_rmse double, serving_version int, serving_rmse double, promoted boolean
"""


class ModelRegistry:
    """Versioned candidate models, each committed together with its metrics and promotion status."""

    def __init__(self, store: VersionedStore) -> None:
        self.store = store
        self._scores = ChangeLog(store, "scores", _SCORES_SCHEMA, combine=lambda df: df)

    def scores(self) -> DataFrame:
        """Return one row of metrics per version, with the ``serving_version`` it was compared to."""
        return self._scores.rows()

    def serving_version(self) -> int | None:
        """Return the latest promoted version, or ``None`` if no model has been promoted."""
        return self.scores().filter("promoted").agg(F.max("version")).first()[0]

    def model(self, version: int) -> PipelineModel:
        """Load the saved model for ``version``. Version numbers start at 1."""
        return learning.load_model(
            list(self.store.deliveries().values())[version - 1].path(_MODEL)
        )

    def retrain(
        self,
        quakes: DataFrame,
        reports: DataFrame,
        forest: ForestConfig = ForestConfig(),
    ) -> None:
        """Register a candidate for each quarter in the raw ``reports`` after the last committed one.

        Each candidate is trained on ``quakes`` plus earlier quarters and evaluated on its own
        quarter, which is held out from both it and the serving model. Reports are deduplicated.
        """
        last_committed_quarter = max(self.store.deliveries(), default="")
        quarter_col = F.expr("trunc(date(fetched_at), 'quarter') AS quarter")
        reports = feed.scorable_reports(reports, "report_no", quarter_col).drop("date")
        with scratch_scope(self.store.spark):
            history_df = materialize(quakes.select(*FEATURES, LABEL))
            recent_df = materialize(
                reports.distinct().sortWithinPartitions("quarter", "report_no")
            )
            for (quarter,) in sorted(recent_df.select("quarter").distinct().collect()):
                if quarter.isoformat() > last_committed_quarter:
                    prior_df = recent_df.filter(F.col("quarter") < quarter).select(
                        *history_df.columns
                    )
                    test_df = recent_df.filter(F.col("quarter") == quarter)
                    self._challenge(
                        quarter, history_df.union(prior_df), test_df, forest
                    )

    def _challenge(
        self,
        quarter: date,
        train_df: DataFrame,
        test_df: DataFrame,
        forest: ForestConfig,
    ) -> None:
        with learning.training_set(train_df) as training_set:
            candidate = training_set.fit(forest.estimator())
        serving_version = self.serving_version()
        scored = learning.score(candidate, test_df, "candidate")
        if serving_version is None:
            scored = scored.withColumn("serving", F.lit(None).cast("double"))
        else:
            scored = learning.score(self.model(serving_version), scored, "serving")
        test_rows, baseline_rmse, candidate_rmse, serving_rmse = (
            scored.withColumn("baseline", F.lit(training_set.mean))
            .agg(F.count("*"), *map(rmse, ("baseline", "candidate", "serving")))
            .first()
        )
        promoted = serving_version is None or candidate_rmse < serving_rmse
        candidate_version = len(self.store.deliveries()) + 1
        metrics = (training_set.size, test_rows, baseline_rmse, candidate_rmse)
        scores = [
            (
                candidate_version,
                quarter,
                *metrics,
                serving_version,
                serving_rmse,
                promoted,
            )
        ]
        with self.store.commit(quarter.isoformat()) as version:
            learning.save_model(candidate, version.path(_MODEL))
            self._scores.append(
                version,
                create_small_dataframe(self.store.spark, scores, _SCORES_SCHEMA),
            )
        log.info(
            "Version %d serves after %s",
            candidate_version if promoted else serving_version,
            quarter,
        )


def forest_retrain_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain per quarter and return candidate and serving metrics with the promotion status."""
    registry = ModelRegistry(VersionedStore.temporary(spark))
    registry.retrain(training_quakes(spark, data_dir), read_feed(spark, data_dir))
    return registry.scores()
