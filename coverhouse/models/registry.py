"""Storage for fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from coverhouse.session import create_literal_df
from coverhouse.storage.generations import (
    new_generation,
    get_latest_generation,
    write_generation,
    read_latest_generation,
)
from coverhouse.storage.scratch import new_scratch_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelFolder:
    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None, name: str) -> ModelFolder:
        return cls(spark, f"{folder or new_scratch_dir(spark, 'job')}/models/{name}")

    def save(
        self,
        model: PipelineModel,
        build_parts: Callable[[PipelineModel], Mapping[str, DataFrame]] | None = None,
    ) -> None:
        """Atomically save a model and any tables that `build_parts` derives from the saved copy."""
        with new_generation(self.spark, f"{self.path}/model") as path:
            model.save(path)
            if build_parts:
                for name, df in build_parts(PipelineModel.load(path)).items():
                    df.write.parquet(f"{path}/parts/{name}")

    def load(self) -> PipelineModel:
        return PipelineModel.load(
            get_latest_generation(self.spark, f"{self.path}/model")
        )

    def load_part(self, name: str) -> DataFrame:
        path = get_latest_generation(self.spark, f"{self.path}/model")
        return self.spark.read.parquet(f"{path}/parts/{name}")

    def save_table(self, model: DataFrame) -> DataFrame:
        """Save a model represented as a DataFrame and read it back from storage."""
        return write_generation(model, f"{self.path}/model")

    def report(self, **metrics: float | None) -> None:
        metrics_df = create_literal_df(
            self.spark, metrics.items(), "metric string, value double"
        )
        write_generation(metrics_df.coalesce(1), f"{self.path}/quality")
        log.info("Quality of %s: %s", self.path, metrics)

    def quality(self) -> DataFrame:
        return read_latest_generation(self.spark, f"{self.path}/quality")
