"""End-to-end pipeline from raw files to the dataset, model, detector and day-ahead forecast."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from meterworks.domain import SPLIT_DATE
from meterworks.functions.clock import TimestampLike
from meterworks.jobs.detect import detect, read_labelled
from meterworks.jobs.forecast import forecast, read_forecast
from meterworks.jobs.preprocess import preprocess
from meterworks.jobs.train import train
from meterworks.models.registry import load_model_metadata
from meterworks.models.training import CANDIDATES, Learner, training_split
from meterworks.operators.splits import TEST, TRAIN
from meterworks.sources.files import Files
from meterworks.sources.processed import read_processed
from meterworks.sources.versions import VersionedOutput

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = (
    "device_id",
    "n_rows",
    "total_energy_kwh",
    "n_train",
    "n_test",
    "n_anomalies",
    "best_model",
    "next_day_kwh",
)


@dataclass(frozen=True)
class Build:
    """Four-stage pipeline from ``landing`` to ``output``. Stages read saved upstream outputs."""

    spark: SparkSession
    landing: str
    output: str
    candidates: Mapping[str, Learner] = field(default_factory=CANDIDATES.copy)
    split_date: TimestampLike = SPLIT_DATE

    def path(self, name: str) -> str:
        """Return the path of the named build output."""
        return f"{self.output}/{name}"

    def stages(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the stages keyed by name, in execution order."""
        spark = self.spark
        processed = self.path("processed")
        model = self.path("model")
        detector = self.path("detector")
        labelled = self.path("labelled")
        return {
            "preprocess": lambda: preprocess(
                spark, self.landing, processed, self.path("report")
            ),
            "train": lambda: train(
                spark, processed, model, self.candidates, self.split_date
            ),
            "detect": lambda: detect(spark, processed, detector, labelled),
            "forecast": lambda: forecast(
                spark, processed, model, self.path("forecast")
            ),
        }

    def run(self) -> DataFrame:
        """Run the stages and return the ``summary``.

        An interrupted build resumes from the first incomplete stage, or from an earlier stage
        whose settings have changed. A completed build reruns from the beginning.
        """
        stages, fs = self.stages(), Files(self.spark)
        names, progress = list(stages), VersionedOutput(
            self.spark, self.path("progress")
        )
        settings = {
            "preprocess": self.landing,
            "train": f"{self.split_date} {self.candidates}",
        }
        if latest_dir := progress.latest():
            state = fs.read_json(f"{latest_dir}/stage.json")
            changed = [
                names.index(n) for n in settings if state["settings"][n] != settings[n]
            ]
            names = names[
                min([(names.index(state["finished"]) + 1) % len(names), *changed]) :
            ]
        for name in names:
            log.info("Running the %s stage.", name)
            stages[name]()
            with progress.publish() as version_dir:
                fs.write_json(
                    f"{version_dir}/stage.json",
                    {"finished": name, "settings": settings},
                )
        return self.summary()

    def summary(self) -> DataFrame:
        """Summarize the saved stage outputs per meter."""
        history = read_processed(self.spark, self.path("processed"))
        metadata = load_model_metadata(self.spark, self.path("model"))
        labelled = read_labelled(self.spark, self.path("labelled"))
        forecasts = read_forecast(self.spark, self.path("forecast"))
        reading_stats = labelled.groupBy("device_id").agg(
            count("*").alias("n_rows"),
            F.sum("energy").alias("total_energy_kwh"),
            count_if("is_anomaly").alias("n_anomalies"),
        )
        next_day_energy = forecasts.groupBy("device_id").agg(
            F.sum("predicted_energy_kwh").alias("next_day_kwh")
        )
        split = training_split(history, metadata["split_date"], stored=False)
        split_counts = split.rows.groupBy("device_id").agg(
            *(
                count_if(col("side") == subset).alias(f"n_{subset}")
                for subset in (TRAIN, TEST)
            )
        )
        return (
            reading_stats.join(split_counts, "device_id", "left")
            .join(next_day_energy, "device_id", "left")
            .fillna(0, ["n_train", "n_test"])
            .withColumn("best_model", lit(metadata["model_name"]))
            .select(*SUMMARY_COLUMNS)
        )
