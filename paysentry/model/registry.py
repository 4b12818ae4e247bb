"""File-based model registry, the only interface between the training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.model.logistic import FraudModel
from paysentry.sources.tables import SnapshotTable


class ModelFolder:
    """Versioned model store. Saving replaces the current model atomically, even during scoring.

    Earlier models are retained as numbered versions. To roll back, load one and save it again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._models = SnapshotTable(spark, f"{path}/terms", keep=None)
        self._reports = SnapshotTable(spark, f"{path}/reports", keep=None)
        self._loaded: dict[int, FraudModel] = {}

    def save(self, model: FraudModel) -> int:
        """Save `model` as the current model and return its version."""
        self._models.replace(model.terms.withColumn("model_name", F.lit(model.name)))
        return self.current_version()

    def current_version(self) -> int:
        """Return the version of the most recently saved model."""
        version = self._models.latest_version()
        if version is None:
            raise FileNotFoundError(
                f"no model has been saved in {self._models.folder.path}"
            )
        return version

    def load(self, version: int | None = None) -> FraudModel:
        """Load a model version, by default the current one. The last loaded version is cached."""
        version = version or self.current_version()
        if version not in self._loaded:
            terms_df = self._models.read(version)
            self._loaded = {
                version: FraudModel(terms_df.select("model_name").first()[0], terms_df)
            }
        return self._loaded[version]

    def save_report(self, version: int, report_df: DataFrame) -> DataFrame:
        """Save a model version's evaluation report and return it as read back from storage."""
        return self._reports.replace(report_df, version)
