"""Save and load a trained model with the metadata needed for scoring and evaluation.

A model directory holds numbered versions. Each contains a standard Spark ML model and a JSON
manifest, and its success marker is written last. Loading picks the latest version with a marker, so
a new model replaces the old one atomically and an interrupted save leaves the old one in service.
"""

import re
from dataclasses import asdict, dataclass

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitherm import storage
from epitherm.errors import JobError, MissingInputError
from epitherm.operators.preprocessing import Preprocessing
from epitherm.operators.scoring import OutbreakModel
from epitherm.operators.split import StratifiedSplit
from epitherm.session import run_concurrently

MANIFEST = "manifest.json"
CLASSIFIER = "classifier"
MANIFEST_KEYS = (
    "classifier_type",
    "features",
    "preprocessing",
    "threshold",
    "split",
    "source",
)

VERIFICATION_ROWS = 200

CLASSIFIER_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        classification.RandomForestClassificationModel,
        classification.DecisionTreeClassificationModel,
        classification.LogisticRegressionModel,
        classification.LinearSVCModel,
    )
}


@dataclass(frozen=True)
class Bundle:
    """A model, its outbreak threshold, and the split that identifies the held-out reports in the ``source`` table."""

    model: OutbreakModel
    threshold: float
    split: StratifiedSplit
    source: str


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in storage.list_names(spark, folder)
        if re.fullmatch(r"v\d+", name)
    )


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def get_current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    paths = (
        _version_path(folder, version)
        for version in reversed(_list_version_numbers(spark, folder))
    )
    return next((path for path in paths if storage.is_complete(spark, path)), None)


def save_bundle(spark: SparkSession, folder: str, bundle: Bundle) -> str:
    """Save the bundle as the next version in ``folder`` and return that version's path."""
    version = max(_list_version_numbers(spark, folder), default=0) + 1
    while not storage.try_claim_folder(spark, _version_path(folder, version)):
        version += 1
    path = _version_path(folder, version)
    model = bundle.model
    model.classifier.write().session(spark).save(f"{path}/{CLASSIFIER}")
    manifest = {
        "classifier_type": type(model.classifier).__name__,
        "features": model.features.jsonValue(),
        "preprocessing": model.preprocessing.to_dict(),
        "threshold": bundle.threshold,
        "split": asdict(bundle.split),
        "source": bundle.source,
    }
    storage.write_json(spark, f"{path}/{MANIFEST}", manifest)
    storage.write_text(spark, f"{path}/{storage.COMPLETE_MARKER}")
    return path


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    """Load the current version, raising ``MissingInputError`` if it is missing or incomplete."""
    path = get_current_version_path(spark, folder)
    if path is None:
        raise MissingInputError(
            f"No complete model bundle at {folder}; run the training job first"
        )
    manifest = (
        storage.read_json(spark, f"{path}/{MANIFEST}")
        if storage.exists(spark, f"{path}/{MANIFEST}")
        else {}
    )
    missing = [key for key in MANIFEST_KEYS if key not in manifest]
    if not storage.is_complete(spark, f"{path}/{CLASSIFIER}/data"):
        missing.append(CLASSIFIER)
    if missing:
        raise MissingInputError(
            f"The model bundle at {path} is incomplete; it lacks: {', '.join(missing)}"
        )

    model = OutbreakModel(
        StructType.fromJson(manifest["features"]),
        Preprocessing.from_dict(manifest["preprocessing"]),
        CLASSIFIER_TYPES[manifest["classifier_type"]].load(f"{path}/{CLASSIFIER}"),
    )
    return Bundle(
        model,
        manifest["threshold"],
        StratifiedSplit.from_dict(manifest["split"]),
        manifest["source"],
    )


def save_and_reload(
    spark: SparkSession, folder: str, bundle: Bundle, df: DataFrame
) -> Bundle:
    """Save the bundle and return the reloaded copy, verifying that both score a sample of ``df`` identically."""
    _, sample = run_concurrently(
        spark,
        lambda: save_bundle(spark, folder, bundle),
        df.limit(VERIFICATION_ROWS).toArrow,
    )
    reloaded = load_bundle(spark, folder)
    sample = spark.createDataFrame(sample, df.schema)
    if reloaded.model.score(sample).collect() != bundle.model.score(sample).collect():
        raise JobError(
            f"The model reloaded from {folder} does not score as it did before it was saved"
        )
    return reloaded
