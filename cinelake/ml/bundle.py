"""Save and load classifiers as bundles of vocabulary, weights, labels and settings.

Each save creates a new versioned subdirectory of the model directory and finishes by writing a
manifest of its files and their sizes. A bundle is complete if it still matches its manifest.
Loading uses the latest complete bundle, so failed saves and incomplete copies are skipped.
"""

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cinelake.ml.classifier import Classifier, Settings
from cinelake.sources.files import Location
from cinelake.sources.tables import FULL, next_version, list_versions

MANIFEST_FILE = "manifest.json"


def save_bundle(spark: SparkSession, classifier: Classifier, model_dir: str) -> None:
    root = Location(spark, model_dir)
    bundle = root.child(f"{next_version(root)}-{FULL}")
    classifier.model.save(bundle.path)
    manifest = {
        "settings": asdict(classifier.settings),
        "losses": classifier.losses,
        "pieces": bundle.file_sizes(),
    }
    bundle.child(MANIFEST_FILE).write_text(json.dumps(manifest, indent=2))


def find_bundle(spark: SparkSession, model_dir: str) -> Location | None:
    """Return the latest complete bundle in ``model_dir``, or None if there is none."""
    root = Location(spark, model_dir)
    bundles = (root.child(name) for name in reversed(list_versions(root)))
    return next(filter(_is_complete, bundles), None)


def load_bundle(spark: SparkSession, model_dir: str) -> Classifier:
    bundle = find_bundle(spark, model_dir)
    if bundle is None:
        raise FileNotFoundError(f"No complete model bundle in {model_dir}")
    manifest = _read_manifest(bundle)
    model = PipelineModel.load(bundle.path)
    return Classifier(model, Settings(**manifest["settings"]), manifest["losses"])


def _read_manifest(bundle: Location) -> dict:
    return json.loads(bundle.child(MANIFEST_FILE).read_text())


def _is_complete(bundle: Location) -> bool:
    file_sizes = bundle.file_sizes()
    try:
        manifest = _read_manifest(bundle) if MANIFEST_FILE in file_sizes else None
    except json.JSONDecodeError:
        return False
    # A bundle saved with different Settings fields uses an incompatible feature encoding.
    is_compatible = (
        manifest is not None
        and manifest["settings"].keys() == asdict(Settings()).keys()
    )
    return is_compatible and manifest["pieces"].items() <= file_sizes.items()
