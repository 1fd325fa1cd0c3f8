"""Load the served versions of registered models and run batch or streaming inference on uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators import artifacts, models, registry, serving
from foldline.session import materialize
from foldline.settings import ServingConfig
from foldline.stores.predictions import UploadOutcomes, to_responses
from foldline.stores.registry import read_history
from foldline.workspace import Workspace

DEFAULT_CONFIG = ServingConfig(image_size=64)


def load_served_versions(workspace: Workspace, config: ServingConfig) -> DataFrame:
    history = read_history(workspace, config.model_registry_name)
    return materialize(
        registry.resolve_served_versions(
            history, config.preferred_alias, config.fallback_alias
        )
    )


def load_models(
    workspace: Workspace, versions: DataFrame, config: ServingConfig
) -> DataFrame:
    """Join each version to its class names and network. The network is null if it is missing or unusable."""
    run_artifacts = workspace.read("run_artifacts", optional=True)
    if config.runtime == "ort":
        exported_networks = materialize(
            artifacts.load_exported_networks(versions, run_artifacts)
        )
        workspace.report(
            "unusable_model_files",
            exported_networks.dropna(subset="fault").select("run_id", "fault"),
        )
        networks = exported_networks.filter(F.col("fault").isNull()).drop("fault")
    else:
        networks = models.with_network(
            workspace.read("saved_models").join(versions, "run_id", "left_semi")
        )
    return materialize(
        artifacts.with_labels(versions, run_artifacts).join(networks, "run_id", "left")
    )


class Server:
    """Scores uploads with registered models. Aliases are resolved to versions once, at construction."""

    def __init__(self, workspace: Workspace, config: ServingConfig = DEFAULT_CONFIG):
        self.config = config.with_overrides()
        self.deployments = load_models(
            workspace, load_served_versions(workspace, self.config), self.config
        )
        self.outcomes = UploadOutcomes.of_serving(workspace)

    def answer(self, uploads: DataFrame) -> DataFrame:
        """Classify uploads without storing the results."""
        return serving.answer(
            serving.build_requests(uploads, self.config.model_registry_name),
            self.deployments,
            self.config,
        )

    def handle(self, uploads: DataFrame) -> None:
        """Store a response or a rejection for each unprocessed upload."""
        pending_requests = self.outcomes.undecided(
            serving.build_requests(uploads, self.config.model_registry_name)
        )
        self.outcomes.record(
            to_responses(
                serving.answer(pending_requests, self.deployments, self.config)
            )
        )

    def logged_predictions(self) -> DataFrame:
        """Return one row per stored response and predicted class, with its 1-based position."""
        exploded = self.outcomes.passed.read().select(
            "*", F.posexplode("predictions").alias("index", "entry")
        )
        position = (F.col("index") + 1).alias("position")
        return exploded.select(
            "upload_id", position, "served_alias", "model_version", "entry.*"
        )
