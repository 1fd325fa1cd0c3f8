"""Model serving: validate uploads, route them to deployed model versions and return top-k predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions import probabilities as P
from foldline.kernels.decoding import JPEG_SIGNATURE, PNG_SIGNATURE
from foldline.operators import inference, registry
from foldline.operators.lookup import LookupTable
from foldline.operators.pictures import is_readable, with_size_bytes
from foldline.operators.registry import CHALLENGER, CHAMPION
from foldline.session import materialize
from foldline.settings import ServingConfig

ACCEPTED_TYPES = ("image/jpeg", "image/png")
UNSUPPORTED_TYPE = "unsupported_type"
UNREADABLE = "unreadable"


def has_accepted_type() -> Column:
    return F.coalesce(F.col("content_type").isin(*ACCEPTED_TYPES), F.lit(False))


def build_requests(uploads: DataFrame, model_name: str | None = None) -> DataFrame:
    """Deduplicate uploads by ``upload_id``, add ``size_bytes`` and resolve the target model.

    Null model names fall back to ``model_name``, then to the default model. If ``model_name`` is given, uploads for
    other models are filtered out.
    """
    requests = with_size_bytes(uploads).fillna(
        {"model_name": model_name or registry.DEFAULT_MODEL}
    )
    if model_name is not None:
        requests = requests.filter(F.col("model_name") == model_name)
    return requests.dropDuplicates(["upload_id"])


def audit_content_types(uploads: DataFrame) -> DataFrame:
    """Compare declared content types with file signatures, without shuffling the binary content."""
    content = F.col("content")
    detected_type = (
        F.when(
            F.substring(content, 1, len(PNG_SIGNATURE)) == F.lit(PNG_SIGNATURE),
            "image/png",
        )
        .when(
            F.substring(content, 1, len(JPEG_SIGNATURE)) == F.lit(JPEG_SIGNATURE),
            "image/jpeg",
        )
        .when(F.length(content) == 0, "empty")
        .otherwise("other")
    )
    metadata = uploads.select(
        "upload_id",
        F.coalesce("content_type", F.lit("(none)")).alias("declared_type"),
        detected_type.alias("found_type"),
        has_accepted_type().alias("accepted"),
        F.length(content).alias("size_bytes"),
    )
    by_type = metadata.distinct().groupBy("declared_type", "found_type", "accepted")
    return by_type.agg(
        F.count("*").alias("n_uploads"), F.sum("size_bytes").alias("total_bytes")
    )


def gate(uploads: DataFrame) -> DataFrame:
    """Validate uploads and add a rejection ``reason``, which is null for readable images of an accepted type."""
    is_accepted = has_accepted_type()
    reason = F.when(~is_accepted, UNSUPPORTED_TYPE).when(
        ~is_readable(F.when(is_accepted, F.col("content"))), UNREADABLE
    )
    return uploads.withColumn("reason", reason)


def answer(
    uploads: DataFrame, deployments: DataFrame, config: ServingConfig
) -> DataFrame:
    """Classify uploads from ``build_requests`` with each deployment of their target model.

    A deployment is (model_name, served_alias, version, run_id, classes, network). Every upload appears in the
    output, with either ``predictions`` or a rejection ``reason``.
    """
    metadata_cols = [
        "upload_id",
        "received_at",
        "model_name",
        "content_type",
        "size_bytes",
    ]
    is_accepted = has_accepted_type()
    is_usable = F.col("network").isNotNull()
    uploads = materialize(
        uploads.select(
            *metadata_cols, F.when(is_accepted, F.col("content")).alias("content")
        )
    )

    models = deployments.groupBy("model_name").agg(
        F.max("version").alias("version"), F.bool_or(is_usable).alias("usable")
    )
    rejection_reason = (
        F.when(~is_accepted, UNSUPPORTED_TYPE)
        .when(F.col("version").isNull(), "no_version")
        .when(~F.col("usable"), "no_usable_model")
    )
    routed = LookupTable(models, ["model_name"]).join(
        uploads.drop("content"), ["upload_id"], "left"
    )
    validation_results = routed.select(*metadata_cols, rejection_reason.alias("reason"))

    images = uploads.filter(is_accepted)
    scored = inference.predict(
        images,
        deployments.filter(is_usable),
        ["model_name"],
        config.preprocess,
        config.providers,
    )
    logits, probs = F.col("logits"), F.col("probs")
    failure_reason = F.when(logits.isNull(), UNREADABLE).when(
        ~P.all_finite(logits), "non_finite_output"
    )
    predictions = P.labelled(
        P.top_k_class_ids(probs, config.top_k), probs, F.col("classes")
    )
    responses = scored.withColumn(
        "probs", P.to_probabilities(logits, config.output_is_logits, P.SERVING_EPSILON)
    ).select(
        *metadata_cols,
        failure_reason.alias("reason"),
        "served_alias",
        "version",
        "run_id",
        F.when(failure_reason.isNull(), predictions).alias("predictions"),
        "latency_ms",
    )
    return responses.unionByName(
        validation_results.dropna(subset="reason"), allowMissingColumns=True
    )


def get_champion_challenger_versions(history: DataFrame) -> DataFrame:
    """Return the champion and challenger versions to serve for each model where the two differ."""
    differing_models = registry.state(history).filter(
        F.col(CHAMPION) != F.col(CHALLENGER)
    )
    versions = differing_models.unpivot(
        "model_name", [CHAMPION, CHALLENGER], "served_alias", "version"
    )
    return registry.with_run_id(versions, history)


def pair_predictions(responses: DataFrame) -> DataFrame:
    """Return one row per upload classified by both champion and challenger, with each one's version and top class."""
    top_prediction = F.col("predictions")[0].withField("version", F.col("version"))
    agg_exprs = [
        F.max(F.when(F.col("served_alias") == name, top_prediction)).alias(name)
        for name in (CHAMPION, CHALLENGER)
    ]
    return (
        responses.filter(F.col("reason").isNull())
        .groupBy("model_name", "upload_id")
        .agg(*agg_exprs)
        .dropna()
    )


def compute_agreement(paired: DataFrame) -> DataFrame:
    """Count top-1 agreements between each model's champion and challenger, and compute their mean confidences."""
    version_cols = [
        F.col(name)["version"].alias(f"{name}_version")
        for name in (CHAMPION, CHALLENGER)
    ]
    agreement = paired.groupBy("model_name", *version_cols).agg(
        F.count("*").alias("n_uploads"),
        F.count_if(
            F.col("champion.class_name") == F.col("challenger.class_name")
        ).alias("n_agree"),
        F.avg("champion.prob").alias("champion_mean_prob"),
        F.avg("challenger.prob").alias("challenger_mean_prob"),
    )
    return agreement.withColumnsRenamed(
        {"champion_version": "champion", "challenger_version": "challenger"}
    )
