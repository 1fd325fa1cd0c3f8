"""Run artifacts: the exported model and its class label files."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.text import split_and_strip_lines, try_decode_utf8
from foldline.kernels.predictors import get_onnx_error

EXPORT_FOLDER = "onnx_model"
EXPORT_MARKER = f"{EXPORT_FOLDER}/MLmodel"
MODEL_FILE = f"{EXPORT_FOLDER}/model.onnx"
LABELS_JSON = f"{EXPORT_FOLDER}/labels.json"
LABELS_TEXT = f"{EXPORT_FOLDER}/labels.txt"


def to_artifact_rows(df: DataFrame, rel_path: str, content: Column) -> DataFrame:
    """Build one ``run_artifacts`` row per run, with the given path and content."""
    return _with_size_bytes(
        df.select(
            "run_id",
            F.lit(rel_path).alias("rel_path"),
            content.cast("binary").alias("content"),
        )
    )


def _with_size_bytes(files: DataFrame) -> DataFrame:
    return files.select(
        "run_id",
        "rel_path",
        F.length("content").cast("bigint").alias("size_bytes"),
        "content",
    )


def with_model_source(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Add each run's file count, total size and the source of its serving model.

    ``decision`` is ``reuse`` if an export exists, ``relog`` if only a standalone ONNX file does, or else ``export``.
    """
    rel_path = F.col("rel_path")
    artifact_stats = artifacts.groupBy("run_id").agg(
        F.count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.bool_or(rel_path == EXPORT_MARKER).alias("exported"),
        F.min(F.when(rel_path.endswith(".onnx"), rel_path)).alias("loose_file"),
    )
    is_exported = F.col("exported")
    onnx_path = F.col("loose_file")
    return runs.join(artifact_stats, "run_id", "left").select(
        *runs.columns,
        F.zeroifnull("n_files").alias("n_files"),
        F.zeroifnull("total_bytes").alias("total_bytes"),
        F.when(is_exported, "reuse")
        .when(onnx_path.isNotNull(), "relog")
        .otherwise("export")
        .alias("decision"),
        F.when(is_exported, EXPORT_FOLDER).otherwise(onnx_path).alias("source_path"),
    )


def find_unexported_runs(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    return runs.join(
        artifacts.filter(F.col("rel_path") == EXPORT_MARKER), "run_id", "left_anti"
    )


def build_label_artifacts(run_classes: DataFrame) -> DataFrame:
    """Build a ``labels.json`` artifact for each (run_id, classes) row with at least one class name."""
    return to_artifact_rows(
        run_classes.filter(F.size("classes") > 0),
        LABELS_JSON,
        F.to_json(F.struct("classes")),
    )


def labels(artifacts: DataFrame) -> DataFrame:
    """Return (run_id, source, classes) per export from its JSON file, falling back to the text file, then to empty."""

    @F.arrow_udf("array<string>")
    def parse_json(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_class_names(text) for text in documents.to_pylist()],
            pa.list_(pa.string()),
        )

    def read_text(rel_path: str) -> Column:
        return F.max(
            F.when(F.col("rel_path") == rel_path, try_decode_utf8(F.col("content")))
        )

    exported = artifacts.filter(F.col("rel_path").startswith(f"{EXPORT_FOLDER}/"))
    texts = exported.groupBy("run_id").agg(
        read_text(LABELS_JSON).alias("json"), read_text(LABELS_TEXT).alias("txt")
    )
    parsed = texts.withColumns(
        {
            "json": parse_json("json"),
            "txt": F.array_remove(split_and_strip_lines(F.col("txt")), ""),
        }
    )
    source = (
        F.when(F.col("json").isNotNull(), "json")
        .when(F.col("txt").isNotNull(), "txt")
        .otherwise("none")
    )
    return parsed.select(
        "run_id",
        source.alias("source"),
        F.coalesce("json", "txt", F.array()).alias("classes"),
    )


def with_labels(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Add ``classes``, which is empty for runs without class names. Only the given runs' files are parsed."""
    run_classes = labels(artifacts.join(runs, "run_id", "left_semi")).drop("source")
    return runs.join(run_classes, "run_id", "left").withColumn(
        "classes", F.coalesce("classes", F.array())
    )


def _parse_class_names(text: str | None) -> list[str] | None:
    """Parse class names from JSON, returning None for an invalid document so that the caller can fall back.

    Parsing is done in Python because Spark's JSON reader accepts malformed documents.
    """

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def to_class_name(element: object) -> str:
        name = (
            element
            if isinstance(element, str)
            else json.dumps(element, separators=(",", ":"), ensure_ascii=False)
        )
        return name.encode().decode()

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
        elements = document.get("classes") if isinstance(document, dict) else document
        return (
            [to_class_name(element) for element in elements]
            if isinstance(elements, list)
            else None
        )
    except (ValueError, RecursionError):
        return None


def load_unexported_models(
    sources: DataFrame, artifacts: DataFrame, standalone_models: DataFrame
) -> DataFrame:
    """Return the runs that ``with_model_source`` marked ``relog``, with their model bytes as ``network``.

    The bytes come from ``standalone_models``, falling back to ``artifacts``. Runs with no bytes in either are dropped.
    """
    relog_runs = sources.filter(F.col("decision") == "relog")
    for name, files in (
        ("kept", standalone_models),
        ("logged", artifacts.filter(F.col("rel_path").endswith(".onnx"))),
    ):
        contents = files.select(
            "run_id",
            F.col("rel_path").alias("source_path"),
            F.col("content").alias(name),
        )
        relog_runs = relog_runs.join(
            contents.dropna(), ["run_id", "source_path"], "left"
        )
    return relog_runs.select(
        *sources.columns, F.coalesce("kept", "logged").alias("network")
    ).dropna(subset="network")


def build_export_artifacts(onnx_models: DataFrame) -> DataFrame:
    """Build each run's export artifacts: the model file and the ``MLmodel`` marker that describes it."""
    marker = F.format_string("run_id: %s\nmodel_file: model.onnx\n", "run_id").cast(
        "binary"
    )
    content_by_path = F.create_map(
        F.lit(MODEL_FILE), F.col("network"), F.lit(EXPORT_MARKER), marker
    )
    return _with_size_bytes(
        onnx_models.select(
            "run_id", F.explode(content_by_path).alias("rel_path", "content")
        )
    )


def load_exported_networks(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return (run_id, network, fault) for each distinct run: its ONNX bytes and the validation error, if any."""

    @F.arrow_udf("string")
    def validate_models(contents: pa.Array) -> pa.Array:
        errors = [
            get_onnx_error(content.as_py()) if content.is_valid else "no model file"
            for content in contents
        ]
        return pa.array(errors, pa.string())

    model_files = artifacts.filter(F.col("rel_path") == MODEL_FILE).select(
        "run_id", F.col("content").alias("network")
    )
    run_ids = runs.select("run_id").dropna().distinct()
    return run_ids.join(model_files, "run_id", "left").withColumn(
        "fault", validate_models("network")
    )
