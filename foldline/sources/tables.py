"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Generated file and event ids start here to avoid collisions with future ids in the input tables.
FIRST_GENERATED_ID = 10**18

LAYERS_TYPE = "array<struct<weights: array<float>, bias: array<float>>>"
GRID_CONFIG_TYPE = (
    "struct<batch_size: int, num_epochs: int, image_size: int, learning_rates: array<double>, "
    "hidden_units: array<int>, architectures: array<string>, random_state: int>"
)

SCHEMAS = {
    "corpus_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
    "dataset_files": "dataset string, rel_path string, file_id bigint",
    "class_lists": "dataset string, body string",
    "experiments": (
        f"experiment_id bigint, experiment_name string, dataset string, created_at timestamp_ntz, "
        f"config {GRID_CONFIG_TYPE}"
    ),
    "runs": (
        "run_id string, experiment_id bigint, run_name string, status string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, tags map<string, string>, params map<string, string>"
    ),
    "run_metrics": (
        "run_id string, experiment_id bigint, metric string, step bigint, logged_at timestamp_ntz, "
        "metric_value double"
    ),
    "eval_logits": "run_id string, split string, file_id bigint, label int, logits array<float>",
    # Tables containing only dense networks may omit conv_layers, which is then read as null.
    "saved_models": f"run_id string, image_size int, conv_layers {LAYERS_TYPE}, layers {LAYERS_TYPE}",
    "run_artifacts": "run_id string, rel_path string, size_bytes bigint, content binary",
    "loose_models": "run_id string, rel_path string, content binary",
    "registry_events": (
        "event_id bigint, model_name string, occurred_at timestamp_ntz, op string, run_id string, "
        "keep_prev boolean, clear_challenger boolean"
    ),
    "uploads": (
        "upload_id bigint, received_at timestamp_ntz, model_name string, file_name string, "
        "content_type string, content binary"
    ),
    "prediction_log": (
        "request_id string, served_at timestamp_ntz, model_name string, served_alias string, "
        "model_version string, predictions array<struct<class_id: int, class_name: string, prob: double>>, "
        "latency_ms double"
    ),
}


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
