"""Streaming source that maps image files in a landing directory to the ``uploads`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.text import last_segment, to_string_map

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_CONTENT_TYPE_BY_EXTENSION = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
}


def read_upload_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream files from ``input_dir``. The content type is inferred from the extension; ``model_name`` is null."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    content_types = to_string_map(
        {ext: F.lit(mime_type) for ext, mime_type in _CONTENT_TYPE_BY_EXTENSION.items()}
    )
    return reader.load(input_dir).select(
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("received_at"),
        F.lit(None).cast("string").alias("model_name"),
        last_segment("path").alias("file_name"),
        content_types[F.lower(F.substring_index("path", ".", -1))].alias(
            "content_type"
        ),
        "content",
    )
