"""Decode, resize and augment the image bytes in a ``content`` column using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldline.kernels.augmentation import Augmentation, levels
from foldline.kernels.batches import batch_by_size, estimate_row_bytes
from foldline.kernels.decoding import decode_images
from foldline.kernels.packing import pack_pixels, pack_tensor
from foldline.kernels.tensors import Preprocessing, ImagePreprocessor

_PIXELS_SCHEMA = "height int, width int, pixels binary, channel_sums array<bigint>"


def is_readable(content: Column | str) -> Column:
    """Check whether the bytes can be fully decoded as an image."""

    @F.arrow_udf("boolean")
    def can_decode(contents: pa.Array) -> pa.Array:
        return pa.array(
            [pixels is not None for pixels in decode_images(contents.to_pylist())],
            pa.bool_(),
        )

    return can_decode(content)


def brightness(content: Column | str) -> Column:
    """Return the mean of all RGB values, rounded down, or null if the image is unreadable."""

    @F.arrow_udf("int")
    def compute_brightness(contents: pa.Array) -> pa.Array:
        decoded = decode_images(contents.to_pylist())
        return pa.array(
            [
                None if pixels is None else int(pixels.sum()) // pixels.size
                for pixels in decoded
            ],
            pa.int32(),
        )

    return compute_brightness(content).alias("brightness")


def extract_source_pixels(content: Column | str, size: int) -> Column:
    """Return an image's height, width and only the ``pixels`` needed to resize it to ``size``; null if unreadable."""
    preprocessor = ImagePreprocessor(size)
    result_type = pa.struct(
        {"height": pa.int32(), "width": pa.int32(), "pixels": pa.binary()}
    )

    @F.arrow_udf("height int, width int, pixels binary")
    def gather_pixels(contents: pa.Array) -> pa.Array:
        rows = (
            (
                None
                if pixels is None
                else (*pixels.shape[:2], preprocessor.gather(pixels).tobytes())
            )
            for pixels in decode_images(contents.to_pylist())
        )
        return pa.array(list(rows), result_type)

    return gather_pixels(content)


def with_content(
    images: DataFrame, corpus: DataFrame, columns: Sequence[str] = ("content",)
) -> DataFrame:
    """Left join each image's bytes, or other ``columns``, from the corpus. Unmatched files get nulls."""
    # Hash the path when file_id is null, so those rows are not all shuffled to one partition.
    join_key = F.coalesce("file_id", F.xxhash64("dataset", "rel_path"))
    files = corpus.select(F.col("file_id").alias("_place"), *columns)
    return images.join(
        files, (join_key == F.col("_place")) & F.col("file_id").isNotNull(), "left"
    ).drop("_place")


def with_size_bytes(images: DataFrame) -> DataFrame:
    return images.withColumn("size_bytes", F.length("content").cast("bigint"))


def picture_seed(seed: int) -> Column:
    """Derive a deterministic per-image seed from ``seed``, the dataset and the image path."""
    return F.xxhash64(F.lit(seed), "dataset", "rel_path").alias("picture_seed")


def decode_image_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with RGB ``pixels`` (bytes in HWC order), image dimensions and channel sums."""

    def build_rows(pixels: np.ndarray, _: dict) -> Iterable[dict]:
        height, width, _ = pixels.shape
        yield {
            "height": height,
            "width": width,
            "pixels": pixels.tobytes(),
            "channel_sums": pixels.sum(axis=(0, 1), dtype=np.int64),
            "top_left": pixels[0, 0].tolist(),
        }

    return _map_images(files, build_rows, f"{_PIXELS_SCHEMA}, top_left array<int>")


def to_tensors(
    files: DataFrame, size: int, preprocessing: Preprocessing = Preprocessing()
) -> DataFrame:
    """Replace ``content`` with the input tensor, per-channel statistics and a position-weighted checksum.

    ``tensor`` is packed losslessly; ``packing.unpack_tensor`` returns its float32 values in CHW order.
    """
    preprocessor = ImagePreprocessor(size)
    positions = np.arange(1.0, 3 * size * size + 1)

    def build_rows(pixels: np.ndarray, _: dict) -> Iterable[dict]:
        resized = preprocessor.resized(pixels)
        channels = preprocessing(resized).reshape(3, -1)
        yield {
            "shape": (3, size, size),
            "tensor": pack_tensor(resized, preprocessing),
            "channel_min": channels.min(axis=1),
            "channel_mean": channels.mean(axis=1),
            "channel_max": channels.max(axis=1),
            "weighted_sum": channels.ravel() @ positions,
        }

    stats_ddl = "channel_min array<double>, channel_mean array<double>, channel_max array<double>"
    return _map_images(
        files,
        build_rows,
        f"shape array<int>, tensor binary, {stats_ddl}, weighted_sum double",
    )


def features(files: DataFrame, size: int) -> DataFrame:
    """Replace ``content`` with a small tensor, flattened to a zero-centered array of doubles for Spark ML."""
    preprocessor = ImagePreprocessor(size)

    def build_rows(pixels: np.ndarray, _: dict) -> Iterable[dict]:
        yield {"features": preprocessor(pixels).ravel() - 0.5}

    return _map_images(files, build_rows, "features array<double>")


def augment_images(images: DataFrame, size: int, epochs: int, seed: int) -> DataFrame:
    """Return the augmented training input for each readable image and epoch.

    ``pixels`` are packed losslessly; ``packing.unpack_pixels`` returns their bytes in HWC order.
    """
    preprocessor = ImagePreprocessor(size)

    def build_rows(pixels: np.ndarray, row: dict) -> Iterable[dict]:
        tensor = preprocessor(pixels)
        for epoch in range(epochs):
            augmentation = Augmentation.drawn(row["picture_seed"], epoch)
            augmented = levels(augmentation(tensor))
            pixel_fields = {
                "pixels": pack_pixels(augmented),
                "channel_sums": augmented.sum((1, 2), np.int64),
            }
            yield {
                "epoch": epoch,
                **augmentation._asdict(),
                "height": size,
                "width": size,
                **pixel_fields,
            }

    augmentation_ddl = "epoch int, change string, strength int, magnitude double"
    augmented_df = _map_images(
        images.select("*", picture_seed(seed)),
        build_rows,
        f"{augmentation_ddl}, {_PIXELS_SCHEMA}",
    )
    return augmented_df.where("readable").drop("readable", "picture_seed")


def _map_images(
    files: DataFrame,
    build_rows: Callable[[np.ndarray, dict], Iterable[dict]],
    added_ddl: str,
) -> DataFrame:
    """Flat-map ``build_rows`` over the decoded images, replacing ``content`` with the columns it produces.

    An unreadable file yields a single row with ``readable`` set to false and nulls in the other added columns.
    """
    added_schema = StructType.fromDDL(f"readable boolean, {added_ddl}")
    arrow_schema = to_arrow_schema(added_schema)

    def iter_indexed_rows(
        contents: list, rows: list[dict]
    ) -> Iterator[tuple[int, dict]]:
        for index, pixels in enumerate(decode_images(contents)):
            for columns in [{}] if pixels is None else build_rows(pixels, rows[index]):
                yield index, columns | {"readable": pixels is not None}

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["content"])
            indexed_rows = iter_indexed_rows(
                batch["content"].to_pylist(), passthrough.to_pylist()
            )
            for chunk in batch_by_size(
                indexed_rows, lambda item: estimate_row_bytes(item[1].values())
            ):
                indices, rows = zip(*chunk)
                added = pa.RecordBatch.from_pylist(rows, arrow_schema)
                columns = passthrough.take(list(indices)).columns + added.columns
                yield pa.record_batch(
                    columns, names=passthrough.column_names + added.column_names
                )

    return files.mapInArrow(
        transform_batches, StructType([*files.drop("content").schema, *added_schema])
    )
