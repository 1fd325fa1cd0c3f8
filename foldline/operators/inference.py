"""Distributed batch inference of many networks over many images.

Networks and images are matched on a join key, such as dataset or model name, and either side may be very
large for a single key. Each key's images are therefore split into *tiles* and its networks into *bundles*, and
one task scores one (tile, bundle) pair. Networks are never broadcast, and a tile is decoded once per bundle.
"""

import time
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from foldline.kernels import predictors
from foldline.kernels.batches import batch_by_size, estimate_row_bytes
from foldline.kernels.decoding import decode_images
from foldline.kernels.tensors import Preprocessing, ImagePreprocessor
from foldline.operators.lookup import LookupTable
from foldline.session import choose_num_partitions

IMAGES_PER_TILE = 512
NETWORKS_PER_BUNDLE = 64
# Target size in bytes of a tile or bundle, applied in addition to the row counts above.
_FULL_BYTES = 64 << 20
# Placeholder for unreadable images; their logits are masked afterwards.
_BLANK_IMAGE = np.zeros((1, 1, 3), np.uint8)


def predict(
    images: DataFrame,
    networks: DataFrame,
    on: Sequence[str],
    preprocessing: Preprocessing = Preprocessing(),
    providers: Sequence[str] = predictors.CPU_PROVIDERS,
    images_per_tile: int = IMAGES_PER_TILE,
    networks_per_bundle: int = NETWORKS_PER_BUNDLE,
) -> DataFrame:
    """Run each ``network`` (saved layers or ONNX bytes) on every image with the same join key.

    ``images`` must have ``content`` and ``size_bytes`` columns. Both inputs are read twice, first to compute
    their sizes. The result has their non-payload columns, plus ``logits`` (null for an unreadable image) and
    ``latency_ms`` (the task's elapsed time averaged over its rows).
    """
    on = list(on)

    def estimate_bucket_counts(
        df: DataFrame, row_bytes: Column, max_rows: int, output_col: str
    ) -> DataFrame:
        bucket_fraction = F.greatest(row_bytes / _FULL_BYTES, F.lit(1 / max_rows))
        return df.groupBy(*on).agg(F.sum(bucket_fraction).alias(output_col))

    tile_counts = estimate_bucket_counts(
        images, F.col("size_bytes"), images_per_tile, "tiles"
    )
    bundle_counts = estimate_bucket_counts(
        networks, _estimate_network_bytes(networks), networks_per_bundle, "bundles"
    )
    grid = LookupTable(tile_counts.join(bundle_counts, on), on)
    cell_keys = [*on, "tile", "bundle"]
    estimated_cells = grid.table.agg(F.sum(F.col("tiles") * F.ceil("bundles"))).first()[
        0
    ]
    n_partitions = choose_num_partitions(images.sparkSession, estimated_cells or 0)

    def group_by_cell(
        df: DataFrame, payload_col: str, bucket_col: str, replica_col: str
    ) -> GroupedData:
        id_cols = [name for name in df.columns if name != payload_col]
        replicated = grid.join(df, id_cols).select(
            *[F.col(name).alias(name) for name in df.columns],
            F.pmod(F.xxhash64(*id_cols), F.ceil(f"{bucket_col}s")).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.ceil(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )
        # Rows may be small but are expensive to score, so their partitions must not be coalesced by size.
        return replicated.repartition(n_partitions, *cell_keys).groupBy(*cell_keys)

    image_schema = images.drop("content").schema
    network_schema = networks.drop("network", *on).schema
    schema = StructType(
        [
            *image_schema,
            *network_schema,
            *StructType.fromDDL("logits array<double>, latency_ms double"),
        ]
    )
    score = partial(
        _score_cell,
        image_schema.names,
        network_schema.names,
        preprocessing,
        tuple(providers),
    )
    cells = group_by_cell(images, "content", "tile", "bundle").cogroup(
        group_by_cell(networks, "network", "bundle", "tile")
    )
    return cells.applyInArrow(lambda tile, bundle: score(tile, bundle), schema)


def _estimate_network_bytes(networks: DataFrame) -> Column:
    if networks.schema["network"].dataType == BinaryType():
        return F.length("network")
    layers = F.concat(F.coalesce("network.conv_layers", F.array()), "network.layers")
    return F.aggregate(
        layers, F.lit(0.0), lambda acc, layer: acc + 4.0 * F.size(layer["weights"])
    )


def _score_cell(
    of_picture: list[str],
    of_network: list[str],
    preprocessing: Preprocessing,
    providers: tuple[str, ...],
    tile: pa.Table,
    bundle: pa.Table,
) -> pa.Table:
    start_time = time.perf_counter()
    loaded_predictors = [
        predictors.load(network, providers) for network in bundle["network"]
    ]
    preprocessors = [
        ImagePreprocessor(size, preprocessing)
        for size in {predictor.image_size for predictor in loaded_predictors}
    ]
    readable = []
    outputs = [[] for _ in loaded_predictors]

    def iter_inputs() -> Iterator[dict[int, np.ndarray]]:
        for pixels in decode_images(tile["content"].to_pylist()):
            readable.append(pixels is not None)
            yield {
                preprocessor.size: preprocessor(
                    _BLANK_IMAGE if pixels is None else pixels
                )
                for preprocessor in preprocessors
            }

    for batch in batch_by_size(
        iter_inputs(), lambda by_size: estimate_row_bytes(by_size.values())
    ):
        tensors = {
            size: np.stack([by_size[size] for by_size in batch]) for size in batch[0]
        }
        for predictor, chunks in zip(loaded_predictors, outputs):
            chunks.append(predictor.logits(tensors[predictor.image_size]))
    logits = [
        _matrix_to_list_array(np.concatenate(chunks), np.array(readable))
        for chunks in outputs
        if chunks
    ]
    network_indices, image_indices = np.indices((len(bundle), len(tile))).reshape(2, -1)
    latency_ms = (time.perf_counter() - start_time) * 1000 / max(1, len(image_indices))
    columns = [
        *tile.select(of_picture).take(image_indices).columns,
        *bundle.select(of_network).take(network_indices).columns,
        pa.chunked_array(logits, pa.list_(pa.float64())),
        pa.array(np.full(len(image_indices), round(latency_ms, 2))),
    ]
    return pa.table(
        columns, names=[*of_picture, *of_network, "logits", "latency_ms"]
    ).combine_chunks()


def _matrix_to_list_array(matrix: np.ndarray, valid: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid))
