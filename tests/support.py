"""Helpers for building small test tables and images, and for comparing results."""

import math
import struct
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from foldline.sources.tables import SCHEMAS, arrow_schema
from tests import brute_force

# Disable partition coalescing and broadcast joins so Spark plans small tables as it would large ones.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 3, 30) + timedelta(seconds=seconds)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    pa_schema = arrow_schema(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(pa_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa_schema)


def make_df(spark, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name; missing values are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_rows(path: Path, schema: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write the given tables to ``folder`` and return its path. All other input tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_champion_challenger_tables(folder: Path) -> str:
    """Write input tables in which models a and b each have a champion (version 1) and a challenger (version 2)."""
    events = [
        (n, "ab"[n % 2], timestamp_at(n), "register", None, None, None)
        for n in range(4)
    ]
    return write_tables(folder, registry_events=events)


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. To sort reliably, rows must differ before any float column."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=lambda row: [*map(str, row)],
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    assert [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not _is_close(*pair, tolerance)
    ][:3] == []


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, expected)


def png(
    samples: np.ndarray,
    palette: np.ndarray | None = None,
    filters: tuple[int, ...] = (0, 1, 2, 3, 4),
) -> bytes:
    """Encode a ``[height, width, channels]`` byte array as a PNG, cycling through the scanline filters."""
    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    data, prev_row = bytearray(), [0] * (width * channels)
    for y, row in enumerate(samples.reshape(height, -1).tolist()):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        data.extend(
            (value - brute_force.predicted(filter_type, row, prev_row, x, channels))
            % 256
            for x, value in enumerate(row)
        )
        prev_row = row
    return make_png(width, height, colour_type, zlib.compress(data), palette=palette)


def make_png(
    width: int,
    height: int,
    colour_type: int,
    compressed: bytes,
    bits: int = 8,
    palette=None,
) -> bytes:
    """Assemble a PNG file from scanlines that are already filtered and compressed."""
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, bits, colour_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.astype(np.uint8).tobytes())]
    chunks += [(b"IDAT", compressed[:7]), (b"IDAT", compressed[7:]), (b"IEND", b"")]
    encoded_chunks = [
        len(body).to_bytes(4) + tag + body + zlib.crc32(tag + body).to_bytes(4)
        for tag, body in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def make_tinted_image(label: int, seed: int, size: int = 6) -> bytes:
    """Generate a noisy PNG whose dominant colour channel encodes its label."""
    pixels = np.random.default_rng(seed).integers(0, 120, (size, size, 3))
    pixels[:, :, label] += 120
    return png(pixels)
