"""Decode image bytes to RGB pixels.

Uses Pillow if it is installed on the executors. Otherwise, non-interlaced 8-bit PNGs are decoded with zlib and NumPy,
and any other complete image raises ``MissingDecoderError``, so a valid file of any size is never marked unreadable.
"""

import io
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np

from foldline.kernels.batches import BATCH_BYTES, batch_by_size, estimate_row_bytes

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# Samples per pixel for each PNG color type: grayscale, RGB, palette, grayscale with alpha, RGBA.
_CHANNELS_BY_COLOR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOR_TYPE = 3
# Images are unfiltered in batches, with height and width padded to a multiple of this value.
_FRAME = 16
# DEFLATE's maximum compression ratio. A header that implies a higher ratio is corrupt.
_MAX_COMPRESSION_RATIO = 1032


class MissingDecoderError(RuntimeError):
    """Raised when a complete image can't be decoded because its format requires Pillow."""


class _Scanlines(NamedTuple):
    filters: np.ndarray
    samples: np.ndarray
    palette: np.ndarray | None


def decode_images(contents: Iterable[bytes | None]) -> Iterator[np.ndarray | None]:
    """Yield each image as uint8 ``[height, width, 3]``, or None if it doesn't decode completely.

    Grayscale is copied to all channels, palette indices are resolved and alpha is dropped without blending.
    """
    pillow = _try_import_pillow()
    opened = (_open(content or b"", pillow) for content in contents)
    for batch in batch_by_size(
        opened,
        lambda item: estimate_row_bytes(
            item if isinstance(item, _Scanlines) else [item]
        ),
    ):
        yield from _decode_scanlines(batch)


def _open(content: bytes, pillow: ModuleType | None) -> _Scanlines | np.ndarray | None:
    try:
        # Pillow misses some truncation and checksum errors, so always validate the PNG chunks here.
        chunks = (
            _read_png_chunks(content) if content.startswith(PNG_SIGNATURE) else None
        )
        if pillow:
            return np.asarray(pillow.open(io.BytesIO(content)).convert("RGB"))
        bit_depth = content[24:25]
        interlace = content[28:29]
        if chunks and bit_depth == b"\x08" and interlace == b"\x00":
            return _decompress_png(chunks)
    except (
        KeyError,
        ValueError,
        OSError,
        SyntaxError,
        EOFError,
        struct.error,
        zlib.error,
    ):
        return None
    if image_format := "PNG" if chunks else _detect_non_png_format(content):
        raise MissingDecoderError(
            f"Install Pillow on the executors: this {image_format} file can't be decoded without it."
        )
    return None


def _try_import_pillow() -> ModuleType | None:
    try:
        from PIL import Image
    except ImportError:
        return None
    Image.MAX_IMAGE_PIXELS = None
    return Image


def _detect_non_png_format(content: bytes) -> str | None:
    """Return the non-PNG format whose signature and trailer (or declared length) match the file, if any."""
    _, _, jpeg_scan = content.partition(b"\xff\xda")
    is_complete = {
        "JPEG": content.startswith(JPEG_SIGNATURE)
        and jpeg_scan.rstrip(b"\0").endswith(b"\xff\xd9"),
        "GIF": content.startswith((b"GIF87a", b"GIF89a")) and content.endswith(b"\0;"),
        "WebP": content[8:12] == b"WEBP"
        and int.from_bytes(content[4:8], "little") == len(content) - 8,
        "BMP": content.startswith(b"BM")
        and int.from_bytes(content[2:6], "little") == len(content),
    }
    return next(
        (image_format for image_format, complete in is_complete.items() if complete),
        None,
    )


def _read_png_chunks(content: bytes) -> dict[bytes, bytearray]:
    chunks = defaultdict(bytearray)
    offset = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks[chunk_type] += content[offset + 8 : end]
        offset = end + 4
    return chunks


def _decompress_png(chunks: dict[bytes, bytearray]) -> _Scanlines | np.ndarray | None:
    """Return a small image's scanlines for batched unfiltering, or fully decode a large image strip by strip."""
    width, height, color_type = struct.unpack(">IIxBxxx", chunks[b"IHDR"])
    depth = _CHANNELS_BY_COLOR_TYPE[color_type]
    compressed = chunks[b"IDAT"]
    decompressor = zlib.decompressobj()
    stride = 1 + width * depth
    if not (width and 0 < height * stride <= _MAX_COMPRESSION_RATIO * len(compressed)):
        raise ValueError("impossible size")
    palette = (
        np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        if color_type == _PALETTE_COLOR_TYPE
        else None
    )

    def read_strip(top: int, n_rows: int, previous_row: bytes = b"") -> _Scanlines:
        is_last = top + n_rows == height
        data = decompressor.decompress(
            decompressor.unconsumed_tail if top else compressed,
            n_rows * stride + is_last,
        )
        if (
            len(data) != n_rows * stride
            or decompressor.eof != is_last
            or max(data[::stride]) > 4
        ):
            raise ValueError("damaged pixel data")
        scanlines = np.frombuffer(previous_row + data, np.uint8).reshape(-1, stride)
        return _Scanlines(
            scanlines[:, 0], scanlines[:, 1:].reshape(-1, width, depth), palette
        )

    strip_rows = max(BATCH_BYTES // stride, 1)
    if height <= strip_rows:
        return read_strip(0, height)
    samples = np.zeros((height + 1, width, depth), np.uint8)
    for top in range(0, height, strip_rows):
        strip = read_strip(
            top,
            min(strip_rows, height - top),
            previous_row=b"\0" + samples[top].tobytes(),
        )
        unfiltered = (
            _unfilter([strip], *strip.samples.shape)[0]
            if strip.filters.any()
            else strip.samples
        )
        samples[top : top + len(unfiltered)] = unfiltered
    return _to_rgb(samples[1:], palette)


def _decode_scanlines(batch: list) -> list[np.ndarray | None]:
    indices_by_shape = defaultdict(list)
    for index, item in enumerate(batch):
        if isinstance(item, _Scanlines):
            height, width, depth = item.samples.shape
            indices_by_shape[
                height + -height % _FRAME, width + -width % _FRAME, depth
            ].append(index)
    images = list(batch)
    for padded_shape, indices in indices_by_shape.items():
        for index, samples in zip(
            indices, _unfilter([batch[index] for index in indices], *padded_shape)
        ):
            images[index] = _to_rgb(samples, batch[index].palette)
    return images


def _unfilter(
    images: list[_Scanlines], height: int, width: int, depth: int
) -> list[np.ndarray]:
    """Reverse the PNG scanline filters for a batch of images.

    A pixel depends on its left, upper and upper-left neighbors, so each anti-diagonal is one vectorized step.
    """
    grid = np.zeros((height + 1, width + 1, len(images) * depth), np.int16)
    filters = np.zeros((height + 1, len(images) * depth), np.uint8)
    views = []
    for index, image in enumerate(images):
        n_rows, n_columns, _ = image.samples.shape
        channels = slice(index * depth, (index + 1) * depth)
        views.append(grid[1 : n_rows + 1, 1 : n_columns + 1, channels])
        views[-1][:] = image.samples
        filters[1 : n_rows + 1, channels] = image.filters[:, None]
    for diagonal in range(2, height + width + 1):
        y = np.arange(max(1, diagonal - width), min(height, diagonal - 1) + 1)
        x = diagonal - y
        left = grid[y, x - 1]
        up = grid[y - 1, x]
        up_left = grid[y - 1, x - 1]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, paeth)
        grid[y, x] = (
            grid[y, x] + np.choose(filters[y], (0, left, up, (left + up) >> 1, paeth))
        ) & 255
    return [view.astype(np.uint8) for view in views]


def _to_rgb(samples: np.ndarray, palette: np.ndarray | None) -> np.ndarray | None:
    if palette is not None:
        return palette[samples[:, :, 0]] if samples.max() < len(palette) else None
    height, width, depth = samples.shape
    return np.broadcast_to(samples[:, :, : 3 if depth >= 3 else 1], (height, width, 3))
