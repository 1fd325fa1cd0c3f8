import math
import sys
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pytest

from foldline.kernels import decoding
from foldline.kernels.decoding import MissingDecoderError, decode_images
from foldline.kernels.predictors import get_onnx_error, load_onnx_predictor
from foldline.kernels.tensors import Preprocessing, ImagePreprocessor
from foldline.operators.artifacts import MODEL_FILE
from tests import brute_force
from tests.support import load, png, make_png

# Minimal 1x1 greyscale JPEG: a quantisation table, the frame header, two single-code Huffman tables, and the scan.
JPEG = bytes.fromhex(
    f"ffd8 ffdb004300{'01' * 64} ffc0000b080001000101011100 ffc400140001{'00' * 16} ffc400141001{'00' * 16}"
    "ffda0008010100003f00 3f ffd9"
)
PNG_16_BITS = make_png(1, 1, 0, zlib.compress(b"\0\x80\0"), bits=16)


@pytest.fixture
def chance():
    return np.random.default_rng(0)


def test_png_round_trips_for_every_colour_type_and_filter(chance):
    palette = chance.integers(0, 256, (256, 3))
    files = []
    expected = []
    for size in [(1, 1), (5, 17), (16, 16), (40, 3)]:
        for filters in [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)]:
            for channels in (1, 2, 3, 4):
                samples = chance.integers(0, 256, (*size, channels))
                files += [
                    png(samples, filters=filters),
                    png(samples[:, :, :1], palette, filters),
                ]
                expected += [
                    samples[:, :, [0, 1, 2] if channels > 2 else [0, 0, 0]],
                    palette[samples[:, :, 0]],
                ]
    for pixels, expected_pixels in zip(decode_images(files), expected, strict=True):
        assert np.array_equal(pixels, expected_pixels)


def test_truncated_or_corrupt_files_decode_to_none(chance):
    # Synthetic corruption: truncate at every offset, and flip one bit in each byte in turn.
    valid_png = png(chance.integers(0, 256, (3, 3, 3)))
    corrupt_files = [valid_png[:length] for length in range(len(valid_png))]
    corrupt_files += [
        valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    corrupt_files += [None, png(np.full((2, 2, 1), 9), palette=np.zeros((9, 3)))]
    assert all(pixels is None for pixels in decode_images(corrupt_files))


def test_uses_pillow_without_pixel_limit_when_available(chance, monkeypatch):
    photo, thumbnail = chance.integers(0, 256, (2, 4, 4, 3), np.uint8)

    # Stub Pillow to return the same photo for every file except the truncated JPEG.
    def fake_open(file):
        if file.read() == JPEG[:-2]:
            raise OSError("cut")
        return SimpleNamespace(convert={"RGB": photo}.get)

    pillow_stub = SimpleNamespace(open=fake_open, MAX_IMAGE_PIXELS=1)
    monkeypatch.setitem(sys.modules, "PIL", SimpleNamespace(Image=pillow_stub))
    *decoded, bad_jpeg, bad_png = decode_images(
        [JPEG, PNG_16_BITS, png(thumbnail), JPEG[:-2], png(thumbnail)[:-1]]
    )
    assert (
        all(np.array_equal(pixels, photo) for pixels in decoded)
        and bad_jpeg is bad_png is None
    )
    assert pillow_stub.MAX_IMAGE_PIXELS is None


@pytest.mark.parametrize("content", [JPEG, PNG_16_BITS], ids=["jpeg", "png"])
def test_missing_pillow_raises_for_valid_image_and_yields_none_for_truncated(
    monkeypatch, content
):
    monkeypatch.setitem(sys.modules, "PIL", None)
    with pytest.raises(MissingDecoderError, match="Install Pillow"):
        list(decode_images([content]))
    assert all(
        pixels is None
        for pixels in decode_images(content[:length] for length in range(len(content)))
    )


@pytest.mark.parametrize("strip_bytes", [1, 100])
def test_decoding_in_strips_reconstructs_image_for_every_filter(
    chance, monkeypatch, strip_bytes
):
    monkeypatch.setattr(decoding, "BATCH_BYTES", strip_bytes)
    for samples in (chance.integers(0, 256, (23, 7, 4)), np.zeros((23, 7, 4), int)):
        assert np.array_equal(next(decode_images([png(samples)])), samples[:, :, :3])


def test_resizing_large_image_keeps_peak_memory_near_image_size(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    size, compressor = 15_000, zlib.compressobj(1)
    rows = [
        compressor.compress(b"\0" + bytes([255 * (y >= size // 2)]) * size)
        for y in range(size)
    ]
    tracemalloc.start()
    tensor = ImagePreprocessor(2)(
        next(
            decode_images(
                [make_png(size, size, 0, b"".join(rows) + compressor.flush())]
            )
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tensor.tolist() == [[[0, 0], [1, 1]]] * 3 and peak_bytes < 1.25 * size**2


@pytest.mark.parametrize(
    ("shape", "size"), [((1, 1), 4), ((9, 14), 64), ((70, 33), 6), ((8, 8), 8)]
)
def test_resizing_is_bilinear(chance, shape, size):
    pixels = chance.integers(0, 256, (*shape, 3))
    assert np.allclose(
        ImagePreprocessor(size)(pixels),
        brute_force.tensor(png(pixels), size),
        rtol=0,
        atol=1e-12,
    )
    assert ImagePreprocessor(size)(np.full((*shape, 3), 255)).max() <= 1


def test_scaling_and_normalisation_are_optional():
    red = np.full((2, 2, 3), (255, 0, 0))
    assert ImagePreprocessor(1, Preprocessing(scale_to_unit=False))(
        red
    ).ravel().tolist() == [255, 0, 0]
    preprocessing = Preprocessing(normalize=True, mean=(0.5,) * 3, std=(0.5,) * 3)
    assert ImagePreprocessor(1, preprocessing)(red).ravel().tolist() == [1, -1, -1]


def test_onnx_runtime_logits_match_saved_weights(chance, small_data):
    artifacts = load(small_data, "run_artifacts")
    onnx_files = {
        row["run_id"]: row["content"]
        for row in artifacts
        if row["rel_path"] == MODEL_FILE
    }
    valid_models = [
        model
        for model in load(small_data, "saved_models")
        if brute_force.is_sound(model)
    ]
    model = next(
        model
        for model in valid_models
        if not get_onnx_error(onnx_files.get(model["run_id"]) or b"")
    )
    onnx_bytes = onnx_files[model["run_id"]]
    image = png(chance.integers(0, 256, (5, 5, 3)))
    size, predict = load_onnx_predictor(onnx_bytes)
    actual = predict(np.reshape(brute_force.tensor(image, size), (1, 3, size, size)))
    assert size == model["image_size"] and np.allclose(
        actual, brute_force.logits(model, image), rtol=1e-4, atol=1e-5
    )
    assert get_onnx_error(onnx_bytes[:-9]) and get_onnx_error(b"")
