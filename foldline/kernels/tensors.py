"""Convert RGB pixels to input tensors. Training, evaluation and serving all share this resize kernel."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Standard ImageNet normalization: per-channel (RGB) means and standard deviations.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


@dataclass(frozen=True)
class Preprocessing:
    """Optional pixel transforms applied after resizing: division by 255, then per-channel normalization."""

    scale_to_unit: bool = True
    normalize: bool = False
    mean: tuple[float, float, float] = IMAGENET_MEAN
    std: tuple[float, float, float] = IMAGENET_STD

    def __post_init__(self):
        if len(self.mean) != 3 or len(self.std) != 3 or min(self.std) <= 0:
            raise ValueError(
                "Preprocessing needs three means and three positive deviations."
            )

    def __call__(self, resized: np.ndarray) -> np.ndarray:
        tensor = resized / 255.0 if self.scale_to_unit else resized
        if self.normalize:
            tensor = (tensor - np.reshape(self.mean, (3, 1, 1))) / np.reshape(
                self.std, (3, 1, 1)
            )
        return tensor


class ResizeTransform(NamedTuple):
    """Linear map from the gathered pixels of same-shaped images to tensors, both flattened to one row per image."""

    down: np.ndarray
    across: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        (size, height), width = self.down.shape, self.across.shape[1]
        pixel_rows = (
            rows.reshape(-1, height, width, 3).transpose(0, 3, 1, 2).reshape(-1, width)
        )
        return (
            self.down @ (pixel_rows @ self.across.T).reshape(-1, height, size)
        ).reshape(len(rows), -1)

    def folded_into(self, weights: np.ndarray) -> np.ndarray:
        """Fuse the resize into ``weights``, returning equivalent weights that apply directly to gathered pixels."""
        (size, height), width = self.down.shape, self.across.shape[1]
        fused = (self.down.T @ weights.reshape(-1, size, size)).reshape(
            -1, size
        ) @ self.across
        return (
            fused.reshape(-1, 3, height, width)
            .transpose(0, 2, 3, 1)
            .reshape(len(weights), -1)
        )


class ImagePreprocessor:
    """Converts ``[height, width, 3]`` pixels to a ``[3, size, size]`` float64 tensor.

    Resizing is bilinear with half-pixel centers and clamped edges, without antialiasing or rounding.
    """

    def __init__(self, size: int, preprocessing: Preprocessing = Preprocessing()):
        if size < 1:
            raise ValueError(f"The picture size must be positive, not {size}.")
        self.size = size
        self.preprocessing = preprocessing
        self._axes = {}

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        return self.preprocessing(self.resized(pixels))

    def resized(self, pixels: np.ndarray) -> np.ndarray:
        """Return the resized tensor before preprocessing, with values in 0..255."""
        tensor = self.resize(self.gather(pixels).astype(np.float64), *pixels.shape[:2])
        # Floating-point error can make two interpolation weights sum to slightly more than 1.
        return np.minimum(tensor, 255.0, out=tensor)

    def gather(self, pixels: np.ndarray) -> np.ndarray:
        """Select the rows and columns needed for interpolation: at most ``2 * size`` of each, for any image size."""
        (rows, _), (columns, _) = map(self._axis, pixels.shape[:2])
        return (
            pixels
            if (len(rows), len(columns)) == pixels.shape[:2]
            else pixels[rows[:, None], columns]
        )

    def resize(
        self,
        gathered: np.ndarray,
        height: int,
        width: int,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Interpolate pixels gathered from a ``height`` by ``width`` image, preserving their float dtype."""
        row_weights, column_weights = self.resizing(height, width, gathered.dtype)
        planes = np.ascontiguousarray(
            gathered.reshape(row_weights.shape[1], -1, 3).transpose(2, 0, 1)
        )
        return np.matmul(row_weights, planes @ column_weights.T, out=out)

    def resizing(self, height: int, width: int, dtype: np.dtype) -> ResizeTransform:
        return ResizeTransform(
            *[
                self._axis(length)[1].astype(dtype, copy=False)
                for length in (height, width)
            ]
        )

    def _axis(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the source indices along one axis and their ``[size, len(indices)]`` interpolation matrix."""
        if length not in self._axes:
            centers = np.clip(
                (np.arange(self.size) + 0.5) * length / self.size - 0.5, 0, length - 1
            )
            indices = np.union1d(np.floor(centers), np.ceil(centers)).astype(np.int64)
            self._axes[length] = indices, np.maximum(
                0, 1 - abs(centers[:, None] - indices)
            )
        return self._axes[length]
