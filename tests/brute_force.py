"""Brute-force reference implementations that share no code with the library."""

import json
import math
import re
import struct
import zlib
from collections import defaultdict
from functools import cache

import numpy as np

_IMAGE_PATH_PATTERN = re.compile(
    r"(?:(fold[^/]*)/)?(train|val|test)/([^/]+)/.*\.(?i:jpg|jpeg|png)", re.DOTALL
)


def predicted(
    filter_type: int, scanline: list[int], prev_scanline: list[int], x: int, depth: int
) -> int:
    """Return the PNG filter's predictor for byte ``x`` of a scanline."""
    left = scanline[x - depth] if x >= depth else 0
    up = prev_scanline[x]
    upper_left = prev_scanline[x - depth] if x >= depth else 0
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


@cache
def pixels(content: bytes | None) -> np.ndarray | None:
    if not content or not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    chunks, offset = defaultdict(bytes), 8
    while offset < len(content):
        length = int.from_bytes(content[offset : offset + 4])
        chunks[content[offset + 4 : offset + 8]] += content[
            offset + 8 : offset + 8 + length
        ]
        offset += length + 12
    width, height, _, color_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    data = zlib.decompress(chunks[b"IDAT"])
    stride = len(data) // height
    depth = (stride - 1) // width
    scanlines = [[0] * (stride - 1)]
    for start in range(0, len(data), stride):
        scanline = []
        for x, value in enumerate(data[start + 1 : start + stride]):
            scanline.append(
                (value + predicted(data[start], scanline, scanlines[-1], x, depth))
                % 256
            )
        scanlines.append(scanline)
    samples = np.array(scanlines[1:]).reshape(height, width, depth)
    if color_type == 3:
        return np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[samples[:, :, 0]]
    return samples[:, :, [0, 1, 2] if depth >= 3 else [0, 0, 0]]


def readable(row: dict) -> bool:
    return pixels(row["content"]) is not None


def valid_uploads(uploads) -> list[dict]:
    accepted = {
        row["upload_id"]: row
        for row in uploads
        if row["content_type"] in ("image/png", "image/jpeg")
    }
    return [
        row | {"model_name": row["model_name"] or "best_model"}
        for row in accepted.values()
        if readable(row)
    ]


@cache
def tensor(content: bytes, size: int) -> np.ndarray:
    def resize_rows(rows: np.ndarray) -> np.ndarray:
        result = []
        for index in range(size):
            position = min(
                max((index + 0.5) * len(rows) / size - 0.5, 0), len(rows) - 1
            )
            low = math.floor(position)
            high = math.ceil(position)
            result.append(rows[low] + (position - low) * (rows[high] - rows[low]))
        return np.array(result)

    return (
        resize_rows(resize_rows(pixels(content)).swapaxes(0, 1)).transpose(2, 1, 0)
        / 255
    )


def softmax(logits, epsilon: float = 0.0) -> list[float]:
    exponentials = [math.exp(logit - max(logits)) for logit in logits]
    return [value / (sum(exponentials) + epsilon) for value in exponentials]


def is_sound(model: dict) -> bool:
    n_inputs = 3 * model["image_size"] ** 2
    for layer in model["layers"]:
        weights, bias = (
            (layer or {}).get(name) or [None] for name in ("weights", "bias")
        )
        if (
            len(weights) != n_inputs * len(bias)
            or not np.isfinite(np.array(weights + bias, float)).all()
        ):
            return False
        n_inputs = len(bias)
    return model["image_size"] > 0 and len(model["layers"]) > 0


def logits(model: dict, content: bytes) -> list[float]:
    activations = tensor(content, model["image_size"]).ravel()
    for layer_index, layer in enumerate(model["layers"]):
        weights = np.reshape(layer["weights"], (len(layer["bias"]), -1))
        activations = (
            weights @ (np.maximum(activations, 0) if layer_index else activations)
            + layer["bias"]
        )
    return activations.tolist()


def auc(positives: list[float], negatives: list[float]) -> float | None:
    pair_scores = [
        (p > n) + (p == n) / 2
        for p in np.float32(positives).tolist()
        for n in np.float32(negatives).tolist()
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


def manifest(files: list[dict], corpus: list[dict]) -> list[dict]:
    """Return each image with its fold, split, class_name, label, n_classes and content (None if unreadable)."""
    content_by_id = {row["file_id"]: row["content"] for row in corpus if readable(row)}
    images, classes_by_dataset = [], defaultdict(set)
    for row in files:
        if match := _IMAGE_PATH_PATTERN.fullmatch(row["rel_path"]):
            images.append(
                row | dict(zip(("fold", "split", "class_name"), match.groups()))
            )
            classes_by_dataset[row["dataset"]].add(match[3])
    for row in images:
        names = sorted(classes_by_dataset[row["dataset"]])
        row.update(
            label=names.index(row["class_name"]),
            n_classes=len(names),
            content=content_by_id.get(row["file_id"]),
        )
    return images


def registry(events: list[dict]) -> dict[str, dict]:
    """Replay registry events and return each model's aliases, with the run ID of each version under ``runs``."""
    models = defaultdict(
        lambda: {
            "runs": [],
            "champion": None,
            "challenger": None,
            "prev_champion": None,
        }
    )
    for event in sorted(
        {e["event_id"]: e for e in events}.values(),
        key=lambda e: (e["occurred_at"], e["event_id"]),
    ):
        model = models[event["model_name"]]
        op = event["op"]
        if op in ("register", "register_manual", "register_bare"):
            model["runs"].append(event["run_id"])
            if op != "register_bare":
                model[
                    (
                        "champion"
                        if op == "register" and not model["champion"]
                        else "challenger"
                    )
                ] = len(model["runs"])
        elif op == "promote" and model["challenger"]:
            if event["keep_prev"] is not False and model["champion"] not in (
                None,
                model["challenger"],
            ):
                model["prev_champion"] = model["champion"]
            model["champion"] = model["challenger"]
            if event["clear_challenger"] is not False:
                model["challenger"] = None
    return dict(models)


def labels(artifacts: list[dict]) -> dict[str, tuple[str, list[str]]]:
    """Return the (label source, class names) of each exported run."""
    files = {(row["run_id"], row["rel_path"]): row["content"] for row in artifacts}
    labels_by_run = {}
    for run_id in {
        run_id for run_id, rel_path in files if rel_path.startswith("onnx_model/")
    }:
        labels_by_run[run_id] = ("none", [])
        for source in ("txt", "json"):
            try:
                text = files[run_id, f"onnx_model/labels.{source}"].decode()
                lines = [line.strip() for line in text.split("\n") if line.strip()]
                names = json.loads(text) if source == "json" else lines
                names = names["classes"] if isinstance(names, dict) else names
            except (KeyError, AttributeError, ValueError):
                continue
            if isinstance(names, list):
                labels_by_run[run_id] = (source, [str(name) for name in names])
    return labels_by_run
