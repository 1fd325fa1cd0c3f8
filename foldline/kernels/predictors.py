"""Load stored networks for inference, using NumPy for saved layers and ONNX Runtime for ONNX files."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldline.kernels.networks import Network

CPU_PROVIDERS = ("CPUExecutionProvider",)


class Predictor(NamedTuple):
    image_size: int
    logits: Callable[[np.ndarray], np.ndarray]


def load_network(saved_network: pa.StructScalar) -> Network:
    """Load a double-precision network from a valid (image_size, conv_layers, layers) struct."""
    layers = []
    for field, kernel_shape in (("conv_layers", (3, 3)), ("layers", ())):
        for layer in saved_network[field].values or []:
            weights, bias = (
                layer[name].values.to_numpy().astype(np.float64)
                for name in ("weights", "bias")
            )
            layers.append((weights.reshape(len(bias), -1, *kernel_shape), bias))
    return Network(layers)


def load_onnx_predictor(
    content: bytes, providers: Sequence[str] = CPU_PROVIDERS
) -> Predictor:
    """Load an ONNX model, reading the input name, image size and batch size from its input metadata."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark allocates one core to this task.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(content, options, providers=list(providers))
    (model_input,) = session.get_inputs()
    batch_dim, _, size, _ = model_input.shape

    def predict_logits(tensors: np.ndarray) -> np.ndarray:
        batch_size = batch_dim if isinstance(batch_dim, int) else len(tensors)
        padded = np.resize(
            tensors.astype(np.float32),
            (-(-len(tensors) // batch_size), batch_size, 3, size, size),
        )
        outputs = [
            session.run(None, {model_input.name: batch})[0].reshape(batch_size, -1)
            for batch in padded
        ]
        return np.concatenate(outputs, dtype=np.float64)[: len(tensors)]

    return Predictor(size, predict_logits)


def load(network: pa.Scalar, providers: Sequence[str] = CPU_PROVIDERS) -> Predictor:
    if isinstance(network, pa.StructScalar):
        return Predictor(network["image_size"].as_py(), load_network(network).logits)
    return load_onnx_predictor(network.as_py(), providers)


def get_onnx_error(content: bytes) -> str | None:
    """Run an ONNX model on a blank image and return the error message, or None on success."""
    try:
        size, predict_logits = load_onnx_predictor(content)
        predict_logits(np.zeros((1, 3, size, size)))
    except ImportError:
        raise
    except Exception as error:
        # ONNX Runtime's errors share no narrower base class.
        return f"{type(error).__name__}: {error}"
    return None
