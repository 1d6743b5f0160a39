"""Image encoder backed by an ONNX vision model, such as MobileNet or ViT. Requires ``onnxruntime``."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from stockpot.storage import read_bytes

MAX_MODEL_BYTES = 2**29


class OnnxEncoder:
    """Encode a normalized 3 x 224 x 224 tensor as the model's flattened first output.

    The model file is broadcast. Each task loads it once and runs single-threaded inference.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._model = spark.sparkContext.broadcast(
            read_bytes(spark, path, MAX_MODEL_BYTES)
        )

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self._model.value, options, providers=["CPUExecutionProvider"]
        )

    def __call__(self, tensor: np.ndarray) -> np.ndarray:
        return self._session.run(
            None, {self._session.get_inputs()[0].name: tensor[None]}
        )[0].ravel()
