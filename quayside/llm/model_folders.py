"""Persistence for fitted models, so they can be reused across runs and corpora.

Models are stored as plain NumPy arrays, which unlike pickles cannot execute code on load. The array file is
written last and atomically, so a directory without it indicates an incomplete save.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from quayside.storage import Storage


class ModelDirectory:
    """A directory holding one model of the given ``kind``, on any file system that Spark is configured for."""

    def __init__(self, spark: SparkSession, path: str, kind: str) -> None:
        self._storage = Storage(spark)
        self._path = path
        self._name = f"{kind}.npz"

    @classmethod
    def new(cls, spark: SparkSession, path: str, kind: str) -> ModelDirectory:
        """Return a directory for saving a new model. Raises FileExistsError if it exists and is not empty."""
        directory = cls(spark, path, kind)
        if directory._storage.names(path):
            raise FileExistsError(f"{path} is not empty.")
        return directory

    def write(self, **arrays: ArrayLike) -> None:
        """Write the arrays atomically, which commits the model."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **arrays)
        with self._storage.workspace(self._path) as staging_dir:
            self._storage.write_bytes(f"{staging_dir}/{self._name}", buffer.getvalue())
            if not self._storage.move_if_free(
                f"{staging_dir}/{self._name}", f"{self._path}/{self._name}"
            ):
                raise FileExistsError(f"{self._path} holds a model already.")

    def read(self) -> dict[str, np.ndarray]:
        """Read the arrays. Raises FileNotFoundError if the model is missing, incomplete or of a different kind."""
        file_path = f"{self._path}/{self._name}"
        if not self._storage.exists(file_path):
            raise FileNotFoundError(file_path)
        return dict(
            np.load(io.BytesIO(self._storage.read_bytes(file_path)), allow_pickle=False)
        )
