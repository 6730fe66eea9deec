"""Persist a model's arrays in one `.npz` file, so it can be fitted once and reused across runs."""

import io

import numpy as np

from linklake.common.storage import build_uri, make_folder, read_bytes, write_bytes

_ARRAYS_FILENAME = "arrays.npz"


def save_arrays(folder: str, **arrays: np.ndarray | float) -> None:
    """Save named arrays to `folder`, creating it if needed."""
    np.savez(buffer := io.BytesIO(), **arrays)
    make_folder(folder)
    write_bytes(build_uri(folder, _ARRAYS_FILENAME), buffer.getvalue())


def load_arrays(folder: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. The file holds only numeric data, never pickles."""
    return dict(np.load(io.BytesIO(read_bytes(build_uri(folder, _ARRAYS_FILENAME)))))
