"""Writes small input files for tests."""

import os


def put(folder: str, relative: str, data: bytes) -> str:
    path = os.path.join(folder, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)
    return path
