"""Tokenizer files, read on the driver and loaded once per Python worker."""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import Any, Generic, TypeVar

from pyspark.sql import SparkSession

Codec = TypeVar("Codec")

# Per-process cache that holds a single tokenizer for reuse across tasks.
_codec_cache: dict[tuple, Any] = {}


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer(Generic[Codec]):
    """A tokenizer for use in tasks. Its file is broadcast, so executors need no local copy."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], Codec]
    ) -> None:
        content = Path(path).read_bytes()
        self._content = spark.sparkContext.broadcast(content)
        self._load = loader
        self._key = (loader.__qualname__, hashlib.sha256(content).digest())

    def get(self) -> Codec:
        """Return the cached tokenizer, loading it on first use."""
        if self._key not in _codec_cache:
            _codec_cache.clear()
            _codec_cache[self._key] = self._load(self._content.value)
        return _codec_cache[self._key]
