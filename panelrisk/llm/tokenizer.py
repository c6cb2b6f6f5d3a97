"""Broadcast a ``tokenizers`` vocabulary file so that executors do not need a local copy."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 128 << 20


class SharedTokenizer:
    """A broadcast tokenizer with truncation, padding and post-processing disabled.

    ``path`` is a file on the machine that submits the job. It defaults to ``DEFAULT_FILE`` in ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large for a tokenizer")
        config = json.loads(file.read_bytes()) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        added_tokens = config.get("added_tokens") or []
        pre_tokenizer = config.get("pre_tokenizer") or {}

        self.special_strings = tuple(token["content"] for token in added_tokens)
        self.is_lossless = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        self.splits_before_spaces = (
            self.is_lossless
            and pre_tokenizer.get("use_regex", True)
            and not any(
                " " in token["content"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        self._definition = spark.sparkContext.broadcast(json.dumps(config))

    def load(self) -> Tokenizer:
        """Build the tokenizer inside a task. Parallelism is off by default because each task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition.value)
