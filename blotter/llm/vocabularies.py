"""Tokenizer file loading."""

import os

from pyspark.sql import SparkSession

from blotter.storage import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(spark: SparkSession, name: str) -> bytes:
    """Read a tokenizer file, given a path, a URI or a file name in `TOKENIZER_DIR`.

    Only the machine that submits the job needs access to the file.
    """
    path = name if "/" in name else f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"
    return files.read_bytes(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
