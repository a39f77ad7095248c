"""Preserve the original text of JSON values, which Spark's parser does only for strings."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|([\[{])|([\]}])|(-?[0-9][-+.eE0-9]*)')

# Field values are nested two levels deep: inside the page array and the record object.
_VALUE_DEPTH = 2

_CHARACTERS_PER_BATCH = 2 << 20


def with_values_quoted(page: Column) -> Column:
    """Quote each number and nested value in a well-formed page, preserving its original text."""

    def quote_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            buffer, buffer_size = [], 0
            for text in (value.as_py() for value in batch):
                buffer.append(text and _quote_values(text))
                buffer_size += len(text or "")
                if buffer_size >= _CHARACTERS_PER_BATCH:
                    yield pa.array(buffer, pa.string())
                    buffer, buffer_size = [], 0
            if buffer:
                yield pa.array(buffer, pa.string())

    return arrow_udf(quote_batches, "string")(page)


def _quote_values(page: str) -> str:
    parts, offset, depth, start = [], 0, 0, 0
    for token in _TOKEN.finditer(page):
        open_bracket, close_bracket, number = token.groups()
        if depth == _VALUE_DEPTH:
            start = token.start()
        depth += bool(open_bracket) - bool(close_bracket)
        if depth == _VALUE_DEPTH and (close_bracket or number):
            parts += page[offset:start], json.dumps(page[start : token.end()])
            offset = token.end()
    return "".join([*parts, page[offset:]])
