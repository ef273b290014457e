"""Helpers for work that runs on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows that are turned into Python objects at once.
ROWS = 512
#: Longest part of a text that is turned into Python objects at once.
SEGMENT_BYTES = 1 << 20


def map_rows(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``function`` to column lists of up to ``ROWS`` rows."""
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                got = function(batch.slice(start, ROWS).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(got[f.name], f.type) for f in types], schema=types)

    return df.mapInArrow(run, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema string; only where the job is started."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def segments(raw: bytes, size: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """Cut a text at ASCII spaces or line ends into parts of about ``size`` bytes.

    A word is never cut, so a part can be longer where there is no space.
    """
    start = 0
    while len(raw) - start > size:
        ends = [e for e in (raw.find(b" ", start + size), raw.find(b"\n", start + size)) if e >= 0]
        if not ends:
            break
        yield raw[start:min(ends)]
        start = min(ends)
    yield raw[start:]
