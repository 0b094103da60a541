"""User functions over DataFrames: per row, per row to many, and with lifecycle hooks.

Built-in column expressions are always the first choice. When a function
needs Python, it runs on Arrow batches inside the executors (``mapInArrow``
/ ``mapInPandas``), never row by row through the driver.

``LifecycleFunction`` mirrors the usual bundle-processing contract: one
instance per Spark task; ``setup`` before the first element (also for an
empty partition); ``start_bundle`` / ``finish_bundle`` around each Arrow
batch; ``teardown`` after the last batch, and also when an element fails.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.session import ship_package

log = logging.getLogger("quayside.udf")


class LifecycleFunction:
    """Override the hooks you need; ``process`` maps one row dict to one row dict."""

    def setup(self) -> None:
        log.debug("setup")

    def start_bundle(self) -> None:
        log.debug("start_bundle")

    def process(self, element: dict[str, Any]) -> dict[str, Any]:
        return element

    def finish_bundle(self) -> None:
        log.debug("finish_bundle")

    def teardown(self) -> None:
        log.debug("teardown")

    def process_batch(self, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        if type(self).process is LifecycleFunction.process:
            return batch
        rows = [self.process(row) for row in batch.to_pylist()]
        return pa.RecordBatch.from_pylist(rows, schema=schema)


def run_with_lifecycle(df: DataFrame, make_function: Callable[[], LifecycleFunction],
                       schema: StructType | None = None) -> DataFrame:
    """Apply a lifecycle function to every row, one instance per task."""
    out_schema = schema or df.schema
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make_function()
        function.setup()
        try:
            arrow_schema = None
            for batch in batches:
                if arrow_schema is None:
                    arrow_schema = batch.schema
                function.start_bundle()
                result = function.process_batch(batch, arrow_schema)
                function.finish_bundle()
                yield result
        finally:
            function.teardown()

    return df.mapInArrow(run, out_schema)


def map_rows(df: DataFrame, function: Callable[[dict[str, Any]], dict[str, Any]],
             schema: StructType | str) -> DataFrame:
    """One output row per input row from a Python function, applied per Arrow batch."""
    ship_package(df.sparkSession)
    def run(frames):
        for frame in frames:
            records = [function(row) for row in frame.to_dict("records")]
            import pandas as pd
            yield pd.DataFrame.from_records(records, columns=_names(schema))

    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, function: Callable[[dict[str, Any]], Iterable[dict[str, Any]] | None],
                  schema: StructType | str) -> DataFrame:
    """Zero or more output rows per input row; ``None`` means none."""
    ship_package(df.sparkSession)
    def run(frames):
        import pandas as pd
        for frame in frames:
            out: list[dict[str, Any]] = []
            for row in frame.to_dict("records"):
                produced = function(row)
                if produced is not None:
                    out.extend(produced)
            yield pd.DataFrame.from_records(out, columns=_names(schema))

    return df.mapInPandas(run, schema)


def _names(schema: StructType | str) -> list[str]:
    if isinstance(schema, StructType):
        return schema.fieldNames()
    return [part.strip().split()[0].strip("`") for part in schema.split(",")]
