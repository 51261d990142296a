"""Run NumPy and Arrow code inside Spark tasks, on blocks of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellhouse.llm import arrays
from wellhouse.llm.corpus import column, text_or_empty
from wellhouse.scratch import new_scratch_path
from wellhouse.storage import files

# Working arrays use tens of bytes per byte of text, so the block size determines Python worker memory usage.
BLOCK_BYTES = 1 << 20

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, converting the column mappings it yields to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield to_batch(columns, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    carry: Sequence[str] = (),
    source: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of texts, or of ``source`` if given, to compute the columns in ``schema``.

    The ``carry`` columns are passed through and come first in the output. ``func`` must either return one
    row per text or include a ``row`` column with the index of each output row's input text.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = exclude_conflicting_names(carry, computed_schema.names)
    aliases = [f"_carried_{i}" for i in range(len(passthrough_cols))]
    inputs = docs.select(
        *map(column, passthrough_cols), sanitize_text() if source is None else source
    ).toDF(*aliases, "source")

    def process_blocks(batches: Batches) -> Iterator[Columns]:
        for block in split_batches(batches, "source", block_bytes):
            columns = func(block["source"])
            passthrough = block.select(aliases)
            if aliases and "row" in columns:
                passthrough = passthrough.take(columns["row"])
            yield {**dict(zip(aliases, passthrough.columns)), **columns}

    result = map_batches(
        inputs,
        process_blocks,
        StructType([*inputs.schema.fields[:-1], *computed_schema.fields]),
    )
    return result.toDF(*passthrough_cols, *computed_schema.names)


def map_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Repartition by ``bucket`` and apply ``func`` to chunks of complete buckets.

    A chunk holds at most ``chunk_rows`` rows plus one bucket. The caller must limit the bucket size.
    """

    def process_chunks(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = pa.concat_batches([*pending, batch.slice(start, chunk_rows)])
                last_bucket_start = arrays.run_offsets(chunk["bucket"].to_numpy())[-2]
                pending = [chunk.slice(last_bucket_start)]
                if last_bucket_start:
                    yield func(chunk.slice(0, last_bucket_start))
        yield from map(func, pending)

    return map_batches(
        df.repartition("bucket").sortWithinPartitions("bucket"), process_chunks, schema
    )


def split_batches(batches: Batches, col_name: str, block_bytes: int) -> Batches:
    """Split batches at row boundaries so that ``col_name`` holds about ``block_bytes`` bytes or list items in each."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[col_name].type)
            else pc.binary_length
        )
        sizes = length_func(batch[col_name]).to_numpy()
        bounds = arrays.run_offsets(arrays.sizes_to_offsets(sizes)[:-1] // block_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""

    def convert_column(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([convert_column(field) for field in schema], schema)


def sanitize_text() -> Column:
    """Return the text column made safe for Arrow: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty())


def exclude_conflicting_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Return the names not in ``reserved``, compared case-insensitively as in Spark."""
    return [name for name in names if name.lower() not in map(str.lower, reserved)]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not have to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.create(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
