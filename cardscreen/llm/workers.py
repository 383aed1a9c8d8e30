"""Utilities for running vectorised Python on executors with bounded memory."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any, Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardscreen.llm.ragged import bounded_slices
from cardscreen.session import apply_defaults

T = TypeVar("T")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20
_CHUNK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 256


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and enable skew join handling, unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return apply_defaults(spark)


class WorkerSingleton(Generic[T]):
    """Lazily calls ``factory(*args)`` once per Python worker and reuses the result across tasks.

    The arguments are broadcast, so the caller must bound their size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *args: Any
    ) -> None:
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._shared = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get(self) -> T:
        """Return this worker's instance, creating it on first use."""
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["recipe"])()
        return cache["value"]


def release_free_memory() -> None:
    """Release unused Arrow memory and switch Arrow to the system allocator, which NumPy also uses.

    Workers are reused across stages. With two allocators, each heap would stay at its peak size.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield complete texts in chunks of a few megabytes, regardless of the session's batch size."""
    release_free_memory()
    sizes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    for rows in bounded_slices(sizes, _CHUNK_BYTES):
        yield texts[rows].cast(pa.string())


def apply_text_udf(
    text: Column, func: Callable[[pa.StringArray], Mapping[str, Any]], schema: str
) -> Column:
    """Apply ``func`` as a struct UDF. It must return one value per text for each ``schema`` field.

    Only the text, which must not be null, is sent to Python. The rest of the row stays in the JVM.
    """
    return_type = DataType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def to_struct(result: Mapping[str, Any]) -> pa.StructArray:
        columns = [
            pa.array(result[field.name]).cast(field.type) for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct(func(chunk)) for chunk in iter_text_chunks(texts)]
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in later filters.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text)
