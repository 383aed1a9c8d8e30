"""Randomly shuffle a corpus of any size and split it into shards, using only Spark SQL.

Implements a two-pass external shuffle. The first pass assigns rows by a seeded hash to buckets that
fit in memory. The second loads each bucket, permutes it with Fisher-Yates and writes it. The
concatenated buckets form a uniformly random order, which is split into shards of equal row counts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    least,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardscreen.llm.prefix_sums import with_prefix_sum
from cardscreen.storage.scratch import materialize

_ROW_OVERHEAD_BYTES = 8
_BUCKETS_PER_BLOCK = 4096
_MAX_BUCKETS_PER_TASK = 8
_OVERFULL_FACTOR = 3
_OVERFULL_SLACK = 32


@dataclass(frozen=True)
class ShardingConfig:
    """Configuration for shuffling and sharding.

    Attributes:
        shards: Number of shards. Their row counts differ by at most one.
        seed: Shuffle seed. The same rows and seed give the same order on any cluster.
        bucket_bytes: Upper bound on the average bucket size in bytes.
        bucket_rows: Upper bound on the average number of rows per bucket.
    """

    shards: int = 24
    seed: int = 0
    bucket_bytes: int = 8 << 20
    bucket_rows: int = 50_000

    def __post_init__(self) -> None:
        if min(self.shards, self.bucket_bytes, self.bucket_rows) < 1:
            raise ValueError("shards, bucket_bytes and bucket_rows must be positive")


def stored_size() -> Column:
    """Return a row's size in bytes: the UTF-8 length of its text (0 if null) plus 8 for its id."""
    text_bytes = coalesce(octet_length(col("text").cast("string")), lit(0))
    return text_bytes.cast("long") + _ROW_OVERHEAD_BYTES


def shuffle_into_shards(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``, other columns) a random shard and slot.

    Returns ``shard``, ``slot`` (contiguous from 0 in each shard) and the input row, nested in the
    ``record`` struct to avoid column name collisions. Nulls and empty or long texts are unchanged.
    Each duplicate row gets its own slot; rows with the same id and text may swap positions between
    runs. If there are fewer rows than shards, the last shards are empty.
    """
    n_rows, n_bytes = docs.select(count("*"), F.sum(stored_size())).first()
    min_buckets = max((n_bytes or 0) / config.bucket_bytes, n_rows / config.bucket_rows)
    n_buckets = max(1, math.ceil(min_buckets))
    bucketed, counts = _assign_random_buckets(
        docs, n_buckets, n_rows / n_buckets, config.seed
    )

    counts = counts.withColumn("block", expr(f"bucket DIV {_BUCKETS_PER_BLOCK}"))
    offsets = with_prefix_sum(counts, "start", "count", "block", ["bucket"])
    grouped = _repartition_round_robin(bucketed, n_buckets).groupBy("task", "bucket")
    buckets = grouped.agg(collect_list(struct("draw", "record")).alias("entries"))
    offsets = _repartition_round_robin(
        offsets.select("bucket", "start"), n_buckets
    ).groupBy("task")
    offsets = offsets.agg(
        map_from_entries(collect_list(struct("bucket", "start"))).alias("of")
    )
    shuffled = buckets.join(offsets.hint("shuffle_hash"), "task").select(
        col("of")[col("bucket")].alias("start"),
        posexplode(_shuffled_records(config.seed)).alias("place", "record"),
    )
    return shuffled.select(
        *_shard_and_slot("start + place", n_rows, config.shards), "record"
    )


def write_shards(
    docs: DataFrame, path: str, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition of Parquet files that hold its buckets in shuffled order.
    """
    sharded = shuffle_into_shards(docs, config)
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(sharded.columns)
    )


def fisher_yates(swaps: Column) -> Column:
    """Permute ``0..n-1`` by swapping indices ``i`` and ``swaps[i] <= i`` for ``i = n-1`` down to 0.

    SQL arrays are immutable, and a copy per swap would be quadratic, so each value is traced back
    to its source instead. Step ``i`` reads index ``swaps[i]``. That holds its original value unless
    an earlier step ``t`` also swapped with it and wrote the value from index ``t``. Resolving ``t``
    the same way forms a chain, and pointer jumping resolves all chains in log n rounds.
    """

    def build_permutation(swaps: Column) -> Column:
        n = size(swaps)
        rounds = sequence(lit(0), ceil(log2(n)).cast("int"))

        def resolve_chains(sources: Column) -> Column:
            chain_roots = aggregate(
                rounds,
                transform(swaps, lambda _, i: coalesce(sources[2 * i + 1], i)),
                lambda parents, _: transform(parents, lambda parent: parents[parent]),
            )
            return _let(
                chain_roots,
                lambda roots: transform(
                    swaps, lambda j, i: coalesce(roots[sources[2 * i]], j)
                ),
            )

        return _let(_last_write_steps(swaps), resolve_chains)

    return _let(swaps, build_permutation)


def _last_write_steps(swaps: Column) -> Column:
    """For each array access, return the step that last wrote to that index, or null.

    Step ``i`` performs access ``2i + 1`` on index ``i``, then access ``2i`` on index ``swaps[i]``.
    """

    def make_access(index: Column, access_id: Column) -> Column:
        return struct(index.alias("place"), access_id.alias("number"))

    def find_last_writes(accesses: Column) -> Column:
        def find_last_write(access: Column, i: Column) -> Column:
            previous = get(accesses, i + 1)
            step = when(
                previous["place"] == access["place"], shiftright(previous["number"], 1)
            )
            return struct(access["number"].alias("number"), step.alias("step"))

        return transform(accesses, find_last_write)

    target_accesses = transform(swaps, lambda j, i: make_access(j, 2 * i))
    self_accesses = transform(swaps, lambda _, i: make_access(i, 2 * i + 1))
    sorted_accesses = sort_array(concat(target_accesses, self_accesses))
    return sort_array(_let(sorted_accesses, find_last_writes))["step"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element in inner lambdas."""
    return transform(array(value), body)[0]


def _assign_random_buckets(
    docs: DataFrame, n_buckets: int, mean_rows: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their hash (``draw``) and ``bucket``, and the ``count`` per bucket."""

    def assign_buckets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        df = df.withColumn("bucket", pmod("draw", lit(n_buckets)))
        return df, materialize(df.groupBy("bucket").count())

    row_hash = xxhash64(lit(seed), "doc_id", "text")
    hashed = docs.select(row_hash.alias("draw"), struct("*").alias("record"))
    bucketed, counts = assign_buckets(hashed)
    if counts.filter(
        col("count") > _OVERFULL_FACTOR * mean_rows + _OVERFULL_SLACK
    ).isEmpty():
        return bucketed, counts
    # Only duplicate rows can skew a bucket this much. Salt the hash with a materialized row id.
    with_row_ids = materialize(
        hashed.withColumn("serial", monotonically_increasing_id())
    )
    return assign_buckets(
        with_row_ids.select(xxhash64("draw", "serial").alias("draw"), "record")
    )


def _repartition_round_robin(df: DataFrame, n_buckets: int) -> DataFrame:
    """Assign buckets to partitions round-robin. Hash partitioning would skew task sizes."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(shuffle_partitions, n_buckets), math.ceil(n_buckets / _MAX_BUCKETS_PER_TASK)
    )
    with_task_ids = df.withColumn("task", (col("bucket") % n_tasks).cast("int"))
    return with_task_ids.repartitionById(n_tasks, "task")


def _shuffled_records(seed: int) -> Column:
    entries = col("entries")
    swaps = transform(
        entries, lambda _, i: pmod(xxhash64(lit(seed), "bucket", i), i + 1).cast("int")
    )
    # Rows reach a bucket in arbitrary order. Sort by hash first so task retries are deterministic.
    sort_keys = transform(
        entries, lambda entry, i: struct(entry["draw"], i.alias("index"))
    )
    return _let(
        sort_array(sort_keys)["index"],
        lambda indices: transform(
            fisher_yates(swaps), lambda k: entries[indices[k]]["record"]
        ),
    )


def _shard_and_slot(position: str, n_rows: int, n_shards: int) -> list[Column]:
    """Split positions ``0..n_rows-1`` into shards; the first ``n_rows % n_shards`` get one more."""
    min_rows, remainder = divmod(n_rows, n_shards)
    shard = expr(
        f"greatest(({position}) DIV {min_rows + 1}, ({position} - {remainder}) DIV {max(min_rows, 1)})"
    )
    slot = expr(position) - shard * min_rows - least(shard, lit(remainder))
    return [shard.cast("int").alias("shard"), slot.alias("slot")]
