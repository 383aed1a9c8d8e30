"""Track each card's last genuine position across its payments.

This is the only screening step that window functions cannot express. Each payment is compared with
the last accepted one, so every verdict depends on all earlier verdicts.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    last,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from cardscreen.functions.geo import KM_PER_DEGREE
from cardscreen.operators.keyed import lookup_join, upsert
from cardscreen.operators.timelines import SLICE, Timelines
from cardscreen.schemas import schema
from cardscreen.storage.scratch import materialize

# Epoch second, latitude and longitude. Unknown values are NaN.
Position = tuple[float, float, float]


def speed_between(origin: Position, destination: Position) -> float:
    """Return the speed in km/s, mirroring ``travel_speed`` and ``great_circle_km`` in Python."""
    from_time, from_lat, from_lon = origin
    to_time, to_lat, to_lon = destination
    if (from_lat == to_lat and from_lon == to_lon) or math.isnan(from_lat + to_lat):
        return 0.0
    phi1 = math.radians(from_lat)
    phi2 = math.radians(to_lat)
    lon_term = (
        math.cos(phi1) * math.cos(phi2) * math.cos(math.radians(from_lon - to_lon))
    )
    cosine = math.sin(phi1) * math.sin(phi2) + lon_term
    if cosine >= 1:
        return 0.0
    km = math.degrees(math.acos(max(cosine, -1.0))) * KM_PER_DEGREE
    return km / abs(to_time - from_time) if to_time != from_time else math.inf


def follow_positions(payments: Timelines) -> DataFrame:
    """Add the card's prior ``position`` to each payment, and a ``moves`` flag if it updates it.

    Input rows need ``max_speed``, ``eligible``, the payment's position ``here`` and the card's
    initial ``position``. Both positions are structs with ``second``, ``lat`` and ``lon``. An
    eligible payment reachable within ``max_speed`` becomes the card's new position.

    A hot card's slices are scanned in parallel, each from its own start position.
    """
    rows = payments.rows
    if payments.sliced:
        joined = lookup_join(
            rows, _resolve_slice_start_positions(payments), *payments.group
        )
        rows = joined.withColumn("position", coalesce("entry", "position")).drop(
            "entry"
        )
    return _walk(replace(payments, rows=rows))


def _resolve_slice_start_positions(payments: Timelines) -> DataFrame:
    """Compute the exact start position of each slice of a hot card.

    Every slice is first scanned speculatively from the card's initial position. Scans from
    different start positions converge at the first payment that both accept, so the end position is
    nearly always correct. A slice is rescanned if the preceding slices do not end at its assumed
    start. Each pass resolves at least one more slice per card; two usually resolve them all.

    Scans never converge if a card is used at two distant locations at once. To handle this, every
    other pass restarts from the last confirmed position, which corrects all later slices.
    """
    group_cols = payments.group
    order_cols = payments.order
    required_cols = dict.fromkeys(
        [*group_cols, *order_cols, "here", "position", "max_speed", "eligible"]
    )
    rows = payments.hot_rows.filter("eligible").select(
        *required_cols, col("position").alias("start")
    )
    slice_aggs = [
        first("start").alias("start"),
        min_by("position", struct(*order_cols)).alias("assumed"),
        max_by("here", when(col("moves"), struct(*order_cols))).alias("exit"),
        # A payment with no coordinates always passes, so the end position is independent of the start.
        bool_or(isnull("here.lat")).alias("exit_is_certain"),
    ]
    start_position = coalesce(
        last("exit", ignorenulls=True).over(payments.earlier_slices), "start"
    )
    is_resolved = col("exit_is_certain") | col("entry").eqNullSafe(col("assumed"))

    def scan_slices(unresolved_rows: DataFrame) -> DataFrame:
        return (
            _walk(replace(payments, rows=unresolved_rows))
            .groupBy(*group_cols)
            .agg(*slice_aggs)
        )

    slices = scan_slices(rows)
    corrected_start = when(~is_resolved, struct("entry"))
    confirmed_start = first(corrected_start, ignorenulls=True).over(
        payments.earlier_slices
    )
    for candidate_start in itertools.cycle(
        [corrected_start, coalesce(confirmed_start, corrected_start)]
    ):
        slices = materialize(slices.withColumn("entry", start_position))
        restarts = slices.withColumn("guess", candidate_start).filter(
            isnotnull("guess")
        )
        restarts = restarts.select(*group_cols, col("guess.entry").alias("position"))
        if restarts.isEmpty():
            return slices.select(*group_cols, "entry")
        rescanned = scan_slices(
            lookup_join(rows.drop("position"), restarts, *group_cols, how="inner")
        )
        slices = upsert(slices.drop("entry"), rescanned, group_cols)


def _walk(payments: Timelines) -> DataFrame:
    """Scan each group in order, starting from the ``position`` of its first row."""
    rows = payments.rows
    group_cols = payments.group
    order_cols = payments.order
    if payments.sliced:
        rows = rows.repartitionById(payments.slices, SLICE)
    is_group_start = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) == 1
    )
    sorted_rows = rows.withColumn("opens_group", is_group_start).sortWithinPartitions(
        *group_cols, *order_cols
    )
    output_schema = schema(sorted_rows.schema, moves=BooleanType())
    return sorted_rows.mapInArrow(_scan_partition, output_schema).drop("opens_group")


def _scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition, keeping only one position between Arrow batches."""
    carryover: list[pa.Array] = []
    for batch in batches:
        # Candidate positions: each payment's, each row's start, then the previous batch's last.
        candidates = pa.concat_arrays([batch["here"], batch["position"], *carryover])
        fields = [
            pc.struct_field(candidates, name) for name in ("second", "lat", "lon")
        ]
        positions = list(zip(*map(_values, fields)))

        position_idx = 2 * batch.num_rows
        prior_indices = []
        moves = []
        rows = zip(
            *[_values(batch[name]) for name in ("opens_group", "eligible", "max_speed")]
        )
        for row_idx, (is_group_start, eligible, max_speed) in enumerate(rows):
            if is_group_start:
                position_idx = batch.num_rows + row_idx
            prior_indices.append(position_idx)
            if (
                eligible
                and speed_between(positions[position_idx], positions[row_idx])
                <= max_speed
            ):
                position_idx = row_idx
            moves.append(position_idx == row_idx)

        carryover = [candidates[position_idx : position_idx + 1]]
        column_idx = batch.schema.get_field_index("position")
        updated_batch = batch.set_column(
            column_idx, "position", candidates.take(pa.array(prior_indices, pa.int64()))
        )
        yield updated_batch.append_column("moves", pa.array(moves, pa.bool_()))


def _values(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()
