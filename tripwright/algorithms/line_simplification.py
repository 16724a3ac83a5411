"""Douglas-Peucker line simplification (1973) for lines of any length.

Lines that fit in one task are simplified in memory, in batches. Longer lines are materialized once as blocks with
their convex hulls. A block's farthest point from any segment is a vertex of its hull, so a task with a few fully
loaded blocks and the hulls of the rest can keep splitting until the farthest point falls in an unloaded block.
The next pass loads that block. Positions are represented as complex numbers throughout.
"""

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import get_rows_per_task
from tripwright.algorithms.timeline import Timeline
from tripwright.storage import materialize, replace_table, scratch_path

# A segment is defined by its two retained endpoints, stored as these columns with the suffixes _a and _b.
_POINT_COLUMNS = ("seq", "x", "y")
_SEGMENT_COLUMNS = [
    f"{field}_{endpoint}" for endpoint in "ab" for field in _POINT_COLUMNS
]
_BLOCKS_PER_TASK = 8


def simplify(lines: Timeline, tolerance: float, *extra_columns: str) -> DataFrame:
    """Simplify each line to within `tolerance`, returning the keys, `seq` and `extra_columns` of the retained points.

    Points must have planar coordinates `x` and `y`, and consecutive `seq` numbers starting at 0 or above.
    """
    keys = list(lines.keys)
    rows_per_task = get_rows_per_task(lines.rows.sparkSession)
    points = lines.with_overall(
        a=("min", F.struct(*_POINT_COLUMNS)), b=("max", F.struct(*_POINT_COLUMNS))
    ).rows
    endpoint_exprs = (
        f"{endpoint}.{field} AS {field}_{endpoint}"
        for endpoint in "ab"
        for field in _POINT_COLUMNS
    )
    points = materialize(
        points.selectExpr(*keys, *extra_columns, *_POINT_COLUMNS, *endpoint_exprs)
    )
    schema = points.select(*keys, "seq", *extra_columns).schema
    is_long = F.expr("seq_b - seq_a") > rows_per_task

    def simplify_in_memory(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(stretch=pdf.groupby(keys, sort=False).ngroup())
        pdf = pdf.sort_values(["stretch", "seq"])
        return pdf.loc[_douglas_peucker_mask(pdf, tolerance), schema.names]

    num_tasks = max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(points.count() / rows_per_task),
    )
    short_lines = points.where(~is_long).withColumn(
        "_task", F.pmod(F.xxhash64(*keys), F.lit(num_tasks))
    )
    simplified = short_lines.groupBy("_task").applyInPandas(simplify_in_memory, schema)
    long_lines = points.where(is_long)
    if long_lines.isEmpty():
        return simplified
    retained_points = _simplify_in_blocks(
        long_lines, keys, tolerance, max(1, rows_per_task // _BLOCKS_PER_TASK)
    )
    return simplified.unionByName(
        long_lines.join(retained_points, [*keys, "seq"], "semi").select(*schema.names)
    )


def _simplify_in_blocks(
    points: DataFrame, keys: list[str], tolerance: float, block_size: int
) -> DataFrame:
    """Return the keys and `seq` of the points to retain.

    Each pass splits the pending segments into completed segments and new pending ones. A pending segment's `focus`
    is the block it needs loaded in the next pass.
    """
    blocks = materialize(_build_blocks(points, keys, block_size))
    pending = points.where("seq = seq_a").select(
        *keys, *_SEGMENT_COLUMNS, F.lit(0).cast("long").alias("focus")
    )
    schema = pending.schema.toNullable()
    scratch_dir = scratch_path(points.sparkSession, "stretches")

    def split_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        segments = pd.DataFrame(
            _split(pdf.sort_values("block"), tolerance),
            columns=[*_SEGMENT_COLUMNS, "focus"],
        )
        return segments.assign(**{key: pdf[key].iloc[0] for key in keys})

    first_block = f"seq_a div {block_size}"
    last_block = f"seq_b div {block_size}"
    load_start = f"greatest({first_block}, least(focus - {_BLOCKS_PER_TASK // 2}, {last_block} - {_BLOCKS_PER_TASK - 1}))"
    is_loaded = f"block IN ({first_block}, {last_block}) OR block - {load_start} BETWEEN 0 AND {_BLOCKS_PER_TASK - 1}"
    for pass_number in count():
        exploded = pending.withColumn(
            "block", F.explode(F.expr(f"sequence({first_block}, {last_block})"))
        )
        joined = exploded.join(blocks, [*keys, "block"]).withColumn(
            "points", F.expr(f"if({is_loaded}, points, NULL)")
        )
        segments = replace_table(
            joined.groupBy(*keys, "seq_a").applyInPandas(split_segment, schema),
            f"{scratch_dir}/pass={pass_number}",
        )
        pending = segments.where("focus IS NOT NULL")
        if pending.isEmpty():
            return points.sparkSession.read.parquet(scratch_dir).selectExpr(
                *keys, "explode(array(seq_a, seq_b)) AS seq"
            )


def _build_blocks(points: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Return one row per line and `block`, with `first_seq` plus `points` and `hull` as serialized complex arrays."""
    block_points = points.select(
        *keys, F.expr(f"seq div {block_size}").alias("block"), *_POINT_COLUMNS
    )

    def serialize_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("seq")
        coords = (block["x"] + 1j * block["y"]).to_numpy()
        return pd.DataFrame(
            [
                (
                    *key,
                    block["seq"].iloc[0],
                    coords.tobytes(),
                    _convex_hull(coords).tobytes(),
                )
            ]
        )

    schema = f"{block_points.drop(*_POINT_COLUMNS).schema.toDDL()}, first_seq bigint, points binary, hull binary"
    return block_points.groupBy(*keys, "block").applyInPandas(serialize_block, schema)


def _convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull's vertices in arbitrary order, using Quickhull."""
    points = np.unique(points)
    vertices = [points[0], points[-1]]
    pending_edges = [(*vertices, points[1:-1]), (*reversed(vertices), points[1:-1])]
    while pending_edges:
        a, b, candidates = pending_edges.pop()
        cross_products = ((candidates - a) * np.conj(b - a)).imag
        if (cross_products > 0).any():
            vertices.append(farthest := candidates[cross_products.argmax()])
            outside = candidates[(cross_products > 0) & (candidates != farthest)]
            pending_edges += [(a, farthest, outside), (farthest, b, outside)]
    return np.array(vertices)


def _split(blocks: pd.DataFrame, tolerance: float) -> list[tuple]:
    """Split a segment as far as its loaded blocks allow. Each subsegment includes the block it needs next, if any."""
    is_loaded = blocks["points"].notna().to_numpy()
    arrays = [
        np.frombuffer(buffer, complex)
        for buffer in blocks["points"].where(is_loaded, blocks["hull"])
    ]
    coords = np.concatenate(arrays)
    block_indices = np.repeat(np.arange(len(arrays)), list(map(len, arrays)))
    seq = np.concatenate(
        [
            first_seq + np.arange(len(array))
            for first_seq, array in zip(blocks["first_seq"], arrays)
        ]
    )

    segments = []
    pending = [
        (
            blocks["seq_a"].iloc[0] - seq[0],
            len(coords) - 1 - (seq[-1] - blocks["seq_b"].iloc[0]),
        )
    ]
    while pending:
        a, b = pending.pop()
        distances = _distances_to_segment(coords[a:b], coords[a], coords[b])
        farthest = a + distances.argmax()
        within_tolerance = distances.max() <= tolerance
        if within_tolerance or not is_loaded[block_indices[farthest]]:
            next_block = (
                None
                if within_tolerance
                else blocks["block"].iloc[block_indices[farthest]]
            )
            segments.append(
                (
                    seq[a],
                    coords[a].real,
                    coords[a].imag,
                    seq[b],
                    coords[b].real,
                    coords[b].imag,
                    next_block,
                )
            )
        else:
            pending += [(a, farthest), (farthest, b)]
    return segments


def _distances_to_segment(at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the distance from each position in `at` to the segment between `a` and `b`."""
    offset, chord = at - a, b - a
    length_squared = chord.real * chord.real + chord.imag * chord.imag
    projection = (offset.real * chord.real + offset.imag * chord.imag) / np.where(
        length_squared > 0, length_squared, 1
    )
    return np.abs(offset - projection.clip(0, 1) * chord)


def _douglas_peucker_mask(points: pd.DataFrame, tolerance: float) -> np.ndarray:
    """Return a boolean mask of the points to retain from complete lines. Splitting is vectorized across segments."""
    keep_mask = (
        (points["seq"] == points["seq_a"]) | (points["seq"] == points["seq_b"])
    ).to_numpy(copy=True)
    row_ids = np.flatnonzero(~keep_mask)
    coords, a, b = (
        (points[f"x{suffix}"] + 1j * points[f"y{suffix}"]).to_numpy()[row_ids]
        for suffix in ("", "_a", "_b")
    )
    segment_ids = points["stretch"].to_numpy()[row_ids]
    while len(row_ids):
        distances = _distances_to_segment(coords, a, b)
        is_start = np.concatenate([[True], segment_ids[1:] != segment_ids[:-1]])
        starts, segment_ids, indices = (
            np.flatnonzero(is_start),
            np.cumsum(is_start) - 1,
            np.arange(len(row_ids)),
        )
        max_distances = np.maximum.reduceat(distances, starts)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances, indices, len(row_ids)), starts
        )[segment_ids]
        needs_split = max_distances > tolerance
        after_split = indices > farthest
        keep_mask[row_ids[needs_split & (indices == farthest)]] = True

        a, b, segment_ids = (
            np.where(after_split, coords[farthest], a),
            np.where(after_split, b, coords[farthest]),
            2 * segment_ids + after_split,
        )
        is_pending = needs_split & (indices != farthest)
        row_ids, coords, a, b, segment_ids = (
            values[is_pending] for values in (row_ids, coords, a, b, segment_ids)
        )
    return keep_mask
