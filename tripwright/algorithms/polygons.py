"""Point-in-polygon lookup as an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import salted_join
from tripwright.storage import materialize

# Cell sizes are this many degrees times a power of 4, so floating-point division by them is exact.
_MIN_CELL_SIZE = 1 / 256
_CELLS_ACROSS = 8
_CELL_KEYS = ["_size", "_row", "_column"]
# A point's base cell is the smallest cell containing it. It lies within exactly one cell of each size.
_BASE_CELL_KEYS = ["_home_row", "_home_column"]

_IS_VALID_POLYGON_SQL = """
    size(corners) >= 3
    AND forall(corners, c -> coalesce(abs(c.lat) < double('Infinity') AND abs(c.lon) < double('Infinity'), false))"""

_EDGES_SQL = """
    filter(transform(corners, (c, i) -> struct(c.lat AS y1, c.lon AS x1,
                                               corners[(i + 1) % size(corners)].lat AS y2,
                                               corners[(i + 1) % size(corners)].lon AS x2)),
           e -> e.y1 != e.y2)"""

_IS_INSIDE_SQL = """
    aggregate(_edges, false, (inside, e) ->
        inside != ((e.y1 > lat) != (e.y2 > lat) AND lon < e.x1 + (lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)))"""


class PolygonIndex:
    """Spatial index of polygons, defined by their `corners` and keyed by the grid cells they may overlap.

    Coordinates are treated as planar, and a polygon needs at least three vertices, all finite. Each polygon
    is indexed in at most 9 by 9 cells, sized to fit its bounding box. Each cell stores only the edges that an
    eastward ray from that cell can cross.

    The index covers points at the given `positions`, which must be cheap to re-read. For each occupied base cell,
    it collects the polygons from all cell sizes into one row, so each point is joined only once.
    """

    def __init__(self, polygons: DataFrame, positions: DataFrame):
        self._homes = _with_base_cell(positions).select(*_BASE_CELL_KEYS)
        self._polygons = materialize(
            _collect_polygons_by_base_cell(
                materialize(_index_by_cell(polygons)), self._homes.distinct()
            )
        )

    def containing(self, points: DataFrame, only_if: str = "true") -> DataFrame:
        """Join each point (`lat`, `lon`) with every polygon that contains it by the even-odd rule.

        The join avoids sorting the points and salts cells that are hot keys in `positions`. `only_if` is an extra
        SQL predicate on each point-polygon pair, evaluated before the more expensive ray-casting test.
        """
        return (
            salted_join(
                _with_base_cell(points),
                self._polygons.hint("shuffle_hash"),
                _BASE_CELL_KEYS,
                sizes_from=self._homes,
            )
            .select(*points.columns, F.inline("_polygons"))
            .where(f"({only_if}) AND {_IS_INSIDE_SQL}")
            .drop("_edges")
        )


def _with_base_cell(points: DataFrame) -> DataFrame:
    cell_indices = (
        F.floor(F.col(column) / _MIN_CELL_SIZE) for column in ("lat", "lon")
    )
    return points.withColumns(dict(zip(_BASE_CELL_KEYS, cell_indices)))


def _collect_polygons_by_base_cell(
    polygon_cells: DataFrame, base_cells: DataFrame
) -> DataFrame:
    """Collect the `_polygons` indexed in each base cell's enclosing cells, keeping edges that touch its grid row."""
    # There are at most eight cell sizes between the base cell and the whole globe, so collecting them is safe.
    cell_sizes = [row[0] for row in polygon_cells.select("_size").distinct().collect()]
    enclosing_cell = {
        f"_{axis}": F.expr(f"floor(_home_{axis} * {_MIN_CELL_SIZE}D / _size)")
        for axis in ("row", "column")
    }
    return (
        base_cells.withColumn(
            "_size", F.explode(F.lit(cell_sizes).cast("array<double>"))
        )
        .withColumns(enclosing_cell)
        .join(polygon_cells, _CELL_KEYS)
        .withColumn("_edges", _edges_in_row("_home_row", f"{_MIN_CELL_SIZE}D"))
        .groupBy(*_BASE_CELL_KEYS)
        .agg(
            F.collect_list(F.struct(*polygon_cells.drop(*_CELL_KEYS).columns)).alias(
                "_polygons"
            )
        )
    )


def _edges_in_row(row: str, cell_size: str) -> Column:
    overlaps_row = f"greatest(e.y1, e.y2) >= {row} * {cell_size} AND least(e.y1, e.y2) <= ({row} + 1) * {cell_size}"
    return F.expr(f"filter(_edges, e -> {overlaps_row})")


def _index_by_cell(polygons: DataFrame) -> DataFrame:
    bounding_box = {
        "_south": F.expr("greatest(array_min(corners.lat), -90)"),
        "_north": F.expr("least(array_max(corners.lat), 90)"),
        "_west": F.expr("greatest(array_min(corners.lon), -180)"),
        "_east": F.expr("least(array_max(corners.lon), 180)"),
    }
    min_scale = (
        f"greatest(_north - _south, _east - _west) / {_CELLS_ACROSS * _MIN_CELL_SIZE}D"
    )
    return (
        polygons.where(_IS_VALID_POLYGON_SQL)
        .withColumns({**bounding_box, "_edges": F.expr(_EDGES_SQL)})
        .where("_south <= _north AND _west <= _east")
        .withColumn(
            "_size",
            F.expr(
                f"{_MIN_CELL_SIZE}D * pow(4, ceil(log(4, greatest(1, {min_scale}))))"
            ),
        )
        .withColumn(
            "_row",
            F.explode(F.expr("sequence(floor(_south / _size), floor(_north / _size))")),
        )
        .withColumn("_edges", _edges_in_row("_row", "_size"))
        .withColumn(
            "_column",
            F.explode(F.expr("sequence(floor(_west / _size), floor(_east / _size))")),
        )
        .withColumn(
            "_edges",
            F.expr("filter(_edges, e -> greatest(e.x1, e.x2) >= _column * _size)"),
        )
        .drop("corners", *bounding_box)
    )
