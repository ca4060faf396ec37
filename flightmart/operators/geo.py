"""Time zone lookup by coordinates, using a point-in-polygon test over an equi-join on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.numbers import nan_to_null

# Cells are wide and short because the ray is horizontal, so only edges at the point's latitude are needed.
CELL_HEIGHT_DEG = 0.5
CELL_WIDTH_DEG = 10.0


def assign_timezone(
    points: DataFrame,
    zones: DataFrame,
    latitude_col: str = "latitude_deg",
    longitude_col: str = "longitude_deg",
) -> DataFrame:
    """Add the ``timezone`` of the polygon that contains each point, with no fallback to the nearest zone.

    Uses ray casting: a point is inside a polygon if an eastward ray crosses an odd number of edges, which
    excludes holes. Where polygons overlap, the lexicographically smallest name is used. Rings must be closed and
    must not cross the antimeridian.

    Each point joins to at most one grid cell, so the join never fans out and needs no re-aggregation.
    """
    lat = nan_to_null(latitude_col)
    lon = nan_to_null(longitude_col)

    def intersects_ray(edge: Column) -> Column:
        south, north = edge["south"], edge["north"]
        delta_lat = north["lat"] - south["lat"]
        intersection_lon = south["lon"] + F.try_divide(
            (lat - south["lat"]) * (north["lon"] - south["lon"]), delta_lat
        )
        return (south["lat"] <= lat) & (lat < north["lat"]) & (lon < intersection_lon)

    def timezone_if_inside(polygon: Column) -> Column:
        return F.when(
            F.size(F.filter(polygon["edges"], intersects_ray)) % 2 == 1,
            polygon["timezone"],
        )

    join_condition = (_grid_row(lat) == F.col("_row")) & (
        _grid_column(lon) == F.col("_column")
    )
    return (
        points.join(_polygons_by_cell(zones), join_condition, "left")
        .withColumn(
            "timezone", F.array_min(F.transform("_polygons", timezone_if_inside))
        )
        .drop("_row", "_column", "_polygons")
    )


def _polygons_by_cell(zones: DataFrame) -> DataFrame:
    """Index polygons by the grid cells they may overlap, keeping only the edges in each cell's grid row."""

    def overlaps_grid_row(edge: Column) -> Column:
        return F.col("_row").between(
            _grid_row(edge["south"]["lat"]), _grid_row(edge["north"]["lat"])
        )

    grid_rows = F.sequence(
        _grid_row(F.array_min("edges.south.lat")),
        _grid_row(F.array_max("edges.north.lat")),
    )
    longitudes = F.concat("edges.south.lon", "edges.north.lon")
    grid_columns = F.sequence(
        _grid_column(F.array_min(longitudes)), _grid_column(F.array_max(longitudes))
    )
    return (
        zones.select(
            "timezone", F.flatten(F.transform("rings", _ring_edges)).alias("edges")
        )
        .withColumn("_row", F.explode(grid_rows))
        .withColumn("edges", F.filter("edges", overlaps_grid_row))
        .withColumn("_column", F.explode(grid_columns))
        .groupBy("_row", "_column")
        .agg(F.collect_set(F.struct("timezone", "edges")).alias("_polygons"))
    )


def _ring_edges(ring: Column) -> Column:
    """Return a ring's edges, oriented south to north so that winding order cannot affect the arithmetic."""

    def make_edge(start: Column, end: Column) -> Column:
        northward = F.struct(start.alias("south"), end.alias("north"))
        southward = F.struct(end.alias("south"), start.alias("north"))
        return F.when(start["lat"] <= end["lat"], northward).otherwise(southward)

    edge_count = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count), make_edge
    )


def _grid_row(latitude: Column) -> Column:
    return F.floor(latitude / CELL_HEIGHT_DEG)


def _grid_column(longitude: Column) -> Column:
    return F.floor(longitude / CELL_WIDTH_DEG)
