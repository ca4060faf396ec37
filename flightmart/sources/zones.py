"""Read time zone boundary polygons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.schemas import ZONE_POLYGONS, to_ddl

_POLYGON_TYPE = "array<array<array<double>>>"


def read_zones(
    spark: SparkSession, path: str, name_property: str = "tzid"
) -> DataFrame:
    """Read one row per polygon from Parquet or from a ``.geojsonl`` file with one GeoJSON feature per line."""
    if not path.endswith(".geojsonl"):
        return spark.read.schema(to_ddl(ZONE_POLYGONS)).parquet(path)
    features_df = spark.read.schema(
        f"properties struct<`{name_property}`: string>, geometry struct<type: string, coordinates: string>"
    ).json(path, mode="FAILFAST")
    geom_type = F.col("geometry.type")
    polygons = F.when(
        geom_type == "Polygon",
        F.array(F.from_json("geometry.coordinates", _POLYGON_TYPE)),
    ).when(
        geom_type == "MultiPolygon",
        F.from_json("geometry.coordinates", f"array<{_POLYGON_TYPE}>"),
    )
    return features_df.select(
        F.col("properties")[name_property].alias("timezone"),
        F.explode(polygons).alias("rings"),
    ).withColumn(
        "rings", F.transform("rings", lambda ring: F.transform(ring, _to_point_struct))
    )


def _to_point_struct(position: Column) -> Column:
    return F.struct(position[0].alias("lon"), position[1].alias("lat"))
