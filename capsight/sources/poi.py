"""Points of interest from raw map elements.

Map extracts arrive as elements with a list of key/value tags. A place is
kept when it lies in the box and its amenity or shop tag names a
retail-relevant kind (substring match, case-sensitive) or it is a tourist
attraction. Its type is the first non-empty of amenity, shop and tourism,
as written, so the set of types stays open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.config import (AMENITY_PATTERNS, DEFAULTS, SHOP_PATTERNS, TOURISM_VALUE,
                             Settings)


def tag_value(tags: Column, key: str) -> Column:
    """Value of the first tag with this key; null when absent or untagged."""
    return F.get(F.filter(tags, lambda t: t["k"] == F.lit(key)), 0)["v"]


def _contains_any(col: Column, words) -> Column:
    cond = None
    for w in words:
        c = F.contains(col, F.lit(w))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def poi_extract(elements: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """(element_id, poi_type, lat, lon) per distinct kept element."""
    box = settings.poi_box
    tagged = elements.select(
        "element_id", "lat", "lon",
        tag_value(F.col("tags"), "amenity").alias("amenity"),
        tag_value(F.col("tags"), "shop").alias("shop"),
        tag_value(F.col("tags"), "tourism").alias("tourism"))
    keep = (F.col("lat").between(box.lat_min, box.lat_max)
            & F.col("lon").between(box.lon_min, box.lon_max)
            & (_contains_any(F.col("amenity"), AMENITY_PATTERNS)
               | _contains_any(F.col("shop"), SHOP_PATTERNS)
               | F.coalesce(F.col("tourism") == F.lit(TOURISM_VALUE), F.lit(False))))
    poi_type = F.coalesce(F.nullif(F.col("amenity"), F.lit("")),
                          F.nullif(F.col("shop"), F.lit("")),
                          F.nullif(F.col("tourism"), F.lit("")))
    kept = tagged.where(keep).select("element_id", poi_type.alias("poi_type"), "lat", "lon")
    # Repeated element rows are identical copies from overlapping extracts.
    return kept.dropDuplicates(["element_id"])


ELEMENT_JSON_SCHEMA = (
    "elements array<struct<type: string, id: bigint, lat: double, lon: double, "
    "tags: map<string, string>>>")


def read_poi_json(spark, path: str) -> DataFrame:
    """Map elements from stored JSON extracts (``{"elements": [...]}`` per
    document) in the shape of the element table: id, type, lat, lon, tags.
    Documents without ``elements`` and elements without ``tags`` are allowed."""
    raw = spark.read.schema(ELEMENT_JSON_SCHEMA).option("multiLine", "true").json(path)
    el = raw.select(F.explode("elements").alias("e"))
    tags = F.transform(F.map_entries(F.col("e.tags")),
                       lambda kv: F.struct(kv["key"].alias("k"), kv["value"].alias("v")))
    return el.select(
        F.col("e.id").alias("element_id"),
        F.coalesce(F.col("e.type"), F.lit("node")).alias("element_type"),
        F.col("e.lat").alias("lat"), F.col("e.lon").alias("lon"),
        tags.alias("tags"))
