"""Weather documents: loading, local time, flattening and reports.

Weather arrives as one JSON document per line. The weather table keeps the
document as a variant ``v`` beside ``t``, its observation time moved from UTC
to US Eastern wall-clock time. Queries read typed columns out of ``v``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions import documents
from wharf.functions.time import hour_bucket, to_local
from wharf.operators.loading import json_parser, valid_rows, weather_time_transform

WEATHER_SCHEMA = T.StructType(
    [T.StructField("v", T.VariantType()), T.StructField("t", T.TimestampNTZType())]
)

LOCAL_ZONE = "America/New_York"
KELVIN_OFFSET = 273.15  # kelvin to Celsius
REPORT_OFFSET = 214.84  # the offset used by the city report, kept for continuity with earlier reports
FOCUS_CITY_ID = 5128638  # New York, the city joined to trips
REPORT_CITY_NAME = "Rochester"

# Typed columns of a flattened observation: name, JSON path, type. The three
# temperatures are shifted by an offset after extraction.
FLAT_FIELDS = [
    ("city_id", "$.city.id", "bigint"),
    ("city_name", "$.city.name", "string"),
    ("country", "$.city.country", "string"),
    ("city_lat", "$.city.coord.lat", "double"),
    ("city_lon", "$.city.coord.lon", "double"),
    ("clouds", "$.clouds.all", "bigint"),
    ("temp_avg", "$.main.temp", "double"),
    ("temp_min", "$.main.temp_min", "double"),
    ("temp_max", "$.main.temp_max", "double"),
    ("weather_id", "$.weather[0].id", "bigint"),
    ("weather", "$.weather[0].main", "string"),
    ("weather_desc", "$.weather[0].description", "string"),
    ("weather_icon", "$.weather[0].icon", "string"),
    ("wind_dir", "$.wind.deg", "double"),
    ("wind_speed", "$.wind.speed", "double"),
]
TEMPERATURES = ("temp_avg", "temp_min", "temp_max")

FLAT_COLUMNS = ["observation_time"] + [name for name, _, _ in FLAT_FIELDS]


def parse_weather(stage: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stage lines parsed as weather rows: file_name, line_no, v, t, _reason."""
    return json_parser("v", weather_time_transform("v", zone))(stage)


def weather_documents(stage: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """The rows a weather load keeps, without writing them: v and t (plus lineage)."""
    return valid_rows(parse_weather(stage, zone), ["file_name", "line_no", "v", "t"])


def field(doc: Column, path: str, type_name: str) -> Column:
    """Typed value at a JSON path of a weather document."""
    return documents.get_typed(doc, path, type_name)


def flatten(
    weather: DataFrame,
    offset: float = KELVIN_OFFSET,
    fields: list[tuple[str, str, str]] | None = None,
    doc_col: str = "v",
    time_col: str = "t",
) -> DataFrame:
    """Typed columns from weather documents: observation_time then ``fields``.

    Missing keys, JSON nulls and empty arrays give NULL; keys match by case;
    numbers written as JSON strings convert; integer columns round a fraction
    half away from zero. Temperatures have ``offset`` subtracted.
    """
    fields = fields or FLAT_FIELDS
    doc = F.col(doc_col)
    cols = [F.col(time_col).alias("observation_time")]
    for name, path, type_name in fields:
        value = field(doc, path, type_name)
        if name in TEMPERATURES:
            value = value - F.lit(offset)
        cols.append(value.alias(name))
    return weather.select(cols)


def flatten_city(weather: DataFrame, city_id: int = FOCUS_CITY_ID, offset: float = KELVIN_OFFSET) -> DataFrame:
    """Flattened observations of one city id."""
    return flatten(weather, offset).where(F.col("city_id") == F.lit(city_id))


def city_report(weather: DataFrame, city_name: str = REPORT_CITY_NAME, offset: float = REPORT_OFFSET) -> DataFrame:
    """One city's observations, warmest first (NULL temperature first)."""
    doc = F.col("v")
    report = weather.select(
        F.col("t").alias("observation_time"),
        field(doc, "$.city.name", "string").alias("city_name"),
        field(doc, "$.city.country", "string").alias("country"),
        (field(doc, "$.main.temp", "double") - F.lit(offset)).alias("temp_avg"),
        (field(doc, "$.main.temp_min", "double") - F.lit(offset)).alias("temp_min"),
        (field(doc, "$.main.temp_max", "double") - F.lit(offset)).alias("temp_max"),
        field(doc, "$.weather[0].main", "string").alias("weather"),
        field(doc, "$.weather[0].description", "string").alias("weather_desc"),
        field(doc, "$.wind.deg", "double").alias("wind_dir"),
        field(doc, "$.wind.speed", "double").alias("wind_speed"),
    )
    return report.where(F.col("city_name").like(city_name)).orderBy(F.col("temp_avg").desc_nulls_first())


def type_counts(weather: DataFrame, city_name: str = REPORT_CITY_NAME) -> DataFrame:
    """Observations per weather type for one city name, most frequent first."""
    doc = F.col("v")
    return (
        weather.where(field(doc, "$.city.name", "string").like(city_name))
        .groupBy(field(doc, "$.weather[0].main", "string").alias("weather"))
        .agg(F.count(F.lit(1)).alias("weather_count"))
        .orderBy(F.col("weather_count").desc())
    )


def local_time(weather: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each document's UTC time, its wall-clock time in ``zone`` and that local hour."""
    doc = F.col("v")
    utc = documents.document_time_utc(doc, "$.time")
    local = to_local(utc, "UTC", zone)
    return weather.select(
        "file_name",
        "line_no",
        field(doc, "$.city.id", "bigint").alias("city_id"),
        utc.alias("utc_time"),
        local.alias("local_time"),
        hour_bucket(local).alias("local_hour"),
    )


def hourly_gaps(weather: DataFrame) -> DataFrame:
    """Per city, the UTC hours between its first and last observation that
    hold no observation or more than one: city_id, utc_hour, observations.

    The hours of each city's span are generated per city (bounded by the
    span, not by the data volume) and left-joined to the observed counts on
    (city, hour), a key with no hot values.
    """
    doc = F.col("v")
    hours = weather.select(
        field(doc, "$.city.id", "bigint").alias("city_id"),
        hour_bucket(documents.document_time_utc(doc, "$.time")).alias("utc_hour"),
    ).where(F.col("city_id").isNotNull() & F.col("utc_hour").isNotNull())
    observed = hours.groupBy("city_id", "utc_hour").agg(F.count(F.lit(1)).alias("observations"))
    span = observed.groupBy("city_id").agg(F.min("utc_hour").alias("lo"), F.max("utc_hour").alias("hi"))
    every_hour = span.select(
        "city_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("utc_hour")
    )
    return (
        every_hour.join(observed, ["city_id", "utc_hour"], "left")
        .select("city_id", "utc_hour", F.coalesce(F.col("observations"), F.lit(0)).alias("observations"))
        .where(F.col("observations") != 1)
    )
