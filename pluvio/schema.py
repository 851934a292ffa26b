"""Column names and Spark schemas of observations and landed payloads."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload field -> observations column, for history responses. Top-level fields
# first, then the fields nested under ``metric``.
HISTORY_TOP_LEVEL_RENAMES: dict[str, str] = {
    "stationID": "station_id",
    "obsTimeUtc": "obs_time_utc",
    "obsTimeLocal": "obs_time_local",
    "lat": "latitude",
    "lon": "longitude",
    "solarRadiationHigh": "solar_radiation_high",
    "uvHigh": "uv_high",
    "winddirAvg": "wind_direction_avg",
    "humidityHigh": "humidity_high",
    "humidityLow": "humidity_low",
    "humidityAvg": "humidity_avg",
    "qcStatus": "qc_status",
}
HISTORY_METRIC_RENAMES: dict[str, str] = {
    "tempHigh": "temperature_high",
    "tempLow": "temperature_low",
    "tempAvg": "temperature_avg",
    "windspeedHigh": "wind_speed_high",
    "windspeedLow": "wind_speed_low",
    "windspeedAvg": "wind_speed_avg",
    "windgustHigh": "wind_gust_high",
    "windgustLow": "wind_gust_low",
    "windgustAvg": "wind_gust_avg",
    "dewptHigh": "dew_point_high",
    "dewptLow": "dew_point_low",
    "dewptAvg": "dew_point_avg",
    "windchillHigh": "wind_chill_high",
    "windchillLow": "wind_chill_low",
    "windchillAvg": "wind_chill_avg",
    "heatindexHigh": "heat_index_high",
    "heatindexLow": "heat_index_low",
    "heatindexAvg": "heat_index_avg",
    "pressureMax": "pressure_max",
    "pressureMin": "pressure_min",
    "pressureTrend": "pressure_trend",
    "precipRate": "precipitation_rate",
    "precipTotal": "precipitation_total",
}

# Fields of a current-conditions item -> flattened column.
CURRENT_TOP_LEVEL_RENAMES: dict[str, str] = {
    "stationID": "station_id",
    "obsTimeUtc": "obs_time_utc",
    "obsTimeLocal": "obs_time_local",
    "lat": "latitude",
    "lon": "longitude",
    "neighborhood": "neighborhood",
    "country": "country",
    "softwareType": "software_type",
    "qcStatus": "qc_status",
    "solarRadiation": "solar_radiation",
    "uv": "uv",
    "winddir": "wind_direction",
    "humidity": "humidity",
}
CURRENT_METRIC_RENAMES: dict[str, str] = {
    "temp": "temperature",
    "heatIndex": "heat_index",
    "dewpt": "dew_point",
    "windChill": "wind_chill",
    "windSpeed": "wind_speed",
    "windGust": "wind_gust",
    "pressure": "pressure",
    "precipRate": "precipitation_rate",
    "precipTotal": "precipitation_total",
    "elev": "elevation",
}

_TEXT_FIELDS = {"station_id", "neighborhood", "country", "software_type"}
_TIME_FIELDS = {"obs_time_utc", "obs_time_local"}
_INT_FIELDS = {"qc_status"}


def _column_type(name: str) -> T.DataType:
    if name in _TEXT_FIELDS:
        return T.StringType()
    if name == "obs_time_utc":
        return T.TimestampType()
    if name == "obs_time_local":
        return T.TimestampNTZType()
    if name in _INT_FIELDS:
        return T.IntegerType()
    return T.DoubleType()


# The 35 canonical observation columns, in table order.
CANONICAL_COLUMNS: list[str] = [
    *HISTORY_TOP_LEVEL_RENAMES.values(),
    *HISTORY_METRIC_RENAMES.values(),
]

MEASUREMENTS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, _column_type(c)) for c in CANONICAL_COLUMNS]
)

CURRENT_COLUMNS: list[str] = [
    *CURRENT_TOP_LEVEL_RENAMES.values(),
    *CURRENT_METRIC_RENAMES.values(),
]


def _payload_item_schema(top: dict[str, str], metric: dict[str, str], extra: list[T.StructField]) -> T.StructType:
    """JSON schema of one observation item.

    Times are read as text and converted afterwards (unparseable text becomes
    null); every other value is read with its final type, so a value of the
    wrong JSON type becomes null instead of failing the landing.
    """
    fields = []
    for field, column in top.items():
        dtype = T.StringType() if column in _TIME_FIELDS else _column_type(column)
        fields.append(T.StructField(field, dtype))
    fields.extend(extra)
    fields.append(
        T.StructField(
            "metric",
            T.StructType([T.StructField(f, _column_type(c)) for f, c in metric.items()]),
        )
    )
    return T.StructType(fields)


HISTORY_ITEM_SCHEMA = _payload_item_schema(
    HISTORY_TOP_LEVEL_RENAMES,
    HISTORY_METRIC_RENAMES,
    [T.StructField("tz", T.StringType()), T.StructField("epoch", T.LongType())],
)
CURRENT_ITEM_SCHEMA = _payload_item_schema(CURRENT_TOP_LEVEL_RENAMES, CURRENT_METRIC_RENAMES, [])

HISTORY_BODY_SCHEMA = T.StructType([T.StructField("observations", T.ArrayType(HISTORY_ITEM_SCHEMA))])
CURRENT_BODY_SCHEMA = T.StructType([T.StructField("observations", T.ArrayType(CURRENT_ITEM_SCHEMA))])

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Formats of the dates and times inside landing paths.
REQUEST_DATE_FORMAT = "yyyyMMdd"
FETCH_TIME_FORMAT = "yyyyMMdd_HHmmss"


def canonical_columns(df):
    """Rename payload field names (``stationID``, ``metric.tempAvg`` ...) to the
    canonical observation columns and cast them to their types.

    Names that are absent are ignored and other columns pass through
    unchanged, so the function suits any flattened frame of history items.
    """
    from pyspark.sql import functions as F

    renames = {**HISTORY_TOP_LEVEL_RENAMES, **{f"metric.{k}": v for k, v in HISTORY_METRIC_RENAMES.items()}}
    out = []
    for c in df.columns:
        if c in renames:
            target = renames[c]
            col = F.col(f"`{c}`")
            if target == "obs_time_utc":
                col = col.cast("string").try_cast("timestamp")
            elif target == "obs_time_local":
                col = col.cast("string").try_cast("timestamp_ntz")
            else:
                col = col.try_cast(_column_type(target))
            out.append(col.alias(target))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)
