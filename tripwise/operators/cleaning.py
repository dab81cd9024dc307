"""Cleaning of the raw text export into typed interim deliveries.

Every step is row-local, so cleaning is one narrow stage with no shuffle;
duplicates are kept on purpose (profiling counts them, training removes
them after clipping).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.config import (
    EXPORT_COLUMNS,
    EXPORT_DISTANCE_COLUMNS,
    EXPORT_TIMESTAMP_COLUMNS,
    LOCAL_ZONE,
    MISSING_MARKER,
)

# The export as written: every column text except the delivery time.
EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c == "ATD" else T.StringType(), True) for c in EXPORT_COLUMNS]
)

INTERIM_COLUMNS = [
    "delivery_trip_uuid",
    "region",
    "territory",
    "country_name",
    "workflow_uuid",
    "driver_uuid",
    "courier_flow",
    "geo_archetype",
    "merchant_surface",
    "order_final_state_timestamp_local",
    "eater_request_timestamp_local",
    "pickup_distance",
    "dropoff_distance",
    "ATD",
    "restaurant_offered_timestamp_local",
]

# yyyy-MM-dd HH:mm:ss with an optional fraction of up to nine digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_missing_cell(c: Column, data_type: T.DataType, token: str = MISSING_MARKER) -> Column:
    """A cell is missing when it is null (or NaN) or, for text, exactly the marker."""
    if isinstance(data_type, T.StringType):
        return c.isNull() | (c == F.lit(token))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def row_has_missing(df: DataFrame, token: str = MISSING_MARKER) -> Column:
    cond = F.lit(False)
    for f in df.schema.fields:
        cond = cond | is_missing_cell(F.col(f.name), f.dataType, token)
    return cond


def drop_sentinel_rows(df: DataFrame, token: str = MISSING_MARKER) -> DataFrame:
    """Step 1: drop rows in which any cell is null or exactly the marker."""
    return df.filter(~row_has_missing(df, token))


def sentinel_to_null(df: DataFrame, token: str = MISSING_MARKER) -> DataFrame:
    """Step 2: null each text cell that contains the marker anywhere."""
    texts = set(string_columns(df))
    return df.select(*[
        F.when(~F.col(c).contains(token), F.col(c)).alias(c) if c in texts else F.col(c)
        for c in df.columns
    ])


def parse_timestamp(c: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Text in the export's timestamp form to TIMESTAMP_NTZ; anything else (or an impossible date) is null."""
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_decimal(c: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Plain decimal text to double; 'bad', '1,250', 'NaN' or exponents become null."""
    return F.when(c.rlike(pattern), c.try_cast("double"))


def coerce_timestamps(df: DataFrame, cols: list[str] = EXPORT_TIMESTAMP_COLUMNS, strict: bool = False) -> DataFrame:
    """Step 3: bad text becomes null, or, when strict, fails the job (for inputs that must be clean)."""
    if strict:
        return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in cols if c in df.columns})
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in cols if c in df.columns})


def coerce_numeric(df: DataFrame, cols: list[str] = EXPORT_DISTANCE_COLUMNS) -> DataFrame:
    """Step 4."""
    return df.withColumns({c: parse_decimal(F.col(c)) for c in cols if c in df.columns})


def utc_to_local(df: DataFrame, col: str = "restaurant_offered_timestamp_utc",
                 new_col: str = "restaurant_offered_timestamp_local", zone: str = LOCAL_ZONE) -> DataFrame:
    """Step 5: the local wall-clock time is appended last and the UTC column dropped."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(col))
    return df.withColumn(new_col, local).drop(col)


def type_export(raw: DataFrame, token: str = MISSING_MARKER) -> DataFrame:
    """Steps 2 to 4 only: the export typed without dropping rows (for profiling)."""
    return coerce_numeric(coerce_timestamps(sentinel_to_null(raw.select(*EXPORT_COLUMNS), token)))


def clean_deliveries(raw: DataFrame, token: str = MISSING_MARKER, zone: str = LOCAL_ZONE) -> DataFrame:
    """The five cleaning steps in order; one row per surviving export row, 15 columns."""
    df = drop_sentinel_rows(raw.select(*EXPORT_COLUMNS), token)
    df = sentinel_to_null(df, token)
    df = coerce_timestamps(df)
    df = coerce_numeric(df)
    df = utc_to_local(df, zone=zone)
    return df.select(*INTERIM_COLUMNS)


def cleaning_rejects(raw: DataFrame, token: str = MISSING_MARKER) -> DataFrame:
    """Rows that step 1 drops, with the first column (in export order) that caused it."""
    df = raw.select(*EXPORT_COLUMNS)
    reason = None
    for f in df.schema.fields:
        cond = is_missing_cell(F.col(f.name), f.dataType, token)
        reason = F.when(cond, F.lit(f.name)) if reason is None else reason.when(cond, F.lit(f.name))
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
