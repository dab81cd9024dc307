"""Constants shared across the package: markers, zones, column roles."""

from __future__ import annotations

# The two characters backslash and N that the raw export uses for a missing value.
MISSING_MARKER = "\\N"

# Local clock of the deliveries; UTC-6 all year in 2025.
LOCAL_ZONE = "America/Mexico_City"

# Country kept by the weekly load.
DEFAULT_COUNTRY = "MX"

# Raw export columns, in table order; all text except ATD.
EXPORT_COLUMNS = [
    "delivery_trip_uuid",
    "region",
    "territory",
    "country_name",
    "workflow_uuid",
    "driver_uuid",
    "courier_flow",
    "geo_archetype",
    "merchant_surface",
    "restaurant_offered_timestamp_utc",
    "order_final_state_timestamp_local",
    "eater_request_timestamp_local",
    "pickup_distance",
    "dropoff_distance",
    "ATD",
]

EXPORT_TIMESTAMP_COLUMNS = [
    "restaurant_offered_timestamp_utc",
    "order_final_state_timestamp_local",
    "eater_request_timestamp_local",
]
EXPORT_DISTANCE_COLUMNS = ["pickup_distance", "dropoff_distance"]

# The five grouping dimensions of the export.
DIMENSION_COLUMNS = ["region", "territory", "courier_flow", "geo_archetype", "merchant_surface"]

# Columns turned into integer codes, in output order.
CATEGORY_COLUMNS = ["courier_flow", "geo_archetype", "merchant_surface", "territory"]

# Complexity score of each courier flow; flows not listed, and null, score 4.
COURIER_COMPLEXITY = {
    "Motorbike": 1,
    "EatsPartner": 1,
    "Logistics": 2,
    "RideShare": 2,
    "Fleet": 2,
    "SUV": 3,
    "Onboarder": 3,
}
COURIER_COMPLEXITY_DEFAULT = 4

# Day parts and their alphabetical codes.
DAY_PART_CODES = {"afternoon": 0, "evening": 1, "morning": 2, "night": 3}

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Model roles: 25 ordered features and the label.
TARGET = "ATD"
ID_COLUMN = "delivery_trip_uuid"
DATE_COLUMN = "restaurant_offered_timestamp_local"
FEATURES = [
    "pickup_distance",
    "dropoff_distance",
    "order_hour",
    "order_dayofweek",
    "order_weekend",
    "order_time_of_day_encoded",
    "delivery_duration_minutes",
    "preparation_time_minutes",
    "delivery_hour",
    "total_distance_km",
    "distance_ratio",
    "long_delivery_flag",
    "courier_flow_encoded",
    "geo_archetype_encoded",
    "merchant_surface_encoded",
    "territory_encoded",
    "courier_flow_complexity_score",
    "is_peak_hour",
    "estimated_speed_kmh",
    "is_short_trip_long_time",
    "relative_prep_time",
    "is_high_traffic_suspected",
    "speed_below_threshold",
    "rain",
    "temp",
]

# Features that use the label or the final-state time, and so leak the target.
LEAKY_FEATURES = [
    "delivery_duration_minutes",
    "delivery_hour",
    "estimated_speed_kmh",
    "is_short_trip_long_time",
    "relative_prep_time",
    "is_high_traffic_suspected",
    "speed_below_threshold",
]
LEAK_FREE_FEATURES = [f for f in FEATURES if f not in LEAKY_FEATURES]

# Columns clipped at their 1st and 99th percentiles before training.
WINSORIZED_COLUMNS = ["ATD", "pickup_distance", "dropoff_distance", "total_distance_km"]

# Measures plotted against delivery time on the dashboard.
SCATTER_MEASURES = [
    "pickup_distance",
    "dropoff_distance",
    "total_distance_km",
    "preparation_time_minutes",
]
