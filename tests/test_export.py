"""Export cleaning, features and profile jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripwise.plans import export_jobs, export_sql
from tripwise.streaming import jobs as streaming_jobs

CASES = [
    (export_jobs.clean_deliveries_job, export_sql.CLEAN_DELIVERIES_SQL),
    (export_jobs.cleaning_rejects_job, export_sql.CLEANING_REJECTS_SQL),
    (streaming_jobs.streaming_clean_deliveries_job, export_sql.STREAMING_CLEAN_DELIVERIES_SQL),
    (export_jobs.delivery_features_job, export_sql.DELIVERY_FEATURES_SQL),
    (export_jobs.export_to_processed_job, export_sql.EXPORT_TO_PROCESSED_SQL),
    (export_jobs.order_time_features_job, export_sql.ORDER_TIME_FEATURES_SQL),
    (export_jobs.stage_durations_job, export_sql.STAGE_DURATIONS_SQL),
    (export_jobs.distance_features_job, export_sql.DISTANCE_FEATURES_SQL),
    (export_jobs.category_codes_job, export_sql.CATEGORY_CODES_SQL),
    (export_jobs.speed_flags_job, export_sql.SPEED_FLAGS_SQL),
    (export_jobs.weather_join_job, export_sql.WEATHER_JOIN_SQL),
    (export_jobs.category_dictionary_job, export_sql.CATEGORY_DICTIONARY_SQL),
    (export_jobs.weather_coverage_job, export_sql.WEATHER_COVERAGE_SQL),
    (export_jobs.atd_definition_check_job, export_sql.ATD_DEFINITION_CHECK_SQL),
    (export_jobs.export_preview_job, export_sql.EXPORT_PREVIEW_SQL),
    (export_jobs.export_table_info_job, export_sql.EXPORT_TABLE_INFO_SQL),
    (export_jobs.describe_categorical_job, export_sql.DESCRIBE_CATEGORICAL_SQL),
    (export_jobs.distinct_values_job, export_sql.DISTINCT_VALUES_SQL),
    (export_jobs.duplicate_count_job, export_sql.DUPLICATE_COUNT_SQL),
    (export_jobs.sentinel_counts_job, export_sql.SENTINEL_COUNTS_SQL),
    (export_jobs.sentinel_rows_job, export_sql.SENTINEL_ROWS_SQL),
    (export_jobs.describe_numeric_job, export_sql.DESCRIBE_NUMERIC_SQL),
    (export_jobs.top_values_job, export_sql.TOP_VALUES_SQL),
    (export_jobs.numeric_histograms_job, export_sql.NUMERIC_HISTOGRAMS_SQL),
    (export_jobs.box_stats_job, export_sql.BOX_STATS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)
