"""Jobs whose result SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from aeroflux.plans import reports, steps
from tests.helpers import assert_same_rows

CASES = [
    (reports.velocity_summary, reports.VELOCITY_SUMMARY_SQL),
    (reports.velocity_summary_1m, reports.VELOCITY_SUMMARY_1M_SQL),
    (reports.velocity_stats_1s, reports.VELOCITY_STATS_1S_SQL),
    (reports.velocity_stats_1m, reports.VELOCITY_STATS_1M_SQL),
    (reports.event_time_bucket, reports.EVENT_TIME_BUCKET_SQL),
    (reports.event_time_column, reports.EVENT_TIME_COLUMN_SQL),
    (reports.conform_reports, reports.CONFORM_REPORTS_SQL),
    (reports.json_roundtrip, reports.JSON_ROUNDTRIP_SQL),
    (reports.country_slot, reports.COUNTRY_SLOT_SQL),
    (reports.country_lookup, reports.COUNTRY_LOOKUP_SQL),
    (reports.country_report_counts, reports.COUNTRY_REPORT_COUNTS_SQL),
    (reports.address_lookup_failures, reports.ADDRESS_LOOKUP_FAILURES_SQL),
    (reports.late_report_stats, reports.LATE_REPORT_STATS_SQL),
    (reports.address_book, reports.ADDRESS_BOOK_SQL),
    (reports.late_report_corrections, reports.LATE_REPORT_CORRECTIONS_SQL),
    (reports.plane_itinerary, reports.PLANE_ITINERARY_SQL),
    (reports.plane_activity, reports.PLANE_ACTIVITY_SQL),
    (reports.busiest_seconds, reports.BUSIEST_SECONDS_SQL),
    (reports.pair_distances, reports.PAIR_DISTANCES_SQL),
    (reports.nearest_planes, reports.NEAREST_PLANES_SQL),
    (reports.nearest_plane_ids, reports.NEAREST_PLANE_IDS_SQL),
    (reports.neighbour_pair_counts, reports.NEIGHBOUR_PAIR_COUNTS_SQL),
    (reports.closest_approach_per_pair, reports.CLOSEST_APPROACH_PER_PAIR_SQL),
    (reports.reports_without_neighbours, reports.REPORTS_WITHOUT_NEIGHBOURS_SQL),
    (reports.enrich_reports, reports.ENRICH_REPORTS_SQL),
    (reports.enriched_archive_by_day, reports.ENRICHED_ARCHIVE_BY_DAY_SQL),
    (reports.plane_encounters, reports.PLANE_ENCOUNTERS_SQL),
    (reports.incremental_archive, reports.INCREMENTAL_ARCHIVE_SQL),
    (steps.partition_offset_ranges, steps.PARTITION_OFFSET_RANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, root), sql, root) >= 0
