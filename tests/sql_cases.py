"""Map each built-in query that can be expressed in SQL to its reference SQL."""

from tapledger.queries import (
    bronze,
    directory,
    duplicates,
    fetching,
    gold,
    history,
    landed_files,
    places,
    quality,
    silver,
    streams,
    upkeep,
)

SQL_CASES = {
    bronze.paged_ingest: bronze.PAGE_RESULTS_SQL,
    bronze.live_source_ingest: bronze.PAGE_RESULTS_SQL,
    bronze.bronze_job: bronze.FETCHED_LINES_SQL,
    bronze.bronze_append_job: bronze.APPENDED_LINE_COPIES_SQL,
    bronze.bronze_resume: bronze.RESUMED_PAGES_SQL,
    bronze.raw_land_overwrite: bronze.ARCHIVED_LINES_SQL,
    bronze.raw_land_append: bronze.DOUBLED_LINE_COPIES_SQL,
    bronze.json_page_scan: bronze.RAW_RECORDS_SQL,
    silver.trim_strings: silver.TRIMMED_RECORDS_SQL,
    silver.lenient_cast: silver.CONVERTED_COORDINATES_SQL,
    silver.trim_and_cast: silver.CLEANED_RECORDS_SQL,
    silver.dedup_by_key: silver.LATEST_RECORDS_SQL,
    silver.table_scan: silver.ALL_LISTINGS_SQL,
    silver.table_publish: silver.ALL_LISTINGS_SQL,
    silver.table_preview: silver.FIRST_LISTINGS_SQL,
    silver.table_overwrite: silver.LATEST_BATCH_SQL,
    silver.country_partition_overwrite: silver.REPLACED_COUNTRIES_SQL,
    gold.count_per_type: gold.TYPE_COUNTS_SQL,
    gold.count_per_country: gold.COUNTRY_COUNTS_SQL,
    gold.gold_job: gold.LISTING_REPORTS_SQL,
    gold.full_refresh_job: gold.FETCHED_REPORTS_SQL,
    gold.refresh_restart: gold.ARCHIVED_REPORTS_SQL,
    fetching.ingest_audit: fetching.WORKER_AUDIT_SQL,
    fetching.source_total_check: fetching.FEED_TOTALS_SQL,
    fetching.retry_yield: fetching.RETRY_YIELD_SQL,
    fetching.run_outcomes: fetching.RUN_GRADES_SQL,
    fetching.missing_page_ranges: fetching.MISSING_RANGES_SQL,
    fetching.request_pacing_audit: fetching.SHORT_PAUSES_SQL,
    fetching.source_health_daily: fetching.DAILY_HEALTH_SQL,
    fetching.peak_requests_in_flight: fetching.DAILY_PEAKS_SQL,
    landed_files.landing_manifest: landed_files.FILE_MANIFEST_SQL,
    landed_files.landing_compaction: landed_files.DISTINCT_LINES_SQL,
    landed_files.landing_retention: landed_files.LIVE_RECORDS_PER_FILE_SQL,
    landed_files.corrupt_line_quarantine: landed_files.CORRUPT_LINES_SQL,
    landed_files.schema_drift_report: landed_files.FIELD_TYPES_SQL,
    landed_files.unknown_field_rescue: landed_files.UNKNOWN_FIELDS_SQL,
    landed_files.silver_provenance: landed_files.RECORD_ORIGINS_SQL,
    landed_files.layer_reconciliation: landed_files.LAYER_FIGURES_SQL,
    quality.record_validation: quality.RULE_VIOLATIONS_SQL,
    quality.batch_quality_gate: quality.BATCH_DECISIONS_SQL,
    quality.column_profile: quality.FIELD_PROFILES_SQL,
    quality.coordinate_cast_audit: quality.COORDINATE_OUTCOMES_SQL,
    quality.key_conflicts: quality.CONFLICTING_KEYS_SQL,
    quality.late_arrival_report: quality.ARRIVAL_DELAYS_SQL,
    quality.country_volume_anomalies: quality.COUNTRY_VOLUMES_SQL,
    history.silver_upsert: history.MERGED_LISTINGS_SQL,
    history.silver_history: history.LISTING_VERSIONS_SQL,
    history.silver_as_of: history.KNOWN_LISTINGS_SQL,
    history.snapshot_diff: history.REFRESH_CHANGES_SQL,
    history.listing_presence: history.BATCH_PRESENCE_SQL,
    history.golden_record: history.GOLDEN_RECORDS_SQL,
    history.type_transitions: history.TYPE_TRANSITIONS_SQL,
    history.gold_incremental: history.COUNTS_PER_BATCH_SQL,
    history.gold_backfill_daily: history.COUNTS_PER_DAY_SQL,
    directory.location_type_rollup: directory.LOCATION_ROLLUP_SQL,
    directory.type_mix_by_country: directory.TYPE_MIX_SQL,
    directory.top_cities: directory.TOP_CITIES_SQL,
    directory.standard_country_counts: directory.STANDARD_COUNTRIES_SQL,
    directory.country_spelling_suggestions: directory.SUGGESTED_COUNTRIES_SQL,
    directory.contact_normalization: directory.NORMALIZED_CONTACTS_SQL,
    directory.website_chains: directory.SHARED_WEBSITES_SQL,
    directory.completeness_by_country: directory.COMPLETENESS_SQL,
    places.grid_density: places.GRID_CELLS_SQL,
    places.nearest_listings: places.NEAREST_NEIGHBOURS_SQL,
    places.coordinate_outliers: places.FAR_FROM_CITY_SQL,
    places.coordinate_repair: places.REPAIRED_COORDINATES_SQL,
    places.coordinate_backfill: places.FILLED_COORDINATES_SQL,
    places.density_clusters: places.DISTRICTS_SQL,
    duplicates.entity_clusters: duplicates.LINKED_LISTINGS_SQL,
    upkeep.failsafe_publish_job: upkeep.PHASE_COUNTS_SQL,
    streams.incremental_refresh_job: streams.REFRESHED_LISTINGS_SQL,
    streams.stream_landing_to_silver: streams.LAST_LANDED_LISTINGS_SQL,
    streams.stream_gold_counts: streams.LATEST_REPORTS_SQL,
    streams.stream_change_alerts: streams.CONTRADICTIONS_SQL,
    streams.stream_request_windows: streams.SLIDING_FAILURE_RATES_SQL,
    streams.stream_failure_bursts: streams.FAILURE_BURSTS_SQL,
    streams.stream_run_completion: streams.RUN_PROGRESS_SQL,
}
