"""Registry of the jobs exposed by the CLI, keyed by name."""

from epimart.plans.cases import editions, history, totals, trends, wide_series
from epimart.plans.doses import counts
from epimart.plans.feeds import deliveries, inspection
from epimart.plans.geography import hierarchy, maps
from epimart.plans.listings import lookups as lookup_listings
from epimart.plans.listings import reports, working_tables
from epimart.plans.loads import case_feeds, vaccination_feeds
from epimart.plans.models import (
    curves,
    forecasts,
    imputation,
    nowcast,
    reproduction,
    second_dose,
)
from epimart.plans.quality import lookups, reporting, rules
from epimart.plans.serving import charts, exports, refresh, release, smoke, states
from epimart.plans.vaccinations import coverage, daily, products
from epimart.streaming import cases as case_streams
from epimart.streaming import doses as dose_streams
from epimart.streaming import vaccinations as vaccination_streams

_ALL_JOBS = (
    case_feeds.reload_global_cases,
    case_feeds.replay_quarantined_lines,
    case_feeds.append_global_cases,
    case_feeds.reload_india_cases,
    case_feeds.reload_us_cases,
    case_feeds.append_us_cases,
    case_feeds.load_daily_reports,
    vaccination_feeds.load_global_vaccinations,
    vaccination_feeds.load_vaccinations_by_age,
    vaccination_feeds.load_vaccinations_by_manufacturer,
    vaccination_feeds.load_locations,
    vaccination_feeds.load_vaccination_feeds,
    vaccination_feeds.consolidate_country_files,
    vaccination_feeds.reload_country_vaccinations,
    inspection.stage_gzip_files,
    inspection.load_audit,
    inspection.infer_feed_schemas,
    inspection.country_file_dates,
    inspection.header_drift_report,
    deliveries.feed_deliveries,
    deliveries.resent_files,
    charts.dashboard_chart_datasets,
    exports.country_extracts,
    exports.country_chart_table,
    exports.state_chart_table,
    exports.export_vaccinations_csv,
    exports.export_vaccinations_json,
    release.publish_vaccination_dataset,
    refresh.refresh_serving_tables,
    smoke.warehouse_smoke_check,
    states.india_latest_snapshot,
    states.latest_regional_snapshot,
    states.india_vaccination_mart,
    states.us_vaccination_mart,
    states.state_dashboard_board,
    history.upsert_restated_reports,
    history.compact_case_history,
    history.repair_cumulative_cases,
    history.recode_country_names,
    history.restatement_impact,
    history.unify_place_spellings,
    totals.country_daily_cases,
    totals.world_case_totals,
    totals.continent_world_cases,
    totals.top_states_by_day,
    totals.top_countries_by_day,
    totals.case_fatality_ratio,
    totals.state_weekly_incidence,
    totals.us_test_positivity,
    trends.case_doubling_time,
    trends.surge_episodes,
    trends.case_death_lag,
    trends.approx_new_case_quantiles,
    editions.load_series_edition,
    wide_series.wide_series_to_long,
    wide_series.reports_to_wide_series,
    wide_series.reconcile_series_with_reports,
    coverage.vaccinations_per_hundred,
    coverage.flag_aggregate_rows,
    coverage.continent_world_rollup,
    coverage.vaccination_milestones,
    coverage.cases_with_vaccination_coverage,
    coverage.build_us_vaccination_metrics,
    coverage.india_vaccination_profile,
    coverage.continent_world_coverage,
    daily.daily_vaccinations_raw,
    daily.fill_daily_gaps,
    daily.smoothed_daily_vaccinations,
    daily.us_daily_vaccinations_raw,
    daily.us_smoothed_daily_vaccinations,
    daily.build_vaccinations_table,
    daily.build_us_vaccinations_table,
    products.vaccines_by_location,
    products.location_summary,
    products.vaccine_list_history,
    products.manufacturer_shares,
    products.vaccine_reach,
    counts.dose_totals,
    counts.doses_to_daily_series,
    counts.coverage_by_age_group,
    counts.approx_people_vaccinated,
    counts.approx_busiest_sites,
    lookups.countries_missing_from_lookup,
    lookups.locations_missing_from_population,
    lookups.states_missing_from_codes,
    lookups.suggest_country_recodes,
    lookups.resolve_recode_chains,
    reporting.place_freshness,
    reporting.reporting_gaps,
    reporting.backlog_spikes,
    rules.validate_case_reports,
    rules.validate_vaccination_reports,
    hierarchy.location_hierarchy_doses,
    maps.case_map_grid,
    maps.outbreak_clusters,
    curves.cluster_case_curves,
    forecasts.forecast_confirmed_cases,
    forecasts.project_vaccination_trend,
    imputation.impute_people_vaccinated,
    second_dose.predict_second_dose_return,
    nowcast.nowcast_daily_doses,
    reproduction.state_reproduction_number,
    case_streams.stream_case_files,
    case_streams.stream_india_case_files,
    case_streams.stream_latest_per_place,
    case_streams.stream_latest_india_doses,
    case_streams.stream_country_totals,
    case_streams.stream_india_cases_with_doses,
    dose_streams.stream_daily_doses,
    dose_streams.stream_course_completions,
    dose_streams.stream_site_sessions,
    vaccination_streams.stream_us_vaccination_mart,
    vaccination_streams.stream_vaccination_changes,
    lookup_listings.coded_india_vaccinations,
    lookup_listings.case_reports_with_region,
    lookup_listings.case_reports_of_unlisted_countries,
    lookup_listings.country_lookup_entries,
    lookup_listings.recoded_vaccination_reports,
    reports.input_table_sizes,
    reports.country_case_reports,
    reports.reported_case_counts,
    reports.reporting_places,
    reports.state_last_updates,
    reports.series_without_coordinates,
    reports.country_series_totals,
    reports.location_daily_figures,
    reports.hospital_load,
    reports.us_course_completion,
    reports.us_vaccinations_in_order,
    reports.us_vaccinations_with_country,
    reports.india_vaccinations_in_common_terms,
    reports.india_people_vaccinated,
    reports.all_vaccination_reports,
    reports.latest_vaccination_reports,
    working_tables.published_input,
    working_tables.india_case_table,
    working_tables.us_history_in_feed_layout,
    working_tables.us_history_with_staged_reports,
    working_tables.export_case_reports,
    working_tables.export_state_codes,
    working_tables.restage_case_files,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
