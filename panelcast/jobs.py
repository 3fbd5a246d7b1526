"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

from panelcast.plans import (climate, comparisons, exports, forecasting, gaps, indicators, panel, preparation, quality,
                             releases, series)
from panelcast.streaming import deliveries

JOBS = {
    # deliveries and the current series
    "series_ingest": series.series_ingest,
    "series_quarantine": series.series_quarantine,
    "absolute_temperatures": series.absolute_temperatures,
    "manifest_ordinals": series.manifest_ordinals,
    "load_audit": series.load_audit,
    "revision_diff": series.revision_diff,
    "orphan_series_files": series.orphan_series_files,
    "manifest_without_series": series.manifest_without_series,
    "series_coverage": series.series_coverage,
    "delivery_lateness": series.delivery_lateness,
    "panel_change_log": series.panel_change_log,
    "series_releases": releases.series_releases,
    "series_upsert_merge": deliveries.series_upsert_merge,
    "series_stream_upsert": deliveries.series_stream_upsert,
    "stream_delivery_counts": deliveries.stream_delivery_counts,
    "stream_panel_refresh": deliveries.stream_panel_refresh,
    "stream_forecast_update": deliveries.stream_forecast_update,
    # yearly indicators
    "gdp_long": indicators.gdp_long,
    "population_long": indicators.population_long,
    "yearly_indicators": indicators.yearly_indicators,
    "gdp_fill_min": indicators.gdp_fill_min,
    "gdp_growth": indicators.gdp_growth,
    "co2_key_conflicts": indicators.co2_key_conflicts,
    "co2_cumulative": indicators.co2_cumulative,
    "emissions_rank_by_year": indicators.emissions_rank_by_year,
    "top_emitters_share": indicators.top_emitters_share,
    "emissions_per_capita": indicators.emissions_per_capita,
    "population_density": indicators.population_density,
    "indicator_coverage": indicators.indicator_coverage,
    "indicator_interpolation": indicators.indicator_interpolation,
    "cogroup_emissions_population": indicators.cogroup_emissions_population,
    "first_match_enrich": indicators.first_match_enrich,
    "sorted_indicators": indicators.sorted_indicators,
    "name_match_report": indicators.name_match_report,
    # panel and model inputs
    "prepare_splits": preparation.prepare_splits,
    "monthly_panel": panel.monthly_panel,
    "panel_split_write": panel.panel_split_write,
    "model_features": panel.model_features,
    "model_features_radians": panel.model_features_radians,
    "one_step_dataset": panel.one_step_dataset,
    "split_shapes": panel.split_shapes,
    "lag_lead_frame": panel.lag_lead_frame,
    "sphere_coordinates": panel.sphere_coordinates,
    "panel_completeness": panel.panel_completeness,
    "feature_summary_by_split": panel.feature_summary_by_split,
    "scaled_range_violations": panel.scaled_range_violations,
    "persistence_metrics": panel.persistence_metrics,
    # climate analytics
    "gap_fill_from_neighbours": gaps.gap_fill_from_neighbours,
    "annual_mean_temperature": climate.annual_mean_temperature,
    "warming_trend": climate.warming_trend,
    "warming_text_parse": climate.warming_text_parse,
    "warming_check": climate.warming_check,
    "moving_average_check": climate.moving_average_check,
    "monthly_climatology": climate.monthly_climatology,
    "hottest_months_top3": climate.hottest_months_top3,
    "regional_monthly_mean": climate.regional_monthly_mean,
    "emissions_temperature_correlation": climate.emissions_temperature_correlation,
    "decade_summary": climate.decade_summary,
    "anomaly_outliers": climate.anomaly_outliers,
    "latitude_band_warming": climate.latitude_band_warming,
    "anomaly_quantiles_approx": climate.anomaly_quantiles_approx,
    "territory_median_approx": climate.territory_median_approx,
    "distinct_files_per_day_approx": climate.distinct_files_per_day_approx,
    "temperature_histogram": climate.temperature_histogram,
    "seasonal_naive_metrics": climate.seasonal_naive_metrics,
    # data quality
    "manifest_validation": quality.manifest_validation,
    "dimension_validation": quality.dimension_validation,
    "accent_fold_matches": quality.accent_fold_matches,
    "near_name_candidates": quality.near_name_candidates,
    # files
    "manifest_csv_roundtrip": exports.manifest_csv_roundtrip,
    "territory_file_export": exports.territory_file_export,
    # forecasting
    "fit_forecaster": forecasting.fit_forecaster_job,
    "training_history": forecasting.training_history,
    "batch_predict": forecasting.batch_predict,
    "forecast_report": forecasting.forecast_report,
    "test_split_report": forecasting.test_split_report,
    "forecast_error_by_territory": forecasting.forecast_error_by_territory,
    "seasonal_forecast_skill": forecasting.seasonal_forecast_skill,
    "forecast_by_horizon": forecasting.forecast_by_horizon,
    "forecast_intervals": forecasting.forecast_intervals,
    "forecast_interval_coverage": forecasting.forecast_interval_coverage,
    "temperature_outlook": forecasting.temperature_outlook,
    "train_and_evaluate_from_splits": forecasting.train_and_evaluate_from_splits,
    "history_length_comparison": comparisons.history_length_comparison,
    "annual_leakage_effect": comparisons.annual_leakage_effect,
    "territory_model_comparison": comparisons.territory_model_comparison,
    "unseen_territory_forecast": comparisons.unseen_territory_forecast,
    "feature_set_comparison": comparisons.feature_set_comparison,
    "rolling_origin_backtest": comparisons.rolling_origin_backtest,
    "global_temperature_forecast": forecasting.global_temperature_forecast,
}
