"""Map each job that has a SQL equivalent to its reference query."""

from touchline.plans import (
    databases,
    databases_sql,
    feature_refresh,
    feature_refresh_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    form,
    form_sql,
    lineups,
    lineups_sql,
    maintenance,
    maintenance_sql,
    other_targets,
    other_targets_sql,
    player_files,
    player_files_sql,
    preprocessing,
    preprocessing_sql,
    quality,
    quality_sql,
    search_logs,
    search_logs_sql,
    season_progress,
    season_progress_sql,
    split_files,
    split_files_sql,
    tactics,
    tactics_sql,
)
from touchline.streaming import final_states_sql, ingest, results, snapshots

JOBS_WITH_SQL = {
    databases.export_catalog_tables: databases_sql.CATALOG_CONTENT,
    other_targets.evaluate_any_classes: other_targets_sql.HOME_GOAL_CLASS_SCORES,
    player_files.parse_player_csv: player_files_sql.PARSED_PLAYER_LINES,
    player_files.infer_csv_column_types: player_files_sql.CSV_COLUMN_TYPES,
    quality.raw_null_profile: quality_sql.RAW_NULL_PROFILE,
    quality.raw_integrity_report: quality_sql.RAW_INTEGRITY,
    quality.odds_coverage_by_season: quality_sql.ODDS_COVERAGE,
    form.match_outcome_labels: form_sql.MATCH_OUTCOME_LABELS,
    form.team_match_rows: form_sql.TEAM_MATCH_ROWS,
    form.team_form_last5: form_sql.TEAM_FORM_LAST5,
    form.matches_with_form: form_sql.MATCHES_WITH_FORM,
    form.head_to_head_last3: form_sql.HEAD_TO_HEAD_LAST3,
    form.events_weighted_lag: form_sql.EVENTS_WEIGHTED_LAG,
    tactics.last_tactics_per_season: tactics_sql.LAST_TACTICS_PER_SEASON,
    tactics.previous_season_tactics: tactics_sql.PREVIOUS_SEASON_TACTICS,
    season_progress.match_importance: season_progress_sql.MATCH_IMPORTANCE,
    season_progress.match_phase: season_progress_sql.MATCH_PHASE,
    lineups.lineup_slots: lineups_sql.LINEUP_SLOTS,
    lineups.lineup_demographics: lineups_sql.LINEUP_DEMOGRAPHICS,
    lineups.player_event_timeline: lineups_sql.PLAYER_EVENT_TIMELINE,
    lineups.ratings_forward_fill: lineups_sql.RATINGS_FORWARD_FILL,
    lineups.lineup_ratings_as_of: lineups_sql.LINEUP_RATINGS_AS_OF,
    lineups.build_player_stats: lineups_sql.PLAYER_STATS,
    lineups.composite_skills: lineups_sql.COMPOSITE_SKILLS,
    lineups.merge_player_features: lineups_sql.PLAYER_FEATURES,
    lineups.lineup_rating_coverage: lineups_sql.LINEUP_RATING_COVERAGE,
    features.build_match_features: features_sql.MATCH_FEATURES,
    features.build_feature_table: features_sql.FEATURE_VALUES,
    features.feature_null_profile: features_sql.FEATURE_NULL_PROFILE,
    features.feature_leak_audit: features_sql.FEATURE_LEAK_AUDIT,
    preprocessing.season_split: preprocessing_sql.SEASON_SPLIT,
    preprocessing.class_weights: preprocessing_sql.CLASS_WEIGHTS,
    preprocessing.expanding_folds: preprocessing_sql.EXPANDING_FOLDS,
    preprocessing.fit_odds_medians: preprocessing_sql.ODDS_MEDIANS,
    preprocessing.impute_odds: preprocessing_sql.IMPUTED_ODDS,
    preprocessing.impute_tactics: preprocessing_sql.IMPUTED_TACTICS,
    preprocessing.impute_lineup_features: preprocessing_sql.IMPUTED_LINEUP_FEATURES,
    preprocessing.imputation_tier_report: preprocessing_sql.IMPUTATION_TIERS,
    preprocessing.build_model_matrices: preprocessing_sql.MATRIX_VALUES,
    preprocessing.fit_feature_scaler: preprocessing_sql.FEATURE_SCALES,
    preprocessing.standardize_features: preprocessing_sql.STANDARDIZED_VALUES,
    split_files.preprocess_feature_csv: split_files_sql.SPLIT_FILE_PROFILE,
    split_files.load_split_csv: split_files_sql.VALUES_BY_POSITION,
    forecasts.evaluate_forecasts: forecasts_sql.FORECAST_SCORES,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_MATRIX,
    forecasts.classification_report: forecasts_sql.CLASSIFICATION_REPORT,
    forecasts.auc_one_vs_rest: forecasts_sql.AUC_ONE_VS_REST,
    forecasts.multiclass_log_loss: forecasts_sql.MULTICLASS_LOG_LOSS,
    forecasts.accuracy_by_league_season: forecasts_sql.ACCURACY_BY_LEAGUE_SEASON,
    forecasts.bookmaker_baseline: forecasts_sql.BOOKMAKER_BASELINE,
    forecasts.select_best_model: forecasts_sql.BEST_MODEL,
    forecasts.forecast_calibration: forecasts_sql.FORECAST_CALIBRATION,
    forecasts.forecasts_against_market: forecasts_sql.FORECASTS_VS_MARKET,
    search_logs.rank_search_configs: search_logs_sql.RANKED_CONFIGS,
    search_logs.top_five_search_configs: search_logs_sql.TOP_FIVE_CONFIGS,
    search_logs.export_best_params: search_logs_sql.BEST_PARAMS,
    maintenance.upsert_match_updates: maintenance_sql.UPSERTED_MATCHES,
    maintenance.refresh_form_after_updates: maintenance_sql.FORM_CHANGES,
    feature_refresh.refresh_feature_table: feature_refresh_sql.CHANGED_FEATURE_VALUES,
    maintenance.backfill_form_by_year: maintenance_sql.FORM_BY_YEAR,
    ingest.stream_player_csv_ingest: final_states_sql.LINES_PER_FILE,
    ingest.stream_lineup_features: final_states_sql.LINEUP_FEATURES,
    snapshots.stream_match_upserts: final_states_sql.MATCH_VERSIONS,
    snapshots.stream_season_tactics: final_states_sql.SEASON_TACTICS,
    snapshots.stream_latest_ratings: final_states_sql.LATEST_RATINGS,
    results.stream_team_form: final_states_sql.CURRENT_FORM,
    results.stream_head_to_head: final_states_sql.CURRENT_HEAD_TO_HEAD,
}
