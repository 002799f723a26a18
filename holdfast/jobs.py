"""Registry of the library's jobs, grouped by topic."""

from holdfast.plans import (
    any_table,
    end_to_end,
    evaluation,
    exploration,
    features,
    fitting,
    ingest,
    profiling,
    quality,
    score_logs,
    scoring,
    splitting,
    training,
    updates,
)
from holdfast.streaming import records, requests, scores

JOBS = (
    ingest.ingest_raw_csv,
    ingest.ingest_csv_files,
    ingest.export_header_check,
    quality.validate_raw_records,
    quality.preview_first_records,
    quality.repeated_customer_ids,
    quality.training_readiness_check,
    quality.record_domain_violations,
    quality.quarantine_form_requests,
    quality.payload_key_audit,
    quality.unseen_category_levels,
    profiling.profile_raw_records,
    profiling.approx_numeric_summary,
    profiling.approx_distinct_counts,
    profiling.approx_frequent_values,
    exploration.explore_churn_report,
    exploration.segment_churn_rates,
    exploration.engineered_segment_counts,
    exploration.segment_churn_cube,
    exploration.class_density_curves,
    exploration.feature_correlation_matrix,
    exploration.leakage_scan,
    exploration.single_feature_auc,
    features.build_feature_table,
    features.export_feature_csv,
    features.fit_category_levels,
    features.encode_with_fitted_levels,
    features.align_payload_features,
    features.input_drift_by_month,
    features.train_serve_feature_shift,
    splitting.stratified_split,
    splitting.split_balance_report,
    splitting.stratified_folds,
    splitting.class_weights,
    splitting.standardize_train_test,
    fitting.logistic_regression_scores,
    fitting.decision_tree_scores,
    fitting.random_forest_scores,
    fitting.boosted_trees_scores,
    fitting.logistic_coefficients,
    fitting.cross_validate_logistic,
    fitting.forest_feature_importance,
    fitting.trained_model_importance,
    fitting.leakage_ablation,
    training.train_churn_model,
    training.train_from_features,
    training.evaluate_trained_model,
    training.evaluate_saved_model,
    training.evaluate_on_table,
    training.evaluate_on_later_records,
    training.score_with_learned_levels,
    training.compare_candidate_models,
    training.forest_grid_search,
    training.tune_winning_model,
    training.retrain_and_promote,
    any_table.train_on_files,
    any_table.train_on_any_table,
    scoring.predict_customer,
    scoring.predict_from_payloads,
    scoring.assess_form_requests,
    scoring.score_customer_book,
    scoring.score_feature_table,
    scoring.backtest_saved_models,
    scoring.retention_outreach_list,
    scoring.saved_model_importance,
    scoring.model_importance,
    scoring.linear_risk_drivers,
    scoring.forest_shapley_values,
    scoring.what_if_risk_curves,
    score_logs.label_served_scores,
    score_logs.calibrate_probabilities,
    evaluation.risk_tier_summary,
    evaluation.confusion_matrix,
    evaluation.model_metrics,
    evaluation.classification_report,
    evaluation.model_report_text,
    evaluation.roc_curve,
    evaluation.threshold_sweep,
    evaluation.retention_cost_thresholds,
    evaluation.campaign_budget_thresholds,
    evaluation.segment_model_metrics,
    evaluation.monthly_metric_regressions,
    evaluation.approx_roc_auc,
    evaluation.bootstrap_auc_intervals,
    updates.merge_record_updates,
    updates.rescore_changed_customers,
    end_to_end.churn_end_to_end,
    requests.stream_score_requests,
    requests.stream_score_trained_model,
    requests.stream_latest_customer_risk,
    requests.stream_hourly_risk_tiers,
    requests.stream_request_violations,
    scores.stream_high_risk_alerts,
    scores.stream_rolling_confusion,
    records.stream_ingest_exports,
    records.stream_segment_churn_rates,
)
