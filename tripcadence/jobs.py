"""Registry of command-line jobs, grouped by area."""

from tripcadence.plans import daily
from tripcadence.plans.events import audiences, classifier, interest
from tripcadence.plans.events import customers as travellers
from tripcadence.plans.quality import accounts, dates, export_files, extracts, integrity
from tripcadence.plans.reports import retention, sales
from tripcadence.plans.repurchase import (
    customers,
    encodings,
    evaluation,
    features,
    regions,
    routes,
    sampling,
    saved_models,
    training_tables,
)
from tripcadence.plans.warehouse import (
    enrichment,
    export,
    layouts,
    loading,
    star,
    tiers,
    updates,
)
from tripcadence.streaming import extracts as extract_streams
from tripcadence.streaming import scores as score_streams
from tripcadence.streaming import warehouse as warehouse_streams
from tripcadence.streaming.shared_run import shared_warehouse_run

JOBS_BY_AREA = {
    "End to end": (
        daily.daily_scoring_run,
        daily.raw_extract_to_predictions,
        shared_warehouse_run,
    ),
    "Warehouse": (
        star.create_warehouse,
        loading.load_warehouse,
        loading.append_purchase_extract,
        enrichment.enrich_customers,
        enrichment.enrich_locations,
        enrichment.enrich_carriers,
        enrichment.enrich_key_only_rows,
        enrichment.municipality_regions,
        updates.update_customers_by_key,
        tiers.refresh_customer_tiers,
        tiers.tier_migration,
        tiers.tier_history,
        tiers.tier_at_purchase,
        export.build_travel_export,
        layouts.cluster_fact_by_customer,
        layouts.cluster_fact_by_route,
        layouts.cluster_customers_by_tier,
        layouts.lookup_customer_purchases,
        layouts.lookup_route_purchases,
    ),
    "Data quality": (
        extracts.validate_raw_purchases,
        extracts.profile_raw_purchases,
        extracts.repeated_orders,
        extracts.extract_dimension_keys,
        export_files.read_export_files,
        export_files.infer_export_types,
        export_files.read_export_inferred,
        dates.check_strict_dates,
        integrity.primary_key_audit,
        integrity.foreign_key_violations,
        integrity.column_width_audit,
        accounts.shared_email_customers,
        accounts.link_customer_accounts,
    ),
    "Repurchase features": (
        sampling.sample_customers,
        features.purchase_calendar_features,
        features.customer_survival_table,
        features.route_survival_table,
        features.unscored_customers,
        encodings.city_encodings,
        encodings.cap_rare_categories,
        encodings.one_hot_categories,
        training_tables.customer_training_table,
        training_tables.route_training_table,
    ),
    "Repurchase models": (
        customers.customer_repurchase,
        customers.customer_cox_coefficients,
        customers.top_scored_purchases,
        customers.expected_repurchasers_by_segment,
        customers.repurchase_forecast,
        routes.route_repurchase,
        routes.route_cox_coefficients,
        regions.cox_models_by_region,
        saved_models.score_with_saved_model,
        saved_models.baseline_hazard,
    ),
    "Model evaluation": (
        evaluation.repurchase_concordance,
        evaluation.repurchase_calibration,
        evaluation.proportional_hazards_check,
        evaluation.repurchase_backtest,
        evaluation.route_backtest,
        evaluation.route_penalty_search,
    ),
    "Events": (
        travellers.customer_state_shares,
        travellers.customer_profiles,
        interest.event_interest,
        interest.event_candidate_features,
        interest.top_events_per_customer,
        classifier.event_interest_logistic,
        classifier.event_logistic_coefficients,
        classifier.event_model_accuracy,
        audiences.event_audiences,
        audiences.approx_event_audience_overlap,
        audiences.event_demand_lift,
    ),
    "Reports": (
        sales.sales_by_destination,
        sales.carrier_route_shares,
        retention.cohort_retention,
        retention.approx_active_customers,
        retention.approx_repurchase_gap_quantiles,
        retention.repurchase_survival_curves,
        retention.route_repeat_rates,
    ),
    "Incremental": (
        warehouse_streams.stream_load_purchases,
        warehouse_streams.refresh_tiers_incremental,
        warehouse_streams.stream_upsert_customers,
        warehouse_streams.stream_travel_export,
        extract_streams.stream_distinct_orders,
        extract_streams.stream_daily_carrier_sales,
        score_streams.stream_purchase_gaps,
        score_streams.stream_repurchase_scores,
        score_streams.stream_event_interest,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
