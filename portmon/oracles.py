"""Reference SQL of the queries, for checking them against an independent engine.

Each ``.sql`` file sits beside the code of the query it states and reads the
input tables by their names (``portfolio``, ``issues``, ...). The SQL is
written in the plainest form (often the join form a rewrite replaces), so a
comparison tests the rewrite as well as the result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# query name -> SQL file (relative to the package)
ORACLE_FILES = {
    "mart_npl": "plans/npl_shares_by_date.sql",
    "mart_balances": "plans/balances_by_date.sql",
    "mart_products": "plans/principal_by_date_and_type.sql",
    "mart_dr": "plans/default_rate_by_date.sql",
    "mart_risk_metrics": "plans/risk_averages_by_date.sql",
    "mart_risk_products": "plans/risk_averages_by_date_and_type.sql",
    "mart_dqa_comparison": "plans/build_comparison_by_date.sql",
    "mart_issues_products": "plans/issues_by_month_and_type.sql",
    "mart_issues_vintage": "plans/issue_vintage_default_share.sql",
    "mart_dqa_issues": "plans/issues_defaulted_at_issue.sql",
    "dq_rules_delinquency_default": "quality/delinquency_default_rule_counts.sql",
    "dq_rules_pd_rating": "quality/pd_rating_rule_counts.sql",
    "dq_rules_lgd_realised": "quality/lgd_realised_rule_counts.sql",
    "dq_rules_lgd_model": "quality/lgd_model_rule_counts.sql",
    "dq_rules_ccf": "quality/ccf_rule_counts.sql",
    "dq_rules_completeness": "quality/completeness_rule_counts.sql",
    "dq_rules_dates_balances_cash": "quality/dates_balances_cash_rule_counts.sql",
    "dq_range_rules_corrected": "quality/corrected_range_rule_counts.sql",
    "dq_qt5_duplicate_keys": "quality/duplicate_key_count.sql",
    "dq_group_rules_lgd_ccf": "quality/lgd_ccf_group_counts.sql",
    "dq_qt3_default_pairs": "quality/missed_default_flag_pairs.sql",
    "dq_qt58_flag_without_default": "quality/flag_without_default_count.sql",
    "dq_lag_rules": "quality/previous_row_rule_counts.sql",
    "dq_freshness_rules": "quality/months_since_build_and_latest_date.sql",
    "route_flag_per_loan": "plans/application_route_per_loan.sql",
    "first_restructuring_per_loan": "plans/first_restructuring_month.sql",
    "load_product_category": "plans/product_category_resolved.sql",
    "loan_category_lookup": "plans/panel_product_categories.sql",
    "hazard_rates_by_date": "plans/roll_hazard_numerators_by_date.sql",
    "vintage_curve_by_generation": "plans/new_loan_vintage_curves.sql",
    "kpi_cards": "plans/headline_cards.sql",
    "product_mix_latest": "plans/product_mix_at_latest_date.sql",
    "build_compare_series": "plans/build_comparison_long_series.sql",
    "issues_by_type_slice": "plans/issued_count_of_term_loans.sql",
    "panel_month_gaps": "plans/loans_with_month_gaps.sql",
    "build_row_diff": "plans/key_changes_between_builds.sql",
    "issues_panel_reconciliation": "plans/issued_loans_in_panel.sql",
    "restructured_share_by_date": "plans/restructured_loans_share.sql",
    "top_client_exposure": "plans/largest_clients_at_latest_date.sql",
    "entity_mix_by_date": "plans/sole_traders_and_companies_by_date.sql",
    "delinquency_transition_matrix": "plans/bucket_transitions_by_date.sql",
    "lifetime_pd_from_hazard": "plans/default_hazard_by_months_on_book.sql",
    "cumulative_default_by_generation": "plans/generation_cumulative_default.sql",
    "pd_calibration_by_rating": "plans/pd_calibration_by_rating_grade.sql",
    "pd_powerstat_by_date": "plans/pd_auc_by_date.sql",
    "lgd_backtest_by_date": "plans/lgd_deviation_by_date.sql",
    "rebuild_default_flags": "plans/realised_default_flags.sql",
    "default_episodes": "plans/default_episodes.sql",
    "vintage_ratio_by_generation": "plans/vintage_ratios_of_issued_loans.sql",
    "load_applications_sql": "sources/distinct_applications.sql",
    "rating_stability_by_month": "plans/rating_stability_by_month.sql",
    "dashboard_split_series": "plans/dashboard_series_by_type.sql",
    "publish_clean_panel": "sources/clean_panel.sql",
    "client_month_panel": "plans/client_months.sql",
    "application_conversion_by_month": "plans/application_conversion.sql",
    "complete_issues_table": "plans/issues_completed_from_panel.sql",
    "panel_build_history": "sources/panel_versions.sql",
}


# Rule families whose (rule_id, value, color) results make up the row-rule suite.
ROW_RULE_QUERIES = (
    "dq_rules_delinquency_default", "dq_rules_pd_rating", "dq_rules_lgd_realised", "dq_rules_lgd_model",
    "dq_rules_ccf", "dq_rules_completeness", "dq_rules_dates_balances_cash",
)
# Every panel rule (58) and the issues rule.
ALL_RULE_QUERIES = ROW_RULE_QUERIES + (
    "dq_qt5_duplicate_keys", "dq_group_rules_lgd_ccf", "dq_qt3_default_pairs", "dq_qt58_flag_without_default",
    "dq_lag_rules", "dq_freshness_rules",
)


def _union_of(names) -> str:
    parts = [f"SELECT rule_id, value, color FROM (\n{oracle_sql_text(n)}\n)" for n in names]
    return "\nUNION ALL\n".join(parts)


def row_rules_sql() -> str:
    """All 48 row-level rule results."""
    return _union_of(ROW_RULE_QUERIES)


def all_rule_results_sql() -> str:
    """All 59 rule results (panel and issues)."""
    issues = f"SELECT rule_id, value, color FROM (\n{oracle_sql_text('mart_dqa_issues')}\n)"
    return _union_of(ALL_RULE_QUERIES) + "\nUNION ALL\n" + issues


def color_counts_sql() -> str:
    """Number of rules per colour, all three colours present."""
    return ("WITH r AS (\n" + all_rule_results_sql() + "\n)\n"
            "SELECT c.color, count(r.rule_id)::BIGINT AS rules\n"
            "FROM (VALUES ('red'), ('yellow'), ('green')) c(color) LEFT JOIN r ON r.color = c.color\n"
            "GROUP BY c.color")


def loan_base_sql(query: str = "SELECT * FROM base") -> str:
    """``query`` over ``base``, the enriched loan-months."""
    text = lambda file: (_HERE / "plans" / file).read_text(encoding="utf-8")
    parts = {"route": text("application_route_per_loan.sql"), "restructured": text("first_restructuring_month.sql"),
             "categories": text("product_category_resolved.sql"), "base": text("loan_base_rows.sql")}
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in parts.items()) + f"\nSELECT * FROM (\n{query}\n)"


def vintages_sql() -> str:
    """The vintage mart."""
    return loan_base_sql((_HERE / "plans/vintages_by_attributes.sql").read_text(encoding="utf-8"))


def hazard_sql() -> str:
    """The roll and hazard mart."""
    return loan_base_sql((_HERE / "plans/hazard_by_attributes.sql").read_text(encoding="utf-8"))


def oracle_sql_text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / ORACLE_FILES[name]).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """All reference SQL texts by query name."""
    texts = {name: oracle_sql_text(name) for name in ORACLE_FILES}
    texts["dq_results_by_color"] = all_rule_results_sql()
    texts["dq_color_counts"] = color_counts_sql()
    texts["mart_loan_base"] = loan_base_sql()
    texts["mart_vintages"] = vintages_sql()
    texts["mart_hazard"] = hazard_sql()
    return texts
