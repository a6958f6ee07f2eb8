"""Reference SQL of the queries whose result plain SQL can state, keyed by
query name. Each text runs in DuckDB over the tables registered as views
under their names; the tests compare it with the Spark query."""

from __future__ import annotations

from memberflow.plans import checkouts, identity, journeys, members, pricing, progress, startup, webhooks


def reference_sql() -> dict[str, str]:
    return {
        "top_referrers": members.TOP_REFERRERS_SQL,
        "member_stats": members.MEMBER_STATS_SQL,
        "member_profiles": members.MEMBER_PROFILES_SQL,
        "admin_members": members.ADMIN_MEMBERS_SQL,
        "member_listing": members.MEMBER_LISTING_SQL,
        "search_members": members.SEARCH_MEMBERS_SQL,
        "member_growth_daily": members.MEMBER_GROWTH_DAILY_SQL,
        "flag_allowed_countries": members.FLAG_ALLOWED_COUNTRIES_SQL,
        "email_owners": identity.EMAIL_OWNERS_SQL,
        "lookup_members": identity.LOOKUP_MEMBERS_SQL,
        "lookup_members_by_id": identity.LOOKUP_MEMBERS_BY_ID_SQL,
        "match_reset_tokens": identity.MATCH_RESET_TOKENS_SQL,
        "referral_credit_audit": identity.REFERRAL_CREDIT_AUDIT_SQL,
        "sponsor_conversion": identity.SPONSOR_CONVERSION_SQL,
        "duplicate_member_groups": identity.DUPLICATE_MEMBER_GROUPS_SQL,
        "resolve_sponsors": identity.RESOLVE_SPONSORS_SQL,
        "email_conflicts": identity.EMAIL_CONFLICTS_SQL,
        "latest_unused_purchase": checkouts.LATEST_UNUSED_PURCHASE_SQL,
        "checkout_funnel_daily": checkouts.CHECKOUT_FUNNEL_DAILY_SQL,
        "repeat_paid_buyers": checkouts.REPEAT_PAID_BUYERS_SQL,
        "checkout_recovery": checkouts.CHECKOUT_RECOVERY_SQL,
        "consume_stale_purchases": checkouts.CONSUME_STALE_PURCHASES_SQL,
        "backfill_purchase_owners": checkouts.BACKFILL_PURCHASE_OWNERS_SQL,
        "approx_top_ref_codes": checkouts.APPROX_TOP_REF_CODES_SQL,
        "current_phase": pricing.CURRENT_PHASE_SQL,
        "gate_status": pricing.GATE_STATUS_SQL,
        "gate_timeline": pricing.GATE_TIMELINE_SQL,
        "gate_at_checkout_requests": pricing.GATE_AT_CHECKOUT_REQUESTS_SQL,
        "daily_ledger_by_phase": pricing.DAILY_LEDGER_BY_PHASE_SQL,
        "gate_closed_hours": pricing.GATE_CLOSED_HOURS_SQL,
        "cohort_retention": journeys.COHORT_RETENTION_SQL,
        "gate_lost_sales": journeys.GATE_LOST_SALES_SQL,
        "member_lifetime_value": journeys.MEMBER_LIFETIME_VALUE_SQL,
        "buyer_journey": journeys.BUYER_JOURNEY_SQL,
        "progress_matrix": progress.PROGRESS_MATRIX_SQL,
        "course_funnel": progress.COURSE_FUNNEL_SQL,
        "score_quizzes": progress.SCORE_QUIZZES_SQL,
        "quiz_eligibility": progress.QUIZ_ELIGIBILITY_SQL,
        "quiz_item_stats": progress.QUIZ_ITEM_STATS_SQL,
        "quiz_attempt_summary": progress.QUIZ_ATTEMPT_SUMMARY_SQL,
        "conform_schema": startup.CONFORM_SCHEMA_SQL,
        "reopen_completed": startup.REOPEN_COMPLETED_SQL,
        "upsert_catalog": startup.UPSERT_CATALOG_SQL,
        "admin_dashboard": startup.ADMIN_DASHBOARD_SQL,
        "audit_constraints": startup.AUDIT_CONSTRAINTS_SQL,
        "route_payment_events": webhooks.ROUTE_PAYMENT_EVENTS_SQL,
        "reconcile_payments": webhooks.RECONCILE_PAYMENTS_SQL,
        "webhook_delivery_audit": webhooks.WEBHOOK_DELIVERY_AUDIT_SQL,
    }
