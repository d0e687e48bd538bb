"""Every job that has a plain-SQL statement of its result matches DuckDB,
on the small tables and on the odd tables (nulls, repeats, dangling keys)."""

import pytest

from grantlens.plans import account_jobs as accounts
from grantlens.plans import audit_reports as audit
from grantlens.plans import authz_reports as authz
from grantlens.plans import governance_jobs as governance
from grantlens.plans import grant_reports as grants
from grantlens.plans import model_jobs as model
from grantlens.plans import review_jobs as review
from tests.helpers import assert_same, duck

CASES = [
    (grants.effective_grants, grants.EFFECTIVE_GRANTS_SQL),
    (grants.grants_with_repeats, grants.GRANTS_WITH_REPEATS_SQL),
    (grants.role_grants, grants.ROLE_GRANTS_SQL),
    (grants.additional_grants, grants.ADDITIONAL_GRANTS_SQL),
    (grants.users_with_role, grants.USERS_WITH_ROLE_SQL),
    (grants.label_vocabulary, grants.LABEL_VOCABULARY_SQL),
    (grants.permission_id_by_label, grants.PERMISSION_ID_BY_LABEL_SQL),
    (grants.label_matrix, grants.LABEL_MATRIX_SQL),
    (grants.ungranted_permissions, grants.UNGRANTED_PERMISSIONS_SQL),
    (grants.role_permission_sets, grants.ROLE_PERMISSION_SETS_SQL),
    (grants.user_permission_sets, grants.USER_PERMISSION_SETS_SQL),
    (grants.dangling_links_report, grants.DANGLING_LINKS_REPORT_SQL),
    (grants.dataset_summary, grants.DATASET_SUMMARY_SQL),
    (grants.sod_conflicting_grants, grants.SOD_CONFLICTING_GRANTS_SQL),
    (grants.cohort_permission_scores, grants.COHORT_PERMISSION_SCORES_SQL),
    (grants.peer_outlier_grants, grants.PEER_OUTLIER_GRANTS_SQL),
    (audit.audit_with_role, audit.AUDIT_WITH_ROLE_SQL),
    (audit.event_risk_flags, audit.EVENT_RISK_FLAGS_SQL),
    (audit.unexpected_resource_flags, audit.UNEXPECTED_RESOURCE_FLAGS_SQL),
    (audit.detect_anomalies, audit.DETECT_ANOMALIES_SQL),
    (audit.anomaly_summary, audit.ANOMALY_SUMMARY_SQL),
    (audit.risk_histogram, audit.RISK_HISTOGRAM_SQL),
    (audit.anomalies_by_actor_day, audit.ANOMALIES_BY_ACTOR_DAY_SQL),
    (audit.denial_rate_by_role_resource, audit.DENIAL_RATE_BY_ROLE_RESOURCE_SQL),
    (audit.top_active_actors, audit.TOP_ACTIVE_ACTORS_SQL),
    (audit.recent_allowed_events, audit.RECENT_ALLOWED_EVENTS_SQL),
    (audit.usage_counts, audit.USAGE_COUNTS_SQL),
    (audit.grant_usage, audit.GRANT_USAGE_SQL),
    (audit.unused_permissions, audit.UNUSED_PERMISSIONS_SQL),
    (audit.rightsizing_summary, audit.RIGHTSIZING_SUMMARY_SQL),
    (audit.rightsizing_sample, audit.RIGHTSIZING_SAMPLE_SQL),
    (audit.unused_grants_by_role, audit.UNUSED_GRANTS_BY_ROLE_SQL),
    (audit.dormant_accounts, audit.DORMANT_ACCOUNTS_SQL),
    (audit.lookback_sweep, audit.LOOKBACK_SWEEP_SQL),
    (audit.late_event_report, audit.LATE_EVENT_REPORT_SQL),
    (audit.daily_access_activity, audit.DAILY_ACCESS_ACTIVITY_SQL),
    (authz.request_context, authz.REQUEST_CONTEXT_SQL),
    (authz.patient_assigned, authz.PATIENT_ASSIGNED_SQL),
    (authz.rbac_allows, authz.RBAC_ALLOWS_SQL),
    (authz.request_risk, authz.REQUEST_RISK_SQL),
    (authz.deny_reasons, authz.DENY_REASONS_SQL),
    (authz.abac_ok, authz.ABAC_OK_SQL),
    (authz.decide_access_requests, authz.DECIDE_ACCESS_REQUESTS_SQL),
    (authz.access_obligations, authz.ACCESS_OBLIGATIONS_SQL),
    (authz.deny_reason_counts, authz.DENY_REASON_COUNTS_SQL),
    (authz.bulk_rate_limit_breaches, authz.BULK_RATE_LIMIT_BREACHES_SQL),
    (governance.anomaly_bursts, governance.ANOMALY_BURSTS_SQL),
    (governance.access_sessions, governance.ACCESS_SESSIONS_SQL),
    (governance.access_review_campaign, governance.ACCESS_REVIEW_CAMPAIGN_SQL),
    (governance.access_without_grant, governance.ACCESS_WITHOUT_GRANT_SQL),
    (governance.patient_disclosure_report, governance.PATIENT_DISCLOSURE_REPORT_SQL),
    (governance.migrate_legacy_access, governance.MIGRATE_LEGACY_ACCESS_SQL),
    (governance.apply_rightsizing, governance.APPLY_RIGHTSIZING_SQL),
    (governance.staff_access_overview, governance.STAFF_ACCESS_OVERVIEW_SQL),
    (accounts.license_flags, accounts.LICENSE_FLAGS_SQL),
    (accounts.role_headcount, accounts.ROLE_HEADCOUNT_SQL),
    (accounts.role_profile, accounts.ROLE_PROFILE_SQL),
    (accounts.attribute_domains, accounts.ATTRIBUTE_DOMAINS_SQL),
    (accounts.next_free_ids, accounts.NEXT_FREE_IDS_SQL),
    (accounts.ingest_staff_accounts, accounts.INGEST_STAFF_ACCOUNTS_SQL),
    (accounts.ingest_audit_trail, accounts.INGEST_AUDIT_TRAIL_SQL),
    (accounts.ingest_legacy_staff, accounts.INGEST_LEGACY_STAFF_SQL),
    (accounts.ingest_legacy_grants, accounts.INGEST_LEGACY_GRANTS_SQL),
    (accounts.ingest_legacy_access_log, accounts.INGEST_LEGACY_ACCESS_LOG_SQL),
    (accounts.load_access_dataset, accounts.LOAD_ACCESS_DATASET_SQL),
    (accounts.export_users_without_credentials, accounts.EXPORT_USERS_WITHOUT_CREDENTIALS_SQL),
    (accounts.merge_extra_grants, accounts.MERGE_EXTRA_GRANTS_SQL),
    (accounts.merge_patient_assignments, accounts.MERGE_PATIENT_ASSIGNMENTS_SQL),
    (review.predict_labels, review.PREDICT_LABELS_SQL),
    (review.recommend_by_cohort, review.RECOMMEND_BY_COHORT_SQL),
    (review.rank_permissions, review.RANK_PERMISSIONS_SQL),
    (review.label_report, review.LABEL_REPORT_SQL),
    (review.average_metrics, review.AVERAGE_METRICS_SQL),
    (review.subset_accuracy, review.SUBSET_ACCURACY_SQL),
    (model.split_train_test, model.SPLIT_TRAIN_TEST_SQL),
    (model.training_table, model.TRAINING_TABLE_SQL),
]


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": duck(small_dir), "odd": duck(odd_dir)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, connections, small_dir, odd_dir, which, job, sql):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), connections[which], sql)
