"""The SQL statement (DuckDB dialect) that states each exactly specified job's result.

Views must be registered under the source-table names.  Jobs whose results
are estimates, learned or written to storage have no statement here.
"""

from __future__ import annotations

from recordweave.plans import accounts, estimates, extract, history, links, person, quality, release, timelines
from recordweave.sources import delivery, ingest
from recordweave.streaming import alerts, jobs as streams

STATEMENTS: dict[str, str] = {
    "student_extract": extract.STUDENT_EXTRACT_SQL,
    "student_identity": person.STUDENT_IDENTITY_SQL,
    "demographics": person.DEMOGRAPHICS_SQL,
    "citizenship_status": person.CITIZENSHIP_STATUS_SQL,
    "veteran_status": person.VETERAN_STATUS_SQL,
    "high_school_type": person.HIGH_SCHOOL_TYPE_SQL,
    "ethnicity_code": person.ETHNICITY_CODE_SQL,
    "race_flags": person.RACE_FLAGS_SQL,
    "race_ethnicity_category": person.RACE_ETHNICITY_CATEGORY_SQL,
    "race_ethnicity_headcount": person.RACE_ETHNICITY_HEADCOUNT_SQL,
    "permanent_address": person.PERMANENT_ADDRESS_SQL,
    "mailing_address": person.MAILING_ADDRESS_SQL,
    "state_residency": person.STATE_RESIDENCY_SQL,
    "local_phone": person.LOCAL_PHONE_SQL,
    "permanent_phone": person.PERMANENT_PHONE_SQL,
    "campus_email": person.CAMPUS_EMAIL_SQL,
    "preferred_email": person.PREFERRED_EMAIL_SQL,
    "contact_completeness": person.CONTACT_COMPLETENESS_SQL,
    "previous_last_name": person.PREVIOUS_LAST_NAME_SQL,
    "missing_graduation_year": person.MISSING_GRADUATION_YEAR_SQL,
    "cohort_coverage": person.COHORT_COVERAGE_SQL,
    "extract_audit": extract.EXTRACT_AUDIT_SQL,
    "extract_audit_people": extract.EXTRACT_AUDIT_PEOPLE_SQL,
    "extract_code_distribution": extract.EXTRACT_CODE_DISTRIBUTION_SQL,
    "member_term_panel": release.MEMBER_TERM_PANEL_SQL,
    "research_release": release.RESEARCH_RELEASE_SQL,
    "payment_allocation": accounts.PAYMENT_ALLOCATION_SQL,
    "record_timeline": timelines.RECORD_TIMELINE_SQL,
    "enrolment_survival": timelines.ENROLMENT_SURVIVAL_SQL,
    "latest_visa": history.LATEST_VISA_SQL,
    "latest_term_record": history.LATEST_TERM_RECORD_SQL,
    "latest_school_record": history.LATEST_SCHOOL_RECORD_WITH_COUNT_SQL,
    "school_history_described": history.SCHOOL_HISTORY_DESCRIBED_SQL,
    "ranked_address_history": history.RANKED_ADDRESS_HISTORY_SQL,
    "race_pivot": history.RACE_PIVOT_SQL,
    "term_span_per_person": history.TERM_SPAN_PER_PERSON_SQL,
    "residency_changes": history.RESIDENCY_CHANGES_SQL,
    "term_residency_mix": history.TERM_RESIDENCY_MIX_SQL,
    "unexpected_source_codes": quality.UNEXPECTED_SOURCE_CODES_SQL,
    "unknown_school_codes": quality.UNKNOWN_SCHOOL_CODES_SQL,
    "unknown_race_codes": quality.UNKNOWN_RACE_CODES_SQL,
    "source_key_check": quality.SOURCE_KEY_CHECK_SQL,
    "orphan_history_rows": quality.ORPHAN_HISTORY_ROWS_SQL,
    "malformed_emails": quality.MALFORMED_EMAILS_SQL,
    "phone_format_issues": quality.PHONE_FORMAT_ISSUES_SQL,
    "zip_format_issues": quality.ZIP_FORMAT_ISSUES_SQL,
    "email_domain_counts": quality.EMAIL_DOMAIN_COUNTS_SQL,
    "late_posted_charges": quality.LATE_POSTED_CHARGES_SQL,
    "veteran_benefit_net": quality.VETERAN_BENEFIT_NET_SQL,
    "veteran_evidence_sources": quality.VETERAN_EVIDENCE_SOURCES_SQL,
    "shared_ssn": links.SHARED_SSN_SQL,
    "shared_permanent_address": links.SHARED_PERMANENT_ADDRESS_SQL,
    "duplicate_person_groups": links.DUPLICATE_PERSON_GROUPS_SQL,
    "shared_identity_clusters": links.SHARED_IDENTITY_CLUSTERS_SQL,
    "current_name_stream": streams.CURRENT_NAME_STREAM_SQL,
    "preferred_email_stream": streams.PREFERRED_EMAIL_STREAM_SQL,
    "bio_upsert_stream": streams.BIO_UPSERT_STREAM_SQL,
    "veteran_flag_stream": streams.VETERAN_FLAG_STREAM_SQL,
    "daily_charge_totals_stream": streams.DAILY_CHARGE_TOTALS_STREAM_SQL,
    "unpaid_charge_alerts": alerts.UNPAID_CHARGE_ALERTS_SQL,
    "study_delivery": delivery.STUDY_DELIVERY_SQL,
    "source_ingest": ingest.SOURCE_INGEST_SQL,
    "approx_top_email_domains": estimates.APPROX_TOP_EMAIL_DOMAINS_SQL,
}
