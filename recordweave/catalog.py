"""Every job of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordweave.plans import (accounts, estimates, extract, history, imputation, links, merging, person, quality, release,
                               sampling, timelines)
from recordweave.sources import delivery, export, ingest
from recordweave.streaming import alerts, jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    fn.__name__: fn for fn in (
        extract.student_extract, export.student_extract_csv,
        person.student_identity, person.demographics, person.citizenship_status, person.veteran_status,
        person.high_school_type, person.ethnicity_code, person.race_flags, person.race_ethnicity_category,
        person.race_ethnicity_headcount, person.permanent_address, person.mailing_address,
        person.state_residency, person.local_phone, person.permanent_phone, person.campus_email,
        person.preferred_email, person.contact_completeness, person.previous_last_name,
        person.missing_graduation_year, person.cohort_coverage,
        extract.extract_audit, extract.extract_audit_people, extract.extract_code_distribution,
        extract.extract_change_feed, release.member_term_panel, release.research_release, release.generalised_release,
        history.latest_visa, history.latest_term_record, history.latest_school_record,
        history.school_history_described, history.ranked_address_history, history.race_pivot,
        history.term_span_per_person, history.residency_changes, history.term_residency_mix,
        quality.unexpected_source_codes, quality.unknown_school_codes, quality.unknown_race_codes,
        quality.source_key_check, quality.orphan_history_rows, quality.malformed_emails,
        quality.phone_format_issues, quality.zip_format_issues, quality.email_domain_counts,
        quality.late_posted_charges, quality.veteran_benefit_net, quality.veteran_evidence_sources,
        links.shared_ssn, links.shared_permanent_address, links.duplicate_person_groups,
        links.shared_identity_clusters, links.approx_name_near_duplicates, links.person_match_scoring,
        estimates.approx_headcount_by_term, estimates.approx_age_quantiles, estimates.approx_top_email_domains,
        imputation.graduation_year_imputation, ingest.source_ingest,
        merging.merged_person_records, sampling.study_sample, sampling.raked_weights, accounts.payment_allocation,
        timelines.record_timeline, timelines.enrolment_survival,
        streams.current_name_stream, streams.preferred_email_stream, streams.bio_upsert_stream,
        streams.veteran_flag_stream, streams.daily_charge_totals_stream, alerts.unpaid_charge_alerts,
        delivery.study_delivery,
    )
}
