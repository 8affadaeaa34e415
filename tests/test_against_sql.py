"""Every job whose result SQL can state is compared with that statement, on roughened data."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from carryover.audit import sql as audit_sql
from carryover.audit.deliveries import route_extract_files
from carryover.audit.integrity import (
    find_delete_blockers,
    find_orphans,
    table_dependency_closure,
)
from carryover.audit.loads import list_client_loads, load_census, load_metrics
from carryover.audit.losses import check_sibling_lists, find_misfiled_rows
from carryover.audit.money import reconcile_debt_money
from carryover.audit.retention import (
    audit_exclusions_by_status,
    audit_retention,
    exclusion_impact,
    portfolio_by_status,
    reconcile_population,
    retention_flags,
)
from carryover.codes import sql as codes_sql
from carryover.codes.charges import check_unmapped_charges, reconcile_cost_codes
from carryover.codes.clients import validate_clients
from carryover.codes.domains import canonicalize_codes, normalize_labels
from carryover.codes.incident_types import classify_incident_types
from carryover.codes.landed_costs import verify_landed_costs
from carryover.codes.review import check_mappings, top_unresolved_codes
from carryover.codes.states import repair_address_states
from carryover.codes.users import map_operators
from carryover.model import sql as model_sql
from carryover.model.accounts import (
    assign_account_ids,
    build_account_outcomes,
    build_accounts,
    build_status_history,
    build_treatment_plans,
    build_workflow_lines,
    finalize_accounts,
)
from carryover.model.arrangements import (
    build_arrangements,
    build_instalments,
    build_reminders,
)
from carryover.model.attributes import build_attribute_groups, build_attribute_values
from carryover.model.complaints import build_complaint_issues, build_complaints
from carryover.model.contact_details import build_addresses, build_emails, build_phones
from carryover.model.contact_upkeep import build_audit_snapshots, pick_primary_details
from carryover.model.correspondence import (
    build_correspondence,
    recalculate_correspondence_counters,
)
from carryover.model.entries import (
    build_line_entries,
    build_note_entries,
    build_treatment_entries,
    consolidate_notes,
    fold_logical_notes,
)
from carryover.model.insurance import (
    build_incidents,
    build_insurance_addresses,
    build_insurance_details,
    build_insurance_parties,
    build_police_reports,
    build_witnesses,
)
from carryover.model.ledger import (
    build_allocations,
    build_bank_transactions,
    build_payments,
    build_principals,
    build_statement_invoices,
    migrate_costs,
)
from carryover.model.messages import (
    build_contact_events,
    build_email_messages,
    build_letters,
    build_sms,
)
from carryover.model.parties import (
    build_debtors,
    build_related_parties,
    build_representatives,
)
from carryover.plans import sql as plans_sql
from carryover.plans.archive import archive_staging
from carryover.plans.migration import migrate_staged_clients
from carryover.plans.preflight import preflight_migration
from carryover.plans.report import run_report
from carryover.plans.rollback import rollback_load, sweep_stranded_complaints
from carryover.plans.top_up import (
    insert_missing_complaints,
    update_last_contact,
    upsert_accounts,
)
from carryover.streaming import sql as streaming_sql
from carryover.streaming.control_totals import stream_control_totals
from carryover.streaming.correspondence import stream_new_correspondence
from carryover.streaming.note_histories import stream_note_histories
from tests.comparison import diff_rows, run_sql

SQL_BY_STEP = {
    check_sibling_lists: audit_sql.LIST_ALIGNMENT,
    find_misfiled_rows: audit_sql.MISFILED_ROWS,
    route_extract_files: audit_sql.FILE_ROUTES,
    find_delete_blockers: audit_sql.DELETE_BLOCKERS,
    find_orphans: audit_sql.ORPHANS,
    table_dependency_closure: audit_sql.DEPENDENT_TABLES,
    list_client_loads: audit_sql.CLIENT_LOADS,
    load_census: audit_sql.LOAD_CENSUS,
    load_metrics: audit_sql.LOAD_METRICS,
    reconcile_debt_money: audit_sql.DEBT_MONEY_DIFFERENCES,
    audit_exclusions_by_status: audit_sql.EXCLUSIONS_BY_STATUS,
    audit_retention: audit_sql.RETENTION_BY_CLIENT,
    exclusion_impact: audit_sql.EXCLUSION_IMPACT,
    portfolio_by_status: audit_sql.PORTFOLIO_BY_STATUS,
    reconcile_population: audit_sql.POPULATION_BY_CLIENT,
    retention_flags: audit_sql.RETENTION_FLAGS,
    check_unmapped_charges: codes_sql.CHARGE_DECISIONS,
    reconcile_cost_codes: codes_sql.COST_CODE_REVIEW,
    validate_clients: codes_sql.CLIENT_ENTITIES,
    canonicalize_codes: codes_sql.CODE_DECISIONS,
    normalize_labels: codes_sql.NORMALIZED_LABELS,
    classify_incident_types: codes_sql.INCIDENT_TYPES,
    check_mappings: codes_sql.MAPPING_PROBLEMS,
    top_unresolved_codes: codes_sql.BUSIEST_UNRESOLVED_CODES,
    repair_address_states: codes_sql.REPAIRED_STATES,
    map_operators: codes_sql.OPERATOR_USERS,
    assign_account_ids: model_sql.ACCOUNT_IDS,
    build_account_outcomes: model_sql.ACCOUNT_OUTCOMES,
    build_accounts: model_sql.ACCOUNTS,
    build_status_history: model_sql.STATUS_HISTORY,
    build_treatment_plans: model_sql.TREATMENT_PLANS,
    build_workflow_lines: model_sql.WORKFLOW_LINES,
    finalize_accounts: model_sql.ACCOUNT_NAMES,
    build_arrangements: model_sql.ARRANGEMENTS,
    build_instalments: model_sql.INSTALMENTS,
    build_reminders: model_sql.REMINDERS,
    build_attribute_groups: model_sql.ATTRIBUTE_GROUPS,
    build_attribute_values: model_sql.ATTRIBUTE_VALUES,
    build_complaint_issues: model_sql.COMPLAINT_ISSUES,
    build_complaints: model_sql.COMPLAINTS,
    build_addresses: model_sql.ADDRESSES,
    build_emails: model_sql.EMAIL_ADDRESSES,
    build_phones: model_sql.PHONES,
    build_audit_snapshots: model_sql.AUDIT_SNAPSHOTS,
    pick_primary_details: model_sql.PRIMARY_DETAILS,
    build_correspondence: model_sql.CORRESPONDENCE,
    recalculate_correspondence_counters: model_sql.CORRESPONDENCE_COUNTERS,
    verify_landed_costs: codes_sql.LANDED_COSTS,
    build_line_entries: model_sql.LINE_ENTRIES,
    build_note_entries: model_sql.NOTE_ENTRIES,
    build_treatment_entries: model_sql.TREATMENT_ENTRIES,
    consolidate_notes: model_sql.NOTE_HISTORIES,
    fold_logical_notes: model_sql.LOGICAL_NOTES,
    build_incidents: model_sql.INCIDENTS,
    build_insurance_addresses: model_sql.INSURANCE_ADDRESSES,
    build_insurance_details: model_sql.INSURANCE_DETAILS,
    build_insurance_parties: model_sql.INSURANCE_PARTIES,
    build_police_reports: model_sql.POLICE_REPORTS,
    build_witnesses: model_sql.WITNESSES,
    build_allocations: model_sql.ALLOCATIONS,
    build_bank_transactions: model_sql.BANK_TRANSACTIONS,
    build_payments: model_sql.PAYMENTS,
    build_principals: model_sql.PRINCIPALS,
    build_statement_invoices: model_sql.STATEMENT_INVOICES,
    migrate_costs: model_sql.COSTS,
    build_contact_events: model_sql.CONTACT_EVENTS,
    build_email_messages: model_sql.EMAIL_MESSAGES,
    build_letters: model_sql.LETTERS,
    build_sms: model_sql.TEXT_MESSAGES,
    build_debtors: model_sql.DEBTORS,
    build_related_parties: model_sql.RELATED_PARTIES,
    build_representatives: model_sql.REPRESENTATIVES,
    archive_staging: plans_sql.ARCHIVE_CATALOG,
    migrate_staged_clients: plans_sql.MIGRATED_CLIENTS,
    preflight_migration: plans_sql.PREFLIGHT_OUTCOMES,
    run_report: plans_sql.RUN_REPORT,
    rollback_load: plans_sql.ROLLED_BACK_ROWS,
    sweep_stranded_complaints: plans_sql.ORPHANED_ROWS,
    insert_missing_complaints: plans_sql.MISSING_COMPLAINTS,
    update_last_contact: plans_sql.LAST_CONTACTS,
    upsert_accounts: plans_sql.MERGED_ACCOUNTS,
    stream_control_totals: streaming_sql.PAYMENT_TOTALS,
    stream_new_correspondence: streaming_sql.NEW_CORRESPONDENCE,
    stream_note_histories: streaming_sql.NOTE_HISTORY_SIZES,
}


@pytest.fixture(scope="module")
def results(request, spark, rough_data, tmp_path_factory):
    """The selected jobs, started together: each spends most of its time on planning.

    A builder starts from its own copy of the accounts and contacts, which are built only once.
    """
    cases = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    parents = tmp_path_factory.mktemp("builders") / "parents"

    def result_of(job):
        if job.__name__.startswith(("build_", "recalculate_", "finalize_")):
            ready.result()
            return job(
                spark,
                rough_data,
                shutil.copytree(parents, parents.with_name(job.__name__)),
            )
        return job(spark, rough_data)

    with ThreadPoolExecutor(4) as pool:
        ready = pool.submit(build_related_parties, spark, rough_data, parents)
        yield {
            job: pool.submit(lambda job: result_of(job).toArrow(), job) for job in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_STEP, ids=lambda job: job.__name__)
def test_job_equals_its_statement(job, results, rough_data):
    found = results[job].result()
    assert found.num_rows > 0
    assert not diff_rows(found, run_sql(SQL_BY_STEP[job], rough_data))
