"""Schemas of the landed tables and the documented fields of the two services."""

ENTRY_FIELDS = """
    _id string, id string, description string,
    userId string, userName string, userEmail string,
    projectId string, projectName string, clientId string, clientName string,
    taskId string, taskName string,
    billable boolean, billableAmount double, costAmount double,
    timeInterval struct<start: string, end: string, duration: bigint>,
    tags array<struct<name: string>>
"""

PERSON_FIELDS = """
    id bigint, firstName string, lastName string, email string, teamId bigint, managerId bigint,
    isArchived boolean, skills array<struct<id: bigint, level: bigint>>,
    createdAt timestamp, updatedAt timestamp
"""

PROJECT_FIELDS = """
    id bigint, name string, clientId bigint, pricingModel string, budget double, isArchived boolean,
    costCentre string, externalRefs array<string>, tags array<struct<id: bigint, name: string>>,
    customFields struct<region: string, priority: bigint>, createdAt timestamp, updatedAt timestamp
"""

ASSIGNMENT_FIELDS = """
    id bigint, personId bigint, projectId bigint, roleId bigint, startDate date, endDate date,
    minutesPerDay bigint, isBillable boolean, note string, tags array<struct<id: bigint, name: string>>,
    createdAt timestamp, updatedAt timestamp
"""

WORK_CONTRACT_FIELDS = """
    id bigint, personId bigint, roleId bigint, employmentType string, startDate date, endDate date,
    minutesPerDay bigint, costPerHour double, updated_at timestamp
"""

TIME_OFF_FIELDS = (
    "id bigint, personId bigint, startDate date, endDate date, minutesPerDay bigint"
)

# The documented fields of each planner collection. Other fields and collections are inferred.
COLLECTION_FIELDS = {
    "people": f"{PERSON_FIELDS}, desk string",
    "projects": PROJECT_FIELDS,
    "assignments": ASSIGNMENT_FIELDS,
    "contracts": WORK_CONTRACT_FIELDS,
    "leave": TIME_OFF_FIELDS,
    "rostered_off": TIME_OFF_FIELDS,
    "holidays": TIME_OFF_FIELDS,
}
COMMON_FIELDS = "id bigint, updatedAt timestamp, updated_at timestamp"
RECORD_KEY = "id"

# `seq` is the arrival order and `extract_no` identifies the extract; higher values are more recent.
_LANDING_FIELDS = "seq bigint, extract_no bigint"

# In the page tables, the last response of a chain or slice records its outcome in `chain_outcome`. Pages
# landed by another loader have no recorded outcome.
LANDED_TABLE_SCHEMAS = {
    "time_entries": f"{_LANDING_FIELDS}, pulled_at timestamp, {ENTRY_FIELDS}",
    "report_pages": f"""
        {_LANDING_FIELDS}, pulled_at timestamp, slice_no bigint, page_no bigint, page_size bigint,
        status bigint, body string, chain_outcome string
    """,
    "collection_pages": f"""
        {_LANDING_FIELDS}, pulled_at timestamp, endpoint string, slice_no bigint, page_no bigint,
        request_cursor string, status bigint, body string, chain_outcome string
    """,
    "people": f"{_LANDING_FIELDS}, {PERSON_FIELDS}",
    "projects": f"{_LANDING_FIELDS}, {PROJECT_FIELDS}",
    "assignments": f"{_LANDING_FIELDS}, {ASSIGNMENT_FIELDS}",
    "work_contracts": f"{_LANDING_FIELDS}, {WORK_CONTRACT_FIELDS}",
    "time_offs": f"{_LANDING_FIELDS}, {TIME_OFF_FIELDS}, kind string",
    "job_roles": "id bigint, name string, standardRate double",
    "sync_manifest": """
        table_name string, run_order bigint, endpoint string, source_kind string, slices array<map<string, string>>
    """,
}

# Responses from newer planner releases, and tables from a partner firm, which has no projects table.
LANDED_TABLE_SCHEMAS |= {
    "upgraded_pages": LANDED_TABLE_SCHEMAS["collection_pages"],
    "partner_entries": LANDED_TABLE_SCHEMAS["time_entries"],
    "partner_people": LANDED_TABLE_SCHEMAS["people"],
    "partner_assignments": f"{LANDED_TABLE_SCHEMAS['assignments']}, projectName string",
}

PLANNER_TABLES = ("people", "projects", "assignments", "work_contracts", "time_offs")
