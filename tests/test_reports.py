"""Tests for reports using small datasets with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from hourloom.plans import audits, entries, links, reports
from tests.support import make_collection_page, make_entry, rows_of, write_landing

JUNE = date(2024, 6, 1)
MON, TUE, WED, THU, FRI = (date(2024, 6, day) for day in range(3, 8))
ATLAS_ENTRY_FIELDS = {
    "userId": "ann",
    "userEmail": "ann@x.test",
    "projectId": "p",
    "projectName": "Atlas",
    "clientId": "c",
}


def days(start_date, end_date, minutes_per_day, **fields):
    return {
        "personId": 1,
        "startDate": start_date,
        "endDate": end_date,
        "minutesPerDay": minutes_per_day,
    } | fields


@pytest.fixture(scope="module")
def firm(spark, tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("firm"),
        people=[{"id": 1, "email": "ann@x.test"}],
        projects=[{"id": 10, "name": "Atlas", "budget": 250.0}],
        work_contracts=[
            days(MON, FRI, 480, id=1, costPerHour=40.0),
            days(WED, THU, 240, id=2, costPerHour=50.0),
        ],
        assignments=[days(TUE, FRI, 300, id=1, projectId=10)],
        time_offs=[days(THU, THU, None, id=1), days(FRI, FRI, 80, id=2)],
        time_entries=[
            make_entry(
                "mon",
                7200,
                "2024-06-03",
                billable=True,
                billableAmount=200.0,
                costAmount=80.0,
                **ATLAS_ENTRY_FIELDS,
            ),
            make_entry(
                "wed",
                3600,
                "2024-06-05",
                billable=True,
                billableAmount=100.0,
                tags=[{"name": "dev"}] * 2,
                **ATLAS_ENTRY_FIELDS,
            ),
            make_entry(
                "sat",
                1800,
                "2024-06-08",
                billableAmount=999.0,
                costAmount=10.0,
                **ATLAS_ENTRY_FIELDS,
            ),
            make_entry(
                "odd",
                900,
                "2024-06-04",
                userId="ann2",
                userEmail="ANN@x.test",
                projectName="Zeus",
            ),
        ],
    )


def test_revenue_includes_only_billable_entries(spark, firm):
    total = reports.client_billing_rollup(spark, firm).filter("summary_level = 'total'")
    assert rows_of(total) == [
        ("total", None, None, None, 4, 10_800, 300.0, 90.0, 210.0, 0.7)
    ]


def test_overrun_is_flagged_on_day_cumulative_amount_exceeds_budget(spark, firm):
    assert rows_of(reports.project_budget_burn(spark, firm)) == [
        (10, MON, 200.0, 200.0, 250.0, 0.8, False),
        (10, WED, 100.0, 300.0, 250.0, 1.2, True),
    ]


def test_cost_uses_active_contract_with_latest_start_date(spark, firm):
    costs = rows_of(
        reports.contract_cost(spark, firm), "entry_id", "contract_id", "contract_cost"
    )
    assert costs == [
        ("mon", 1, 80.0),
        ("odd", None, None),
        ("sat", None, None),
        ("wed", 2, 50.0),
    ]


def test_planned_vs_actual_aggregates_by_week(spark, firm):
    assert rows_of(reports.planned_vs_actual(spark, firm)) == [
        (1, 10, MON, 4 * 300, 12_600, 12_600 - 72_000, "both")
    ]


def test_time_off_lowers_capacity(spark, firm):
    capacity = 480 + 480 + 240 + 0 + 400
    assert rows_of(reports.person_utilization(spark, firm)) == [
        (1, JUNE, capacity, 12_600, 10_800, 0.1125)
    ]


def test_missing_timesheets_excludes_full_days_off(spark, firm):
    assert rows_of(reports.missing_timesheets(spark, firm)) == [
        (1, MON, 4, 2, 960, TUE)
    ]


def test_assignment_exceeding_part_time_capacity_is_overbooked(spark, firm):
    assert rows_of(reports.overbooked_periods(spark, firm)) == [
        (1, WED, THU, 2, 120, 300)
    ]


def test_time_outside_assignment_dates_is_unplanned(spark, firm):
    assert rows_of(reports.unplanned_work(spark, firm)) == [
        (1, 10, 2, 9000, 7200, MON, date(2024, 6, 8), True)
    ]


@pytest.fixture(scope="module")
def team(spark, tmp_path_factory):
    project_names = ["Atlas", "Juno", "Mars", "Zeus"]
    july = date(2024, 7, 1)
    return write_landing(
        tmp_path_factory.mktemp("team"),
        people=[
            {
                "id": 1,
                "email": "ann@x.test",
                "teamId": 5,
                "skills": [{"id": 8}, {"id": 8}],
            }
        ],
        projects=[
            {"id": project_id, "name": name}
            for project_id, name in enumerate(project_names, 10)
        ],
        work_contracts=[
            days(date(2023, 5, 1), date(2023, 12, 31), 480, id=1),
            days(date(2024, 5, 1), date(2024, 5, 20), 480, id=2),
            days(date(2024, 5, 21), date(2024, 6, 10), 480, id=3),
            days(date(2024, 6, 26), date(2024, 7, 3), 480, id=4),
            days(date(2024, 6, 28), date(2024, 6, 29), 480, id=5),
            days(date(2024, 6, 16), None, 480, id=6, personId=99),
            days(date(2024, 3, 9), date(2024, 3, 1), 480, id=7),
        ],
        assignments=[
            days(MON, FRI, 60, id=1, projectId=10, isBillable=False),
            days(july, july, 600, id=2),
            days(july, date(2024, 7, 2), 100, id=3),
        ],
        time_offs=[
            days(MON, TUE, None, id=1, kind="leave"),
            days(WED, WED, 60, id=2, kind="leave"),
        ],
        time_entries=[
            make_entry(
                name,
                seconds,
                str(day),
                userEmail="ann@x.test",
                projectName=name,
                billable=name == "Atlas",
            )
            for name, seconds, day in zip(
                project_names, [100, 200, 100, 600], [MON, MON, WED, THU], strict=True
            )
        ],
        collection_pages=[
            make_collection_page("people", [{"desk": "A"}, {"desk": "B"}]),
            make_collection_page(
                "people", [{"desk": "A"}, {"desk": None}, {}, {}], extract_no=2
            ),
        ],
    )


def test_adjacent_and_overlapping_contracts_merge_into_one_employment_period(
    spark, team
):
    assert rows_of(reports.headcount_turnover(spark, team)) == [
        (None, JUNE, 0, 1, 0, 1, 0.5, 0.0),
        (5, date(2024, 1, 1), 1, 0, 1, 0, 0.0, None),
        (5, date(2024, 5, 1), 0, 1, 0, 1, 1.0, 0.0),
        (5, JUNE, 1, 1, 1, 1, 0.5, 2.0),
    ]


def test_top_projects_breaks_ties_by_lowest_project_id(spark, team):
    top_projects = rows_of(
        reports.top_projects_per_team(spark, team),
        "team_id",
        "project_rank",
        "project_name",
        "time_share",
    )
    assert top_projects == [
        (5, 1, "Zeus", 0.6),
        (5, 2, "Juno", 0.2),
        (5, 3, "Atlas", 0.1),
    ]


def test_only_full_days_off_conflict_with_work(spark, team):
    assert rows_of(reports.work_during_time_off(spark, team)) == [
        (1, 1, "leave", 2, 1, 300, 100)
    ]


def test_daily_availability_is_clamped_to_zero_when_overbooked(spark, team):
    assert rows_of(reports.skill_availability(spark, team)) == [
        (8, date(2024, 7, 1), 1, 0 + 380 + 480)
    ]


def test_billable_time_on_non_billable_assignment_is_a_conflict(spark, team):
    assert rows_of(reports.billable_conflicts(spark, team)) == [
        (1, 10, True, 1, 100, MON, MON)
    ]


def test_sharp_drop_in_field_fill_rate_is_flagged(spark, team):
    rates = rows_of(
        audits.field_fill_rates(spark, team),
        "extract_no",
        "fill_rate",
        "change",
        "alarming",
    )
    assert rates == [(1, 1.0, None, False), (2, 0.25, -0.75, True)]


def test_duplicate_tags_are_counted_once(spark, firm):
    assert rows_of(reports.tag_hours(spark, firm)) == [
        (None, JUNE, 3, 2, 9900, 7200),
        ("dev", JUNE, 1, 1, 3600, 3600),
    ]


def test_rolling_sums_span_dates(spark, firm):
    rolling_df = reports.rolling_billable_share(spark, firm).filter("user_id = 'ann'")
    assert rows_of(rolling_df, "seconds_7d", "billable_share_28d") == [
        (7200, 1.0),
        (10_800, 1.0),
        (12_600, 6 / 7),
    ]


def test_unmatched_keys_have_reasons_and_accounts_resolve_to_one_identity(spark, firm):
    assert rows_of(links.unmatched_keys(spark, firm)) == [
        ("person", "ANN@x.test", "case_or_padding", 1, 900, TUE),
        ("project", "Zeus", "unknown", 1, 900, TUE),
    ]
    accounts = ["plan:1", "tracker:ann", "tracker:ann2"]
    assert rows_of(links.resolve_person_identities(spark, firm)) == [
        (account, "plan:1", 2, 1, 1) for account in accounts
    ]


@pytest.mark.parametrize(
    ("start_date", "end_date", "inside", "hours"),
    [
        (TUE, WED, ["odd", "wed"], 1.25),
        (THU, None, ["sat"], 0.5),
        (None, date(2024, 9, 3), ["sat", "wed"], 1.5),
    ],
)
def test_summary_and_date_filter_respect_date_bounds(
    spark, firm, start_date, end_date, inside, hours
):
    filtered_df = entries.filter_date_window(spark, firm, start_date, end_date)
    assert [entry_id for (entry_id,) in rows_of(filtered_df, "entry_id")] == inside
    summary = reports.user_project_summary(spark, firm, start_date, end_date).filter(
        "summary_level = 'total'"
    )
    assert rows_of(summary, "entries", "total_hours") == [(len(inside), hours)]
