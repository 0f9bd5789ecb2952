"""Occupancy, nowcast, outbreak signals and repeat reports against their definitions
in SQL, and on small tables made up for the tests."""

import datetime as dt
import os

import pytest

from casewatch.plans import surveillance as S
from casewatch.sources.tables import RAW_FIELDS
from tests.oracle import assert_same, duck

JOBS = {
    S.daily_icu_census: S.DAILY_ICU_CENSUS_SQL,
    S.nowcast_recent_weeks: S.NOWCAST_RECENT_WEEKS_SQL,
    S.outbreak_signals: S.OUTBREAK_SIGNALS_SQL,
    S.death_after_admission: S.DEATH_AFTER_ADMISSION_SQL,
    S.standardised_mortality: S.STANDARDISED_MORTALITY_SQL,
    S.covid_vaccine_effectiveness: S.COVID_VACCINE_EFFECTIVENESS_SQL,
    S.contradictory_notifications: S.CONTRADICTORY_NOTIFICATIONS_SQL,
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_their_definitions(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, JOBS[job])


def made_up(spark, folder, cases):
    """A table of made-up notifications, numbered from 1."""
    rows = [("a.csv", i, *[{"NU_NOTIFIC": str(i), **case}.get(c) for c in RAW_FIELDS]) for i, case in enumerate(cases, 1)]
    schema = "src_file string, src_line long, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "notification_rows.parquet"))
    return folder


def test_days_in_care_sum_to_lengths_of_stay(spark, tmp_work):
    stay = lambda entry, exit, state="SP": {"DT_ENTUTI": entry, "DT_SAIDUTI": exit, "SG_UF": state}
    cases = [stay("2024-01-01", "2024-01-04"), stay("2024-01-03", "2024-01-05"), stay("2024-01-04", "2024-01-05", None),
             stay("2024-01-09", "2024-01-10"), stay("2024-01-02", "2024-01-02"), stay("2024-01-05", "2024-01-01"), stay("2024-01-05", None)]
    census = {(r.date.day, r.state): r.patients for r in S.daily_icu_census(spark, made_up(spark, tmp_work, cases)).collect()}
    assert census == {(1, "SP"): 1, (2, "SP"): 1, (3, "SP"): 2, (4, "SP"): 1, (4, None): 1, (9, "SP"): 1}
    assert sum(census.values()) == 3 + 2 + 1 + 1


def test_nowcast_of_a_hand_computed_delay_table(spark, tmp_work):
    case = lambda onset, notified: {"DT_SIN_PRI": f"2024-01-{onset:02}", "DT_NOTIFIC": f"2024-01-{notified:02}"}
    # Onsets on days 7, 14, 15 and 16; the latest notification is on day 16.
    cases = [case(7, 7), case(7, 7), case(7, 8), case(7, 9), case(14, 14), case(14, 15), case(15, 15), case(15, 15), case(16, 16), case(16, 10)]
    rows = {r.week.day: (r.reported, r.nowcast) for r in S.nowcast_recent_weeks(spark, made_up(spark, tmp_work, cases)).collect()}
    # Day 1 grows counts from 5 to 7 (onsets up to 15), day 2 from 5 to 6 (onsets up to 14).
    assert rows[7] == (4, 4.0)
    assert rows[14][0] == 5 and rows[14][1] == pytest.approx(2 + 2 * 6 / 5 + 7 / 5 * 6 / 5)


def test_a_count_equal_to_the_threshold_is_no_signal(spark, tmp_work):
    sunday = dt.date(2024, 1, 7)
    weeks = {"110000": [4] * 9 + [4, 5], "220000": [1] * 7 + [0, 0, 3], "330000": [0] * 10 + [3], "440000": [0] * 10 + [2]}
    cases = [
        {"CO_MUN_NOT": town, "DT_NOTIFIC": str(sunday + dt.timedelta(7 * week + 3))}
        for town, counts in weeks.items() for week, n in enumerate(counts) for _ in range(n)
    ]
    signals = {(r.municipality, (r.week - sunday).days // 7): (r.cases, r.expected, r.threshold) for r in S.outbreak_signals(spark, made_up(spark, tmp_work, cases)).collect()}
    assert signals == {("110000", 10): (5, 4.0, 4.0), ("220000", 9): (3, 1.0, 1.0), ("330000", 10): (3, 0.0, 0.0)}


def groups_of(pairs):
    group = {i: i for pair in pairs for i in pair}
    while True:
        lower = dict(group)
        for a, b in pairs:
            lower[a] = lower[b] = min(lower[a], lower[b])
        if lower == group:
            return group
        group = lower


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_notifications_match_all_pairs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    group = groups_of(duck(data_dir, S.LINKED_PAIRS_SQL)[1])
    sizes = list(group.values())
    expected = {(i, g, sizes.count(g)) for i, g in group.items()}
    assert {tuple(r) for r in S.linked_notifications(spark, data_dir).collect()} == expected


def test_repeat_reports_under_new_ids(spark, tmp_work):
    def case(birth, onset, sex="F", town="355030"):
        return {"DT_NASC": birth, "DT_SIN_PRI": onset, "CS_SEXO": sex, "CO_MUN_RES": town}

    cases = [
        case("1980-05-04", "2024-01-01"), case("1980-05-04", "2024-01-15"), case("1980-05-04", "2024-01-29"),  # a chain
        case("1980-04-05", "2024-01-29", town="355030.0"),  # day and month swapped, same sex and onset
        case("1980-04-05", "2024-02-20"), case("1980-05-04", "2024-01-10", "M"), case("1980-05-04", "2024-01-15", "I"),
        case("1980-05-04", "2024-01-01", town="1"), case(None, "2024-01-01"), case("1980-05-04", None), case("1980-05-04", "2024-03-20", town=None),
        *[case("1990-01-01", "2024-06-01", "M") for _ in range(300)],  # a hot block
    ]
    folder = made_up(spark, tmp_work, cases)
    got = {r.case_id: (r.group_id, r.group_size) for r in S.linked_notifications(spark, folder).collect()}
    assert got == {i: (1, 5) for i in (1, 2, 3, 4, 7)} | {i: (12, 300) for i in range(12, 312)}
    group = groups_of(duck(folder, S.LINKED_PAIRS_SQL)[1])
    assert {i: g for i, (g, _) in got.items()} == group


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_the_count_four_weeks_earlier(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    week = "(notified_on - dayofweek(notified_on)::INTEGER)::DATE"
    counts = {(state, start): n for state, start, n in duck(data_dir, f"SELECT state, {week}, count(*) FROM stored_cases WHERE notified_on IS NOT NULL GROUP BY ALL")[1]}
    latest = duck(data_dir, "SELECT max(notified_on) FROM stored_cases")[1][0][0]
    last = max(day for day in (latest - dt.timedelta(n) for n in range(6, 14)) if day.weekday() == 6)
    rows = S.forecast_weekly_cases(spark, data_dir).collect()
    weeks = [last + dt.timedelta(7 * n) for n in range(-51, 5)]
    assert sorted((str(r.state), r.week) for r in rows) == sorted((str(state), w) for state in {s for s, _ in counts} for w in weeks)
    assert all(r.cases == (counts.get((r.state, r.week), 0) if r.week <= last else None) and r.forecast >= 0 for r in rows)
    known = [r for r in rows if r.week <= last]
    earlier = [counts.get((r.state, r.week - dt.timedelta(28)), 0) for r in known]
    assert sum((r.forecast - r.cases) ** 2 for r in known) <= sum((e - r.cases) ** 2 for e, r in zip(earlier, known, strict=True))


def test_later_cases_leave_forecasts_alone(spark, tmp_work):
    """Made-up cases; the second table has more of them in its last three weeks."""
    sunday = dt.date(2024, 1, 7)
    cases = [("SP", sunday + dt.timedelta(7 * week + day)) for week in range(80) for day in range(7) for _ in range(1 + (week * day) % 5)]
    more = [("SP", sunday + dt.timedelta(7 * 78)) for _ in range(500)]
    forecasts = []
    for name, rows in (("a", cases), ("b", cases + more)):
        spark.createDataFrame(rows, "state string, notified_on date").write.parquet(os.path.join(tmp_work, name, "stored_cases.parquet"))
        forecasts.append({r.week: r.forecast for r in S.forecast_weekly_cases(spark, os.path.join(tmp_work, name)).collect()})
    assert len(forecasts[0]) == 56 and forecasts[0].keys() == forecasts[1].keys()
    assert {week for week in forecasts[0] if forecasts[0][week] != forecasts[1][week]} <= {sunday + dt.timedelta(7 * n) for n in (82, 83)}
