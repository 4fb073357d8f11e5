from datetime import date, datetime, timedelta

import pytest

from caseflow.functions import calendar, times
from caseflow.functions.columns import ceil_fraction
from caseflow.functions.grouping import CLINICAL_RULES, ActivityRule, group_activity
from caseflow.functions.holidays import is_holiday
from caseflow.functions.text import WHITE_SPACE, normalize_activity
from tests.support import at, make_df, rows


def evaluate(spark, column_func, values, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(rows(df.select("value", column_func("value").alias("result"))))


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def test_valid_timestamps_parse_as_utc(spark):
    expected = {
        "2021-03-04T09:15:00Z": datetime(2021, 3, 4, 9, 15),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-04T09:15:00.000001+05:30": datetime(2021, 3, 4, 3, 45, 0, 1),
        "2020-12-31T23:15:00.25-03:30": datetime(2021, 1, 1, 2, 45, 0, 250_000),
        "2020-02-29T00:00:00-00:30": datetime(2020, 2, 29, 0, 30),
    }
    assert evaluate(spark, times.parse_utc, expected) == expected


def test_invalid_timestamps_parse_as_null(spark):
    # Synthetic, deliberately malformed timestamps.
    invalid = [
        None,
        "",
        "now",
        "10:30:00",
        "2021-03-04",
        "2021-03-04T09:15",
        "03/04/2021 09:15",
        "0000-01-01 00:00:00",
        "2021-02-29T00:00:00Z",
        "2021-03-04T24:00:00Z",
        "2021-03-04T09:15:60Z",
        "2021-03-04T09:15:00.1234567Z",
        " 2021-03-04T09:15:00Z",
        "2021-03-04T09:15:00Z\n",
        "2021-03-04T09:15:00+0530",
        "2021-03-04T09:15:00+05:60",
    ]
    assert evaluate(spark, times.parse_utc, invalid) == dict.fromkeys(invalid)


def test_strict_parsing_reports_invalid_timestamp_but_allows_empty_values(spark):
    assert evaluate(
        spark, lambda text: times.parse_utc(text, strict=True), ["", None]
    ) == {"": None, None: None}
    with pytest.raises(Exception, match="Unreadable time: soon"):
        evaluate(spark, lambda text: times.parse_utc(text, strict=True), ["soon"])


@pytest.mark.parametrize(
    "fmt, text",
    [
        ("dd/MM/yyyy HH:mm", "14/03/2021 02:30"),
        ("dd/MM/yyyy HH:mmXXX", "14/03/2021 03:30+01:00"),
    ],
)
def test_parses_timestamps_with_custom_format(spark, fmt, text):
    parsed = evaluate(
        spark, lambda value: times.parse_utc(value, fmt=fmt), [text, "junk"]
    )
    assert parsed == {text: datetime(2021, 3, 14, 2, 30), "junk": None}


def test_waiting_gap_rounds_half_to_even_and_clips_at_zero(spark):
    expected = {
        0.3: (0.0, 0.0),
        0.9: (0.02, 0.02),
        1.5: (0.02, 0.02),
        22135: (368.92, 368.92),
        -1800: (-30.0, 0.0),
    }
    records = [(at(0), at(0) + timedelta(seconds=seconds)) for seconds in expected] + [
        (at(0), None)
    ]
    df = make_df(spark, records, "a timestamp_ntz, b timestamp_ntz")
    gaps = df.select(
        times.waiting_gap("a", "b", clip=False), times.waiting_gap("a", "b")
    )
    assert rows(gaps) == [*expected.values(), (None, None)]


def test_durations_ignore_daylight_saving(spark):
    df = make_df(
        spark,
        [(datetime(2021, 3, 14, 1), datetime(2021, 3, 14, 2, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    result = df.select(
        times.minutes_between("a", "b"),
        times.event_duration_minutes("b", "a"),
        calendar.hour_start("b"),
    )
    assert rows(result) == [(90.0, 0.0, datetime(2021, 3, 14, 2))]


def test_week_and_day_labels_match_strftime(spark):
    dates = days(date(2016, 12, 20), date(2028, 1, 10))
    assert evaluate(spark, calendar.year_week, dates, "date") == {
        d: d.strftime("%Y - Week %U") for d in dates
    }
    assert evaluate(spark, calendar.day_label, dates, "date") == {
        d: d.strftime("%A, %d-%m") for d in dates
    }


def test_week_date_range_covers_exactly_the_labeled_week():
    for day in days(date(2016, 12, 20), date(2024, 1, 10)):
        label = day.strftime("%Y - Week %U")
        start, end = calendar.week_date_range(label)
        assert start <= day < end
        assert label not in (
            (start - timedelta(days=1)).strftime("%Y - Week %U"),
            end.strftime("%Y - Week %U"),
        )
    with pytest.raises(ValueError, match="week label"):
        calendar.week_date_range("2021-W07")


def test_day_shift_runs_from_6am_to_6pm(spark):
    expected = {
        at(359.99): "night",
        at(360): "day",
        at(1079.99): "day",
        at(1080): "night",
    }
    assert evaluate(spark, calendar.time_of_day, expected, "timestamp_ntz") == expected


@pytest.mark.parametrize(
    "year, expected",
    [
        (
            1985,
            "01-01 02-18 03-17 03-18 04-15 05-27 07-04 09-02 10-14 11-11 11-28 12-25",
        ),
        (
            2018,
            "01-01 01-15 02-19 03-17 03-19 04-16 05-28 07-04 09-03 10-08 11-11 11-12 11-22 12-25",
        ),
        (
            2021,
            "01-01 01-18 02-15 03-17 04-19 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31",
        ),
    ],
)
def test_holidays(spark, year, expected):
    flags = evaluate(
        spark, is_holiday, days(date(year, 1, 1), date(year, 12, 31)), "date"
    )
    assert [f"{day:%m-%d}" for day, flag in flags.items() if flag] == expected.split()


def test_normalize_activity_trims_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        f"{WHITE_SPACE}Chest  X-ray{WHITE_SPACE}": "chest  x-ray",
        "Röntgen\N{NO-BREAK SPACE}": "röntgen",
        "~Voilà": "~voilà",
        "a\N{ZERO WIDTH SPACE}": "a\N{ZERO WIDTH SPACE}",
        "\t": "",
        "": "",
        None: None,
    }
    assert evaluate(spark, normalize_activity, expected) == expected


def test_group_activity_uses_first_matching_rule(spark):
    expected = {
        "  Ultrasound scan for fetal viability": "pregnancy & fetal care",
        "PHQ-9": "mental/behavioral health",
        "AUDIT C card": "substance/abuse screening",
        "Haemodialysis": "renal/dialysis",
        "follow-up\nafter oncology therapy": "oncology therapy",
        "12-lead ECG": "cardiology procedures/tests",
        "Chest X-ray, two views": "imaging tests",
        "(HIV) test": "lab tests / std panel",
        "Shivering check": "shivering check",
        "X-rays sent": "x-rays sent",
        "éhiv": "éhiv",
        "hiv_2": "hiv_2",
        None: None,
    }
    assert evaluate(spark, group_activity, expected) == expected


def test_group_activity_is_idempotent(spark):
    labels = [rule.label for rule in CLINICAL_RULES]
    assert evaluate(spark, group_activity, labels) == dict(zip(labels, labels))


def test_custom_rule_terms_match_literally(spark):
    rules = [ActivityRule("drips", terms=("i.v.", "(drip)"))]
    grouped = evaluate(
        spark,
        lambda name: group_activity(name, rules),
        ["I.V. bag", "invite", "saline (drip)"],
    )
    assert list(grouped.values()) == ["drips", "invite", "drips"]


def test_ceil_fraction_rounds_up_without_floating_point_error(spark):
    assert evaluate(
        spark, lambda n: ceil_fraction(n, 0.07), [0, 1, 100, 101], "bigint"
    ) == {0: 0, 1: 1, 100: 7, 101: 8}
