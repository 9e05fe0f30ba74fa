from datetime import date

import pytest

from newsmill.periods import Month, MonthRange, Quarter
from tests.support import to_multiset


@pytest.mark.parametrize("text", ["2020-07", "2020-07-01", "2020-07-31"])
def test_month_parse_ignores_day(text):
    assert Month.parse(text) == Month(2020, 7)


@pytest.mark.parametrize(
    "text", ["", "2020", "2020-7", "2020-13", "2020-02-30", "07/2020", "2020-07\n"]
)
def test_month_parse_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="not a month"):
        Month.parse(text)


def test_previous_month_handles_year_boundary():
    assert Month.before(date(2021, 1, 1)) == Month(2020, 12)
    assert Month.before(date(2021, 3, 31)) == Month(2021, 2)


def test_each_month_is_within_its_quarter_bounds():
    months = [Month(2020, number) for number in range(1, 13)]
    assert [month.quarter.quarter for month in months] == sorted([1, 2, 3, 4] * 3)
    assert all(m.quarter.first_month <= m <= m.quarter.last_month for m in months)


def test_month_range_contains_overlapping_quarters():
    month_range = MonthRange.parse("2020-03", "2020-07")
    assert [Quarter(2020, number) in month_range for number in (1, 2, 3, 4)] == [
        True,
        True,
        True,
        False,
    ]


def test_month_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        MonthRange.parse("2020-08", "2020-07")


@pytest.mark.parametrize("start", [None, "2020-11"])
@pytest.mark.parametrize("end", [None, "2021-02"])
def test_predicate_selects_months_in_range(spark, start, end):
    month_range = MonthRange.parse(start, end)
    all_months = [Month(year, month) for year in (2020, 2021) for month in range(1, 13)]
    selected = spark.createDataFrame(all_months).filter(month_range.predicate())
    assert set(to_multiset(selected)) == {
        month for month in all_months if month in month_range
    }
