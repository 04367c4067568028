"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tariffmill.functions import codes, measures, periods, text, urls
from tests.support import make_df, to_sorted_tuples

CASES = {
    text.indent_depth: {"": 0, "－－a－": 2, "-a": 0, "−a": 0, " －a": 0, None: None},
    text.second_token: {"1_a_b": "a", "1_": "", "_a": "a", "a": None, None: None},
    text.without_white_space: {" a\u3000b\xa0\n": "ab"},
    text.nfkc: {"ＬＸ形ｶﾞ": "LX形ガ", None: None},
    codes.is_digit_code: {
        "０１0121000": True,
        "010121000\n": False,
        "01012100": False,
        None: False,
    },
    codes.is_ascii_code: {"010121000": True, "０１0121000": False, None: False},
    codes.chapter_from_label: {
        "第1類": "01",
        "第７３類": "73",
        "第007類": "07",
        "第123類": "123",
        "第5類 ": "第5類 ",
        "19": "19",
        None: None,
    },
    measures.whole_number: {
        "007": 7,
        "1\n": None,
        "+1": None,
        "１": None,
        "1" * 13: None,
        "": None,
    },
    urls.chapter_from_url: {"a/print_j_72.htm": "72", "abc": "ab", "": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_unary_string_function_handles_edge_cases(spark, function):
    input_df = make_df(spark, "given string", [(value,) for value in CASES[function]])
    assert (
        dict(to_sorted_tuples(input_df.select("given", function(F.col("given")))))
        == CASES[function]
    )


def test_char_ngrams_split_on_code_points(spark):
    input_df = make_df(spark, "given string", [("𠮷a\n𠮷a",), ("𠮷",)])
    ngrams_df = input_df.select(text.char_ngrams(F.col("given"), 2))
    assert to_sorted_tuples(ngrams_df) == [(["𠮷a", "a\n", "\n𠮷"],), ([],)]


def test_builds_chapter_url_for_each_naming_scheme(spark):
    paths = {
        (2010, 4): "2010/data/print_e201001j_05.htm",
        (2015, 1): "2015/data/print_e201501j_05.htm",
        (2016, 4): "2016/data/print_j_05.htm",
        (2017, 4): "2017_4/data/print_j_05.htm",
        (2019, 10): "2019/data/print_j_05.htm",
        (2020, 10): "2020_1/data/print_j_05.htm",
        (2021, 4): "2021_4/data/print_j_05.htm",
        (2022, 4): "2022_04_01/data/print_j_05.htm",
    }
    url = urls.build_chapter_url(
        F.col("year"), F.col("month"), F.lit("05"), "https://site.example/"
    )
    actual = to_sorted_tuples(
        make_df(spark, "year int, month int", paths).withColumn("url", url)
    )
    assert actual == [
        (*edition, f"https://site.example/{path}") for edition, path in paths.items()
    ]


def test_measure_label_must_match_period_month(spark):
    labels = [
        "1月_金額",
        "11月_金額",
        "01月_金額",
        "通年_金額",
        "1月_金額_",
        "1月_数量2",
        None,
    ]
    input_df = make_df(
        spark,
        "period_month int, measure_label string",
        [(1, label) for label in labels],
    )
    assert to_sorted_tuples(
        input_df.filter(measures.is_requested_month_measure(measures.AMOUNT))
    ) == [(1, "1月_金額")]


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        (datetime(year, 12, 31, 23, 59, 59, 5, UTC),) for year in (1969, 2022)
    ]
    dates_df = make_df(session, "instant timestamp", timestamps).select(
        periods.to_utc_date(F.col("instant"))
    )
    assert to_sorted_tuples(dates_df) == [(date(1969, 12, 31),), (date(2022, 12, 31),)]
