from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import lit

from hirelake.functions import dates, labels, lists, text
from hirelake.functions.stemming import portuguese_stem
from tests.support import make_df, values


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    input_df = make_df(spark, f"value {data_type}", [(case,) for case in cases])
    assert dict(zip(cases, values(input_df, column_fn("value")))) == cases


def test_parse_instant_accepts_supported_formats(spark):
    cases = {
        "2025-01-02": datetime(2025, 1, 2),
        "2025-01-02T10:30": datetime(2025, 1, 2, 10, 30),
        "2025-01-02 10:30Z": datetime(2025, 1, 2, 10, 30),
        "2025-01-02T10:30-03:00": datetime(2025, 1, 2, 13, 30),
        "2025-01-02T10:30:15.5+18:00": datetime(2025, 1, 1, 16, 30, 15, 500_000),
        "2024-02-29T23:59:59.999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001-01-02": datetime(1, 1, 2),
    }
    assert_column_results(spark, dates.parse_instant, cases)


def test_parse_instant_returns_null_for_invalid_input(spark):
    bad_dates = [
        "2025",
        "2025-1-2",
        "20250102",
        "2025-W01-1",
        " 2025-01-02",
        "2025-01-02\n",
        "2025-01-02Z",
        "٢٠٢٥-٠١-٠٢",
    ]
    bad_times = [
        "T10",
        "t10:30",
        "T24:00",
        "T10:30:60",
        "T10:30:15.",
        "T10:30:15.1234567",
        "T10:30z",
        "T10:30+18:01",
    ]
    cases = [
        None,
        "",
        "2025-02-29",
        "0000-01-01",
        *bad_dates,
        *(f"2025-01-02{time}" for time in bad_times),
    ]
    assert_column_results(spark, dates.parse_instant, dict.fromkeys(cases))


def test_parse_date_requires_valid_iso_date(spark):
    invalid = [
        None,
        "",
        "2025-02-30",
        "2025-02-01 ",
        "2025-02-01T00:00",
        "01/02/2025",
        "0000-02-01",
    ]
    assert_column_results(
        spark,
        dates.parse_date,
        {"2025-02-01": date(2025, 2, 1), **dict.fromkeys(invalid)},
    )


def test_utc_date_uses_utc_day_boundaries(spark):
    instants = [
        datetime(2026, 1, 1),
        datetime(2025, 12, 31, 23, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert_column_results(
        spark,
        dates.utc_date,
        {instant: instant.date() for instant in instants},
        "timestamp",
    )


def test_timestamp_ntz_literal_converts_aware_datetime_to_utc(spark):
    run_time = datetime(2026, 1, 15, 22, tzinfo=timezone(timedelta(hours=-3)))
    assert values(spark.range(1), dates.timestamp_ntz_literal(run_time)) == [
        datetime(2026, 1, 16, 1)
    ]


def test_search_text_keeps_only_allowed_characters(spark):
    cases = {
        "Sênior Comunicação": "s nior comunicaç o x",
        "  C#/.NET 🚀": " c net x",
        "a\tb": "a b x",
        None: "",
    }
    assert_column_results(spark, lambda title: text.search_text(title, lit("X")), cases)


def test_clean_description_keeps_case_and_tags(spark):
    cases = {
        " <b>A</b>&nbsp;&#233; b c\n": "<b>A</b> b c",
        "P&D; a & b; &ação;": "P a & b;",
        None: "",
    }
    assert_column_results(spark, text.clean_description, cases)


def test_plain_description_removes_only_tags(spark):
    cases = {
        "<p\nclass='x'>a</p>b": "a b",
        "a < 5, b > 2": "a < 5, b > 2",
        "<<b>i>": "< i>",
        None: "",
    }
    assert_column_results(spark, text.plain_description, cases)
    assert_column_results(spark, text.count_tags, dict(zip(cases, [2, 0, 1, 0])))


def test_seniority_and_work_mode_labels(spark):
    unknown = dict.fromkeys([0, 9, None], "Não identificado")
    assert_column_results(
        spark, labels.seniority_label, {2: "Júnior", **unknown}, "tinyint"
    )
    assert_column_results(
        spark,
        labels.work_mode,
        {"remote": "remoto", "hybrid": "híbrido", "Remote": "Remote", None: None},
    )
    groups = {
        "Presencial ou REMOTO": "remote",
        "hibrido": "hybrid",
        "presencial": "onsite",
        "x": None,
        None: None,
    }
    assert_column_results(spark, labels.work_mode_group, groups)


def test_skill_lists_handle_nulls_blanks_and_duplicates(spark):
    skills = ("b", None, "", "a", "b")
    assert_column_results(
        spark, lists.skill_set, {skills: ("a", "b"), (): (), None: ()}, "array<string>"
    )
    assert_column_results(
        spark,
        lists.flatten_list,
        {skills: "b, , a, b", (): "", None: None},
        "array<string>",
    )


def test_inflected_forms_share_their_stem(spark):
    forms = {
        "desenvolv": "desenvolver desenvolvimento desenvolvendo desenvolveram desenvolveríamos",
        "organiz": "organizar organização organizações organizamos organizada organizadoras",
        "engenheir": "engenheiro engenheira engenheiros engenheiras",
        "anal": "analista analistas",
        "tecnolog": "tecnologia tecnologias",
        "competent": "competência competências",
        "rapid": "rapidamente",
        "produt": "produto produtos produtividade",
        "entreg": "entrega entregue",
        "inic": "iniciar inicie",
        "gestã": "gestão",
        "sql": "sql",
        "é": "é",
    }
    assert_column_results(
        spark,
        portuguese_stem,
        {word: stem for stem, words in forms.items() for word in words.split()},
    )
