import random
import re
import unicodedata
from datetime import date, datetime

import pytest

from hirelake.operators import tagging
from hirelake.operators.cleaning import standard_processor
from hirelake.operators.terms import term_dictionary
from hirelake.schemas import RAW_POSTINGS, TERM_LISTS
from tests.support import (
    assert_rows,
    make_dictionary,
    make_df,
    raw_row,
    term_rows,
    collect_tuples,
    values,
)

TEXT_SCHEMA = "title string, description string"


def is_word_char(text: str, index: int) -> bool:
    category = unicodedata.category(text[index]) if 0 <= index < len(text) else None
    return category is not None and (
        category[0] in "LM" or category == "Nd" or text[index] == "_"
    )


def fits_as_tag(text: str, start: int, term: str) -> bool:
    return " " in term or all(
        is_word_char(text, pos - 1) != is_word_char(text, pos)
        for pos in (start, start + len(term))
    )


def stands_alone(text: str, start: int, term: str) -> bool:
    return not is_word_char(text, start - 1) and not is_word_char(
        text, start + len(term)
    )


def scan(text: str, terms, boundary_check=fits_as_tag) -> list[str]:
    """Return non-overlapping, leftmost-longest term matches using a brute-force scan."""
    matches, start = [], 0
    while start < len(text):
        candidates = [
            term
            for term in terms
            if text.startswith(term, start) and boundary_check(text, start, term)
        ]
        matches += sorted(candidates, key=len)[-1:]
        start += len(matches[-1]) if candidates else 1
    return matches


def test_standard_processor_cleans_and_tags_typical_posting(spark):
    dictionary = make_dictionary(
        spark,
        tech=["python", "sql"],
        soft=["comunicacao", "trabalho em equipe"],
        level={"junior": ["junior", "jr"], "senior": ["senior", "sr"]},
        area={"dados": ["dados", "engenheiro de dados"], "backend": ["backend", "api"]},
    )
    posting = raw_row(
        "1",
        title="Engenheiro de Dados Jr",
        description="Pedimos SQL e Python, e valorizamos o trabalho em equipe.",
        city="São Paulo",
        state_code="SP",
        workplace_type="remote",
        published_date="2025-01-01T10:00:00Z",
        application_deadline="2025-02-01",
    )
    cleaned_df = standard_processor(make_df(spark, RAW_POSTINGS, [posting]), dictionary)
    expected_tags = (("python", "sql"), ("trabalho em equipe",), 3, False, 2, "dados")
    assert_rows(
        cleaned_df,
        "skills_tech skills_soft total_skills is_tech seniority main_area",
        [expected_tags],
    )
    expected_fields = (
        "remoto",
        "São Paulo, SP",
        datetime(2025, 1, 1, 10),
        date(2025, 2, 1),
    )
    assert_rows(
        cleaned_df, "work_mode place published_at expires_on", [expected_fields]
    )


def test_area_ties_break_by_config_order_and_tech_areas_require_a_skill(spark):
    dictionary = make_dictionary(
        spark,
        tech=["sql"],
        area={"dados": ["dados"], "backend": ["api"], "qa": ["teste"]},
    )
    cases = {
        ("api dados", "sql"): ("dados", 3, ("backend", "dados")),
        ("api", "dados dados dados dados sql"): ("dados", 4, ("backend", "dados")),
        ("api dados sql", None): ("geral", 3, ("backend", "dados")),
        (None, "teste"): ("qa", 1, ("qa",)),
        ("vendas", "sql"): ("geral", 0, ("geral",)),
    }
    tagged_df = tagging.tag(make_df(spark, TEXT_SCHEMA, cases), dictionary)
    assert collect_tuples(tagged_df, "main_area", "top_score", "areas") == list(
        cases.values()
    )


def test_empty_dictionary_yields_default_tags(spark):
    postings_df = make_df(spark, TEXT_SCHEMA, [("Dev", "python"), (None, None)])
    tagged_df = tagging.tag(postings_df, make_dictionary(spark))
    assert_rows(
        tagged_df,
        "skills_tech seniority main_area areas",
        [((), 0, "geral", ("geral",))] * 2,
    )
    assert values(
        tagging.with_exact_skills(postings_df, make_dictionary(spark)), "skills_soft"
    ) == [(), ()]


def test_matches_term_at_end_of_very_long_text(spark):
    dictionary = make_dictionary(spark, tech=["sql", "etl"], area={"dados": ["etl"]})
    tagged_df = tagging.tag(
        make_df(spark, TEXT_SCHEMA, [("", "etl, " * 100_000 + "x" * 500_000 + " SQL")]),
        dictionary,
    )
    assert_rows(tagged_df, "skills_tech top_score", [(("etl", "sql"), 100_000)])


def test_dictionary_normalizes_entries_and_flags_unreachable_terms(spark):
    entries = term_rows(
        tech=["SQL", " sql ", "r", " q ", "", None, "c++", "a  b", "power bi"],
        area={"x": ["c++"]},
    )
    expected = [
        ("tech", "sql", 2, False, True),
        ("tech", "c++", 1, False, False),
        ("tech", "a  b", 1, True, False),
        ("tech", "power bi", 1, True, True),
        ("area", "c++", 1, False, True),
    ]
    dictionary = term_dictionary(make_df(spark, TERM_LISTS, entries))
    assert_rows(dictionary, "list_kind term entries is_phrase reachable", expected)


@pytest.mark.parametrize("seed", range(6))
def test_tags_match_brute_force_reference(spark, seed):
    """Use a small alphabet so that random terms overlap, nest and appear next to special characters."""
    rng = random.Random(seed)
    alphabet = "aaabbbc    é2ã_.+\\]-́𝐏🚀"

    def generate_terms() -> list[str]:
        candidates = (
            "".join(rng.choices(alphabet, k=rng.randint(2, 3 + seed))).strip()
            for _ in range(3 + 5 * seed)
        )
        return [term for term in candidates if len(term) > 1]

    tech, soft = generate_terms(), generate_terms()
    levels = {name: generate_terms() for name in tagging.SENIORITY_BY_LIST_NAME}
    areas = {name: generate_terms() for name in ("x", "y", "z")}
    terms = [
        term
        for term_list in (tech, soft, *levels.values(), *areas.values())
        for term in term_list
    ]

    def generate_text() -> str:
        fragment_pools = (
            terms,
            terms,
            alphabet + "AB\n",
            ["z" * rng.randint(1, 25), "zz zz, zz zz zz zz zz "],
        )
        return "".join(
            rng.choice(rng.choice(fragment_pools)) for _ in range(rng.randint(0, 14))
        )

    text_pairs = [(generate_text(), generate_text()) for _ in range(600)]
    dictionary = make_dictionary(spark, tech=tech, soft=soft, level=levels, area=areas)
    postings_df = make_df(spark, TEXT_SCHEMA, text_pairs)

    normalized_texts = [
        re.sub("[^a-z0-9áéíóúç]+", " ", " ".join(pair).lower()) for pair in text_pairs
    ]
    tagged_df = tagging.tag(postings_df, dictionary)
    for column, skills in {"skills_tech": tech, "skills_soft": soft}.items():
        assert values(tagged_df, column) == [
            tuple(sorted(set(scan(text, skills)))) for text in normalized_texts
        ]
    matched_levels = [
        [
            tagging.SENIORITY_BY_LIST_NAME[name]
            for name in levels
            if scan(text, levels[name])
        ]
        for text in normalized_texts
    ]
    assert values(tagged_df, "seniority") == [
        max(matches, default=0) for matches in matched_levels
    ]

    area_scores = values(
        tagging.with_area_scores(postings_df, dictionary), "area_scores"
    )
    for pair, scores in zip(text_pairs, area_scores):
        expected_counts = {
            area: [len(scan(text.lower(), areas[area])) for text in pair]
            for area in areas
        }
        actual_counts = {
            score["area"]: [score["title_matches"], score["description_matches"]]
            for score in scores
        }
        assert actual_counts == {
            area: counts for area, counts in expected_counts.items() if any(counts)
        }

    nfc_texts = [
        " ".join(unicodedata.normalize("NFC", " ".join(pair)).lower().split())
        for pair in text_pairs
    ]
    nfc_tech = [unicodedata.normalize("NFC", term) for term in tech]
    exact_skills = values(
        tagging.with_exact_skills(postings_df, dictionary), "skills_tech"
    )
    assert exact_skills == [
        tuple(sorted(set(scan(text, nfc_tech, stands_alone)))) for text in nfc_texts
    ]
