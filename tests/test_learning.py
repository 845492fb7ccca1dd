import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from hirelake.operators import resumes
from hirelake.plans import learning
from hirelake.plans.lake import Lake
from hirelake.queries import learning as queries
from hirelake.queries.setting import postings
from hirelake.schemas import CLEAN_POSTINGS, RESUMES
from hirelake.sources.scratch import materialize
from tests.support import (
    NOON,
    assert_rows,
    at,
    clean_row,
    make_dictionary,
    make_df,
    collect_tuples,
    values,
)


def make_lake(spark, tmp_path, rows) -> Lake:
    return Lake(spark, str(tmp_path), clean=make_df(spark, CLEAN_POSTINGS, rows))


@pytest.mark.parametrize(
    "query", [queries.area_classifier, queries.seniority_classifier]
)
def test_classifiers_beat_majority_class_baseline_on_held_out_postings(
    spark, medium_tables, query
):
    holdout = [
        (label, predicted)
        for _, label, predicted in collect_tuples(query(spark, medium_tables))
        if label != 0
    ]
    majority_count = max(Counter(label for label, _ in holdout).values())
    assert sum(
        label == predicted for label, predicted in holdout
    ) - majority_count >= 0.4 * len(holdout)


def test_area_classifier_trains_only_before_cutoff_and_ignores_case(spark, tmp_path):
    train_examples = [("sql", "dados")] * 6 + [("vendas", "geral")] * 7
    rows = [
        clean_row(f"t{n}", at(-1), title=title, main_area=area)
        for n, (title, area) in enumerate(train_examples)
    ]
    rows += [
        clean_row(name, title=name, main_area="never taught")
        for name in ("SQL", "sql", "unseen", None)
    ]
    lake = make_lake(spark, tmp_path, rows)
    predictions, accuracy = learning.suggest_areas(lake, NOON)
    expected = [
        ("SQL", "dados"),
        ("sql", "dados"),
        ("unseen", "geral"),
        (None, "geral"),
    ]
    assert_rows(predictions, "posting_id predicted_area", expected)
    assert accuracy == (0, 4) and set(values(lake.area_model.read(), "label")) == {
        "dados",
        "geral",
    }


def test_predicted_seniority_is_unknown_without_training_examples(spark, tmp_path):
    lake = make_lake(
        spark, tmp_path, [clean_row("old", at(-1)), clean_row("new", seniority=3)]
    )
    predictions, accuracy = learning.suggest_seniority(lake, NOON)
    assert_rows(predictions, "*", [("old", 0, 0), ("new", 3, 0)])
    assert accuracy == (0, 1)


def test_segments_meet_explained_variance_threshold(spark, medium_tables):
    skill_rows = collect_tuples(
        postings(spark, medium_tables), "posting_id", "skills_tech"
    )
    skills = {
        posting: frozenset(filter(None, entries or ()))
        for posting, entries in skill_rows
    }
    assignments = collect_tuples(queries.posting_segments(spark, medium_tables))
    assert {row[:2] for row in assignments} == {
        (posting, len(terms)) for posting, terms in skills.items() if terms
    }
    assert (
        len({(skills[posting], segment) for posting, _, segment in assignments})
        == len(set(skills.values())) - 1
    )

    vocabulary = sorted(frozenset().union(*skills.values()))
    vectors = np.array(
        [
            [skill in skills[posting] for skill in vocabulary]
            for posting, _, _ in assignments
        ],
        float,
    )
    segments = np.array([segment for _, _, segment in assignments])
    inertia = sum(
        vectors[segments == label].var(axis=0).sum() * (segments == label).sum()
        for label in set(segments)
    )
    assert set(segments) <= set(range(10)) and inertia <= 0.85 * vectors.var(
        axis=0
    ).sum() * len(vectors)


def test_segment_profiles_are_stored(spark, tmp_path):
    skill_lists = [["a", "b"], ["b", "a", "a"], ["c"], [""], None]
    lake = make_lake(
        spark,
        tmp_path,
        [clean_row(str(i), skills_tech=skills) for i, skills in enumerate(skill_lists)],
    )
    assert learning.discover_segments(lake).count() == 3
    assert_rows(
        lake.segments.read(),
        "postings mean_vector",
        [(2, [("a", 1.0), ("b", 1.0)]), (1, [("c", 1.0)])],
    )


def test_skill_matches_rank_by_similarity_then_recency(spark):
    rows = [
        clean_row(f"copy{day}", published_at=at(days=day), skills_tech=["sql"])
        for day in range(20)
    ]
    rows += [
        clean_row(posting_id, skills_tech=["rust", "sql", None])
        for posting_id in (None, "undated")
    ]
    rows += [clean_row("unrelated", skills_tech=["css"])]
    resumes_df = make_df(
        spark,
        RESUMES,
        [(1, "Dev", "SQL, Rust"), (2, "RUST", "sql"), (3, None, "sql"), (4, "", "")],
    )
    dictionary = make_dictionary(spark, tech=["sql", "rust", "css"])
    matches = resumes.match_by_skills(
        resumes_df, make_df(spark, CLEAN_POSTINGS, rows), dictionary, k=4
    )
    top_matches = [
        (1, "undated", 2, 1.0),
        (2, None, 2, 1.0),
        (3, "copy19", 1, 0.5),
        (4, "copy18", 1, 0.5),
    ]
    assert_rows(
        matches, "*", [(resume, *match) for resume in (1, 2) for match in top_matches]
    )


def test_text_matches_equal_brute_force_cosine_similarity(spark):
    rng = random.Random(1)

    def make_random_text() -> str:
        return " ".join(
            [
                "comum",
                *(f"w{int(rng.random() ** 2 * 60)}" for _ in range(rng.randrange(15))),
            ]
        )

    def idf(word: str) -> float:
        return math.log((len(posting_texts) + 1) / (doc_freq[word] + 0.5))

    def normalized_tfidf(text: str) -> dict[str, float]:
        weights = {
            word: (1 + math.log(count)) * idf(word)
            for word, count in Counter(text.split()).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
            if weight
        }

    posting_texts = {f"{i:02}": make_random_text() for i in range(80)}
    resume_texts = {i: make_random_text() for i in range(12)}
    doc_freq = Counter(
        word for text in posting_texts.values() for word in set(text.split())
    )
    expected = []
    for resume, text in resume_texts.items():
        resume_vector = normalized_tfidf(text)
        cosines = {
            posting: sum(
                resume_vector.get(word, 0) * weight
                for word, weight in normalized_tfidf(posting_text).items()
            )
            for posting, posting_text in posting_texts.items()
        }
        ranked = sorted(
            (-round(cosine, 9), posting)
            for posting, cosine in cosines.items()
            if cosine
        )
        expected += [
            (resume, rank, posting, -cosine)
            for rank, (cosine, posting) in enumerate(ranked[:10], 1)
        ]

    posting_rows = [
        clean_row(posting, title=None, clean_description=f"<p>{text}</p>")
        for posting, text in posting_texts.items()
    ]
    resume_rows = [
        (resume, None, text.upper()) for resume, text in resume_texts.items()
    ] + [(99, None, None)]
    matches = resumes.match_by_text(
        make_df(spark, RESUMES, resume_rows),
        make_df(spark, CLEAN_POSTINGS, posting_rows),
    )
    assert_rows(matches, "resume_id match_rank posting_id similarity", expected)


def test_posting_identical_to_resume_ranks_first_despite_common_terms(spark):
    rows = [
        clean_row(None, clean_description="sql dados"),
        clean_row("other", clean_description="sql sql dados x"),
    ]
    resumes_df = make_df(spark, RESUMES, [(1, "Analista", "SQL dados")])
    matches = sorted(
        collect_tuples(
            resumes.match_by_text(resumes_df, make_df(spark, CLEAN_POSTINGS, rows))
        )
    )
    assert matches[0] == (1, 1, None, 3, 1.0) and matches[1][2] == "other"


def test_candidate_pairs_are_pruned_even_when_all_share_a_term(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_contending_pairs = resumes.contending_pairs

    def sample_terms(doc_id: int) -> list[str]:
        return [
            "comum",
            *(f"t{doc_id % 20}x{term}" for term in rng.sample(range(9), 6)),
        ]

    def spy_contending_pairs(*args):
        pairs = materialize(original_contending_pairs(*args))
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(resumes, "contending_pairs", spy_contending_pairs)
    term_lists = list(map(sample_terms, range(400)))
    job_postings = [
        clean_row(str(n), clean_description=" ".join(terms), skills_tech=terms)
        for n, terms in enumerate(term_lists)
    ]
    job_postings = make_df(spark, CLEAN_POSTINGS, job_postings)
    resumes_df = make_df(
        spark, RESUMES, [(i, "", " ".join(sample_terms(i))) for i in range(20)]
    )
    assert resumes.match_by_text(resumes_df, job_postings).count() == 200
    assert (
        resumes.match_by_skills(
            resumes_df,
            job_postings,
            make_dictionary(spark, tech=set().union(*term_lists)),
        ).count()
        == 200
    )
    assert len(pair_counts) == 2 and max(pair_counts) <= 0.05 * 20 * 400


def test_text_match_precision_beats_random_baseline_on_screener_labels(
    spark, medium_tables
):
    relevant = set(
        collect_tuples(
            spark.read.parquet(f"{medium_tables}/resume_fits.parquet"),
            "resume_id",
            "posting_id",
        )
    )
    suggested = collect_tuples(
        queries.resume_text_match(spark, medium_tables), "resume_id", "posting_id"
    )
    all_pairs = product(
        {resume for resume, _ in suggested},
        values(postings(spark, medium_tables), "posting_id"),
    )
    precision, baseline = (
        np.mean([pair in relevant for pair in pairs])
        for pairs in (suggested, all_pairs)
    )
    assert precision >= 3 * baseline
