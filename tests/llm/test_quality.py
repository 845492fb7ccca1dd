import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hirelake.llm import quality, queries
from hirelake.llm.quality import CHUNK_BYTES, QualityModel, fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples, values

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    # Synthetic, deliberately corrupted text.
    return prose(seed, words).replace(" ", "#!# ")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [(i, (prose if i % 2 else junk)(i, 60)) for i in range(60)]
    labels = [
        *((i, i % 2) for i in range(60)),
        (3, 1),
        (5, None),
        (7, 9),
        (None, 1),
        (901, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows + EDGE_CASE_ROWS))
    return fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels), steps=60)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 1000])
def test_chunks_cover_every_filter_window(length):
    text = prose(length, 400).encode()[:length]
    chunks, counts = quality.chunk_texts(pa.array(["before", text.decode(), "after"]))
    text_chunks = [chunk.tobytes().rstrip(b"\xff") for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and all(
        chunk in text for chunk in text_chunks
    )
    assert all(
        any(
            text[start : start + quality.FILTER_BYTES] in chunk for chunk in text_chunks
        )
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: param + rng.normal(0, 0.1, param.shape)
        for name, param in quality.init_weights(rng).items()
    }
    batch = rng.integers(97, 123, (4, 2, CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def loss(name: str, delta: np.ndarray) -> float:
        logits = quality.chunk_logits(
            {**weights, name: weights[name] + delta}, batch.reshape(-1, CHUNK_BYTES)
        )
        return np.logaddexp(
            0, logits.reshape(4, 2).mean(axis=1) * (1 - 2 * labels)
        ).mean()

    for name, gradient in quality.compute_gradients(weights, batch, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_score_uses_entire_text(spark, model):
    rows = [
        (1, f"{prose(1, 2000)} {junk(1, 100_000)}"),
        (2, f"{junk(2, 2000)} {prose(2, 100_000)}"),
    ]
    scores = dict(
        collect_tuples(make_texts_df(spark, rows), "doc_id", model.score(col("text")))
    )
    assert scores[1] < 0.1 and scores[2] > 0.9


def test_scores_edge_case_rows(spark, model):
    scores = collect_tuples(
        make_texts_df(spark, EDGE_CASE_ROWS), "doc_id", model.score(col("text"))
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[901] == pytest.approx(dict(scores)[902])


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = pa.array([prose(1, 50), junk(1, 50)])
    assert QualityModel.load(spark, str(tmp_path / "model")).probabilities(
        texts
    ) == model.probabilities(texts)


def test_score_is_constant_when_a_class_is_missing(spark):
    docs = make_texts_df(spark, [(1, "good"), (2, "fine")])
    for train_docs, labels, expected_score in [
        (docs.limit(0), [], 0.5),
        (docs, [(1, 1), (2, 1)], 0.75),
    ]:
        score_col = fit_quality_model(
            train_docs, make_df(spark, LABELS_SCHEMA, labels)
        ).score(col("text"))
        assert values(docs, score_col) == pytest.approx([expected_score] * 2)
        assert values(docs.limit(0), score_col) == []


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    labels = queries.read_table(spark, medium_tables, "labels")
    scored = queries.quality_scores(spark, medium_tables).join(labels, "doc_id")
    predictions = collect_tuples(scored.filter("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in predictions
                    if actual == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_are_excluded_from_training(spark):
    docs = make_texts_df(spark, [(i, "text") for i in range(50)])
    labels = docs.filter(queries.is_held_out()).selectExpr("doc_id", "0 AS quality")
    assert not labels.isEmpty() and set(
        values(docs, queries.quality_score(docs, labels))
    ) == {0.5}
