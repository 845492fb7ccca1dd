"""A byte-level convolutional quality classifier in NumPy.

Each text is split into overlapping byte chunks. A chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid
of its mean chunk logit. The network is trained on a bounded sample and has a few thousand weights,
so scoring is a single pass over the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from hirelake.llm.arrays import counts_to_offsets, concat_ranges, to_utf8_buffers
from hirelake.llm.frames import column, project, batched_text_udf

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 5
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
# This byte never occurs in UTF-8, so the network can distinguish padding from text.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 512
_BATCH_TEXTS, _BATCH_CHUNKS = 48, 3
_LEARNING_RATE = 0.02

Weights = dict[str, np.ndarray]


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping byte chunks and return the chunks and the count per text.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk are padded.
    """
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_starts[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None],
        chunks[short_idx],
        _PADDING_BYTE,
    )
    return chunks, counts


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Embed the bytes and return a view of the convolution windows, indexed by ``[position, chunk]``."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    return sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ].swapaxes(0, 1)


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(
        (pooled + weights["filter_bias"]) @ weights["hidden"] + weights["hidden_bias"]
    )
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def chunk_logits(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    pooled = np.full((len(chunks), _FILTERS), -np.inf, weights["filters"].dtype)
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
        for window in _embed_windows(weights, chunks[batch_slice]):
            np.maximum(
                pooled[batch_slice],
                window @ weights["filters"],
                out=pooled[batch_slice],
            )
    return _forward_head(weights, pooled)[1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def compute_gradients(
    weights: Weights, batch: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss over ``batch[text, chunk]``.

    Max pooling backpropagates only to each filter's argmax position.
    """
    chunks = batch.reshape(-1, CHUNK_BYTES)
    windows = _embed_windows(weights, chunks)
    chunk_idx = np.arange(len(chunks))[:, None]
    activations = windows @ weights["filters"]
    max_positions = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    hidden, logits = _forward_head(weights, pooled)
    errors = _sigmoid(logits.reshape(len(batch), -1).mean(axis=1)) - labels
    grad_logits = np.repeat(errors, batch.shape[1]) / len(chunks)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights["hidden"].T
    grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING
    )
    selected_bytes = chunks[
        chunk_idx[:, :, None], max_positions[:, :, None] + np.arange(FILTER_BYTES)
    ].ravel()
    return {
        "embedding": np.stack(
            [np.bincount(selected_bytes, grad, 256) for grad in grad_embedded.T], axis=1
        ),
        "filters": np.einsum(
            "cfw,cf->wf", windows[max_positions, chunk_idx], grad_pooled
        ),
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": (pooled + weights["filter_bias"]).T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so all initial logits are 0."""
    fan_in = FILTER_BYTES * _EMBEDDING
    weights = {
        "embedding": rng.normal(0, 1, (256, _EMBEDDING)),
        "filters": rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
        # Max-pooled activations are near 2 at initialization; this bias centres them at 0.
        "filter_bias": np.full(_FILTERS, -2),
        "hidden": rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _train(chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train with Adam on class-balanced batches, then add the prior log odds to the output bias."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    negatives, positives = (np.flatnonzero(labels == label) for label in (0, 1))
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1 if len(negatives) and len(positives) else 0):
        text_idx = np.concatenate(
            [
                rng.choice(class_idx, _BATCH_TEXTS // 2)
                for class_idx in (negatives, positives)
            ]
        )
        batch = chunks[
            text_idx[:, None],
            rng.integers(chunks.shape[1], size=(len(text_idx), _BATCH_CHUNKS)),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, batch, labels[text_idx]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    weights["output_bias"] += np.log((len(positives) + 1) / (len(negatives) + 1))
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A trained text quality classifier."""

    weights: Weights

    def probabilities(self, texts: pa.Array) -> pa.Array:
        chunks, counts = chunk_texts(texts)
        logits = chunk_logits(self.weights, chunks).astype(np.float64)
        return pa.array(
            _sigmoid(np.add.reduceat(logits, counts_to_offsets(counts)[:-1]) / counts)
        )

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, based only on the full text. Null is scored as an empty string."""
        return batched_text_udf(self.probabilities, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (name, list(values.shape), values.ravel().tolist())
            for name, values in self.weights.items()
        ]
        weights_df = spark.createDataFrame(
            rows, "name string, shape array<int>, values array<float>"
        )
        weights_df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        rows = spark.read.parquet(path).collect()
        return cls(
            {
                name: np.array(values, np.float32).reshape(shape)
                for name, shape, values in rows
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    chunks_per_document: int = 16,
    steps: int = 800,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a classifier on the binary ``label_col`` of ``labels``, joined to ``docs`` on ``id_col``.

    Training samples at most ``max_documents`` labelled documents by id hash, and takes
    ``chunks_per_document`` evenly spaced chunks from each. Null ids and labels other than 0 and 1
    are ignored. An id with conflicting labels gets label 0, and an id with several texts
    contributes only one. Unless both classes are present (with empty tables, for example), every
    text gets the same score: the smoothed proportion of label 1.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, counts = chunk_texts(texts)
        positions = (
            counts[:, None]
            * (np.arange(chunks_per_document) + 0.5)
            / chunks_per_document
        ).astype(np.int64)
        return pa.array(
            [
                chunks[idx].tobytes()
                for idx in counts_to_offsets(counts)[:-1, None] + positions
            ],
            pa.binary(),
        )

    texts = project(docs, doc_id=column(id_col), text=column(text_col))
    valid_labels = project(
        labels, doc_id=column(id_col), label=column(label_col).cast("int")
    ).filter("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_documents)
    sample_chunks_udf = batched_text_udf(sample_chunks, "binary")
    examples = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "chunks", sample_chunks_udf("text")
    )
    sample = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = to_utf8_buffers(sample["chunks"].combine_chunks())[0].reshape(
        -1, chunks_per_document, CHUNK_BYTES
    )
    return QualityModel(
        _train(chunks, sample["label"].to_numpy().astype(np.float32), steps, seed)
    )
