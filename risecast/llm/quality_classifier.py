"""Document quality classifier using multiple-instance learning over bags of passages.

Labels are document-level only. Gated attention learns which passages determine the label, so a
low-quality passage is not averaged out by the good text around it.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risecast.llm import attention
from risecast.llm.corpus import WHITE_SPACE
from risecast.llm.labelled import sample_training_docs
from risecast.llm.tasks import map_texts
from risecast.llm.words import Words, mixed
from risecast.sources.scratch import materialize

# Each character group is one histogram bin. All other bytes share one additional bin.
BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
BYTE_KINDS = len(BYTE_GROUPS) + 1
KIND_OF_BYTE = bytes(
    next(
        (idx for idx, group in enumerate(BYTE_GROUPS) if chr(byte) in group),
        len(BYTE_GROUPS),
    )
    for byte in range(256)
)
WORD_LENGTHS, WORD_BUCKETS = 16, 64
# The histograms are followed by three repetition features and the passage length.
FEATURE_DIM = BYTE_KINDS + WORD_LENGTHS + WORD_BUCKETS + 4


@dataclass(frozen=True)
class QualityModel:
    network: attention.GatedAttention
    passage_words: int


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_passages`` and ``key_passage`` to each document.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight. Texts
    are never truncated. Scores depend only on the text, so no shuffle is needed and duplicate rows
    get the same score. A null or empty text is treated as one empty passage.
    """

    def score_batch(texts: list[bytes]) -> Iterable[tuple]:
        features, bag_sizes = encode_passages(texts, model.passage_words)
        probabilities, weights = model.network.predict(features, bag_sizes)
        key_passages = [
            int(w.argmax()) for w in np.split(weights, np.cumsum(bag_sizes)[:-1])
        ]
        return zip(probabilities.round(9).tolist(), bag_sizes.tolist(), key_passages)

    return map_texts(
        docs, score_batch, "score double, n_passages long, key_passage long"
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    passage_words: int = 64,
    max_examples: int = 10_000,
    max_passages: int = 200_000,
    seed: int = 42,
) -> QualityModel:
    """Train a quality model on a random sample of complete labelled documents.

    The sample is capped at ``max_examples`` documents and ``max_passages`` passages (240 bytes
    each). Training runs in the process that submitted the job. If there are no usable labels, the
    model scores every text 0.5.
    """

    def encode_bags(texts: list[bytes]) -> Iterable[tuple]:
        features, bag_sizes = encode_passages(texts, passage_words)
        bags = np.split(features.astype("<f2"), np.cumsum(bag_sizes)[:-1])
        return zip(bag_sizes.tolist(), (bag.tobytes() for bag in bags))

    sample = sample_training_docs(docs, labels, label_col, max_examples, seed)
    encoded = map_texts(sample, encode_bags, "passages long, bag binary").drop("text")
    encoded = materialize(encoded.filter(F.col("passages") <= max_passages), "bags")
    sizes = sorted(encoded.select("draw", "passages").collect())
    n_examples = np.searchsorted(
        np.cumsum([row.passages for row in sizes]), max_passages, "right"
    )
    sample_cutoff = sizes[n_examples - 1].draw if sizes else -1
    examples = sorted(encoded.filter(F.col("draw") <= sample_cutoff).collect())

    features = [
        np.frombuffer(row.bag, "<f2").reshape(-1, FEATURE_DIM) for row in examples
    ]
    targets = np.array([row.label for row in examples])
    return QualityModel(
        attention.train(features, targets, FEATURE_DIM, seed), passage_words
    )


def encode_passages(
    texts: list[bytes], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most ``passage_words`` words and extract features.

    Returns a feature matrix with one row per passage, and the passage count of each text.
    """
    words = Words(texts, WHITE_SPACE)
    sizes = np.maximum(1, -(-words.counts // passage_words))
    n_passages, text_idx = sizes.sum(), words.text_no
    offsets = np.cumsum(sizes) - sizes
    passage_idx = (
        offsets[text_idx] + words.position * sizes[text_idx] // words.counts[text_idx]
    )
    lengths = words.ends - words.starts
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1) * (words.position > 0)

    def frequencies(rows: np.ndarray, bins: np.ndarray, width: int) -> np.ndarray:
        counts = np.bincount(rows * width + bins, minlength=n_passages * width).reshape(
            -1, width
        )
        return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))

    def duplicate_ratio(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            passage_idx << 32 | (values >> np.uint64(32)).astype(np.int64)
        )
        return frequencies(passage_idx, np.diff(sorted_keys, prepend=-1) == 0, 2)[:, 1:]

    kinds = np.frombuffer(
        words.data.translate(KIND_OF_BYTE, string.whitespace.encode()), np.uint8
    )
    features = [
        # The square root gives rare characters more weight.
        np.sqrt(frequencies(np.repeat(passage_idx, lengths), kinds, BYTE_KINDS)),
        frequencies(passage_idx, np.minimum(lengths, WORD_LENGTHS) - 1, WORD_LENGTHS),
        frequencies(
            passage_idx,
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
            WORD_BUCKETS,
        ),
        frequencies(passage_idx, hashes == prev_hashes, 2)[:, 1:],
        duplicate_ratio(hashes),
        duplicate_ratio(mixed(prev_hashes) ^ hashes),
        np.bincount(passage_idx, minlength=n_passages)[:, None] / passage_words,
    ]
    return np.hstack(features), sizes
