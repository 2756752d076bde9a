"""Score toxicity by fuzzy lexicon matching, weighting each term by its context.

A term's weight is discounted per edit, heavily discounted inside quotes or reported speech, and
boosted when it addresses the reader. Logistic regression maps a text's total weight, maximum window
weight and length to a probability. Both the lexicon and the coefficients can be fitted from labels.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.llm.fuzzy_lexicon import FuzzyLexicon
from risecast.llm.labelled import sample_training_docs
from risecast.llm.memo import WordCache
from risecast.llm.tasks import map_texts
from risecast.operators.groups import join_lookup, top_n_per_key
from risecast.sources.scratch import materialize

# Maps digits and symbols to the letters they resemble.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
EDIT_DISCOUNT = 0.8
# Cue words indicating that a term is reported or discussed, or that it addresses the reader.
REPORTED_SPEECH_WORDS = frozenset(
    b"said says called calls wrote writes quoted quotes word term slur".split()
)
SECOND_PERSON_WORDS = frozenset(b"you your you're yourself u ur".split())
QUOTE_MARKS = tuple(mark.encode() for mark in "\"'“”„‘’«»")
PUNCTUATION = b".,;:!?()[]"
QUOTED_FACTOR = 0.1
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5
CUE_WINDOW_WORDS = 4
QUOTE_WINDOW_WORDS = 16
STRETCH_WORDS = 100

FOLDS = 5
# The prior probability that a word is toxic, and the assumed fraction of documents containing a
# toxic word that are labelled toxic.
TERM_PRIOR, TERM_PRECISION = 0.001, 0.8
MIN_TERM_WEIGHT = 0.1
MAX_TERM_LENGTH = 40
TERMS_PER_DOCUMENT = 8
CURVE_PRIOR_STRENGTH = 0.02


class Lexicon:
    """Terms with one weight per lexicon version, so that a single scan covers all folds.

    In each version, a word's weight is positive (a toxic term), 0 (an ordinary word that is never
    treated as a misspelling) or None (unknown in that version).
    """

    def __init__(self, word_weights: Mapping[str, Sequence[float | None]]) -> None:
        self.known = dict(word_weights)

    @classmethod
    def of(
        cls, terms: Mapping[str, float], ordinary_words: Iterable[str] = ()
    ) -> "Lexicon":
        """Build a lexicon from curated lowercase terms. A weight of 1 is a plain insult."""
        weights = {**dict.fromkeys(ordinary_words, 0.0), **terms}
        return cls({word: [weight] for word, weight in weights.items()})

    @cached_property
    def automaton(self) -> FuzzyLexicon:
        return FuzzyLexicon(
            word for word, weights in self.known.items() if any(weights)
        )

    def evidence(self, text: bytes, version: int = -1) -> tuple[list[float], int, int]:
        """Return the regression features, the match count and the quoted or reported count."""
        words = text.lower().split()
        weights = list(map(self._memo.__getitem__, words))
        positions = [pos for pos in compress(count(), weights) if weights[pos][version]]
        if not positions:
            return [1.0, 0.0, 0.0, math.log1p(len(words))], 0, 0
        factors = [context_factor(words, pos) for pos in positions]
        prefix_sums = np.cumsum(
            [
                0,
                *(
                    weights[pos][version] * factor
                    for pos, factor in zip(positions, factors)
                ),
            ]
        )
        window_ends = np.searchsorted(positions, np.add(positions, STRETCH_WORDS))
        max_window_weight = np.max(
            prefix_sums[window_ends] - prefix_sums[:-1], initial=0
        )
        features = [
            1.0,
            *map(math.log1p, (prefix_sums[-1], max_window_weight, len(words))),
        ]
        return features, len(positions), sum(factor < 1 for factor in factors)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._weigh)

    def _weigh(self, token: bytes) -> tuple[float, ...]:
        """Return a whitespace-delimited token's weight per version, or ``()`` if non-toxic."""
        candidates = []
        for variant in _normalised_variants(token.decode(errors="replace").lower()):
            for term, edits in self.automaton.matches(variant).items():
                fuzzy_weights = [
                    (weight or 0.0) * EDIT_DISCOUNT**edits
                    for weight in self.known[term]
                ]
                exact_weights = self.known.get(variant, fuzzy_weights)
                candidates.append(
                    [
                        fuzzy if exact is None else exact
                        for exact, fuzzy in zip(exact_weights, fuzzy_weights)
                    ]
                )
        return (
            tuple(map(max, zip(*candidates)))
            if candidates and any(map(any, candidates))
            else ()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon plus coefficients for the intercept, total weight, max window weight and length."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = (-3.0, 3.0, 3.0, -0.1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_terms`` (matches) and ``n_excused`` (quoted or reported matches).

    Scores depend only on the text, so there is no shuffle and duplicate rows score the same. Null
    and empty texts get the baseline score. One abusive window counts fully even in a very long text.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(Lexicon(model.lexicon.known))
    coefficients = np.array(model.coefficients)

    def score_texts(texts: list[bytes]) -> Iterable[tuple]:
        features, n_terms, n_excused = zip(*map(lexicon_bc.value.evidence, texts))
        return zip(
            _logistic((features * coefficients).sum(axis=1)).tolist(),
            n_terms,
            n_excused,
        )

    return map_texts(docs, score_texts, "score double, n_terms long, n_excused long")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    terms: Mapping[str, float] | None = None,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    max_ordinary_words: int = 100_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a lexicon and coefficients on a sample of at most ``max_examples`` labelled documents.

    Learns up to ``max_terms`` terms and adds ``terms`` to them. The most frequent words in non-toxic
    documents that fuzzy-match a term are kept as ordinary words. The regression is fitted on
    out-of-fold features, since terms look more predictive on the documents they were learned from.
    Without usable labels, the model has only the given terms and the default coefficients.
    """
    sample = sample_training_docs(docs, labels, label_col, max_examples, seed)
    sample = sample.withColumn("fold", (F.col("draw") % FOLDS).cast("int"))
    vocabulary = materialize(_build_vocabulary(sample), "vocabulary")
    top_terms = _select_top_terms(sample, vocabulary).orderBy(F.desc("support"), "text")
    word_weights = {word.text: word.weights for word in top_terms.take(max_terms)}
    word_weights |= {
        term: [weight] * (FOLDS + 1) for term, weight in (terms or {}).items()
    }

    sc = docs.sparkSession.sparkContext
    term_lexicon_bc = sc.broadcast(Lexicon(word_weights))
    non_toxic_words = map_texts(
        vocabulary.filter("harmless > 0"),
        lambda words: [
            (bool(term_lexicon_bc.value.automaton.matches(word.decode())),)
            for word in words
        ],
        "resembles boolean",
    )
    fuzzy_matches = non_toxic_words.filter("resembles").orderBy(
        F.desc("harmless"), "text"
    )
    word_weights = {
        word.text: word.weights for word in fuzzy_matches.take(max_ordinary_words)
    } | word_weights

    fold_lexicon_bc = sc.broadcast(Lexicon(word_weights))
    out_of_fold_features = map_texts(
        sample,
        lambda texts, folds: [
            evidence[:1]
            for evidence in map(fold_lexicon_bc.value.evidence, texts, folds)
        ],
        "inputs array<double>",
        F.col("fold"),
    )
    examples = sorted(out_of_fold_features.select("inputs", "label").collect())
    final_lexicon = Lexicon(
        {word: weights[-1:] for word, weights in word_weights.items()}
    )
    return ToxicityModel(final_lexicon, _fit_logistic_regression(examples))


def context_factor(words: list[bytes], position: int) -> float:
    """Return a term's weight multiplier based on the surrounding lowercase words."""
    left_context = words[max(0, position - QUOTE_WINDOW_WORDS) : position + 1]
    quote_start = max(
        (i for i, word in enumerate(left_context) if _opens_quote(word)),
        default=len(left_context),
    )
    is_quote_open = quote_start < len(left_context) and not any(
        map(_closes_quote, left_context[quote_start:-1])
    )
    if is_quote_open and any(
        map(_closes_quote, words[position : position + QUOTE_WINDOW_WORDS + 1])
    ):
        return QUOTED_FACTOR
    start = max(0, position - CUE_WINDOW_WORDS)
    cues = [
        word.strip(PUNCTUATION)
        for word in words[start : position + CUE_WINDOW_WORDS + 1]
    ]
    if SECOND_PERSON_WORDS.intersection(cues):
        return ADDRESSED_FACTOR
    return (
        REPORTED_FACTOR
        if REPORTED_SPEECH_WORDS.intersection(cues[: position - start])
        else 1.0
    )


def _opens_quote(word: bytes) -> bool:
    return word.lstrip(PUNCTUATION).startswith(QUOTE_MARKS)


def _closes_quote(word: bytes) -> bool:
    return word.rstrip(PUNCTUATION).endswith(QUOTE_MARKS)


def _normalised_variants(token: str) -> Iterable[str]:
    """Return a token's alphanumeric runs and its form with leetspeak decoded and no separators."""
    stripped = token.rstrip(".,;:!?")
    if stripped.isalpha():
        return (stripped,)
    deobfuscated = re.sub(r"[\W_]", "", token.rstrip("!").translate(LEETSPEAK_TABLE))
    return {*re.findall(r"[^\W_]+", token), deobfuscated}


def _distinct_words(sample: DataFrame) -> DataFrame:
    """Explode each document into one row per distinct word, stored in ``text``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return sample.withColumn("text", F.explode(F.array_distinct(words)))


def _select_top_terms(sample: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the weighted words that rank among the top by support in at least one toxic document.

    Otherwise every rare word in a toxic document with many near-duplicates would become a term.
    """
    has_valid_length = F.length("text") <= MAX_TERM_LENGTH
    candidates = vocabulary.filter(has_valid_length & (F.array_max("weights") > 0))
    doc_terms = join_lookup(
        _distinct_words(sample.filter("label = 1")), candidates, ["text"]
    )
    top_terms = top_n_per_key(
        doc_terms, ["draw"], [F.desc("support"), "text"], TERMS_PER_DOCUMENT, "place"
    )
    return top_terms.select(*vocabulary.columns).distinct()


def _build_vocabulary(sample: DataFrame) -> DataFrame:
    """Return each word as ``text`` with ``weights``: one per held-out fold, then one on all data."""
    is_toxic = F.col("label") == 1
    doc_words = _distinct_words(sample)
    versions = range(FOLDS + 1)
    counts = doc_words.groupBy("text").agg(
        F.array(*[F.count_if(is_toxic & (F.col("fold") != v)) for v in versions]).alias(
            "toxic"
        ),
        F.array(
            *[F.count_if(~is_toxic & (F.col("fold") != v)) for v in versions]
        ).alias("harmless"),
    )
    counts = materialize(counts, "word-counts")
    n_toxic = F.col("toxic")[FOLDS]
    n_harmless = F.col("harmless")[FOLDS]
    base_rate = (
        counts.agg((F.sum(n_toxic) + 1) / (F.sum(n_toxic + n_harmless) + 2)).first()[0]
        or 0.5
    )
    precision = max(TERM_PRECISION, (1 + base_rate) / 2)

    def compute_log_odds(n_toxic: Column, n_harmless: Column) -> Column:
        """Return the log odds that a word is toxic, given its document counts."""
        negative_evidence = n_harmless * math.log((1 - precision) / (1 - base_rate))
        return (
            math.log(TERM_PRIOR)
            + n_toxic * math.log(precision / base_rate)
            + negative_evidence
        )

    def compute_weight(n_toxic: Column, n_harmless: Column) -> Column:
        expected = (
            n_toxic
            / (n_toxic + n_harmless + 1)
            / (1 + F.exp(-compute_log_odds(n_toxic, n_harmless)))
        )
        return F.when(expected >= MIN_TERM_WEIGHT, expected).when(n_harmless > 0, 0.0)

    return counts.select(
        "text",
        F.zip_with("toxic", "harmless", compute_weight).alias("weights"),
        compute_log_odds(n_toxic, n_harmless).alias("support"),
        n_harmless.alias("harmless"),
    )


def _fit_logistic_regression(
    examples: Sequence[tuple[list[float], int]],
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton steps, with weak L2 regularisation towards the defaults."""
    defaults = np.array(ToxicityModel.coefficients)
    features = np.array([x for x, _ in examples]).reshape(-1, len(defaults))
    labels = np.array([label for _, label in examples])
    coefficients = defaults.copy()
    for _ in range(200):
        probabilities = _logistic(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + CURVE_PRIOR_STRENGTH * (
            coefficients - defaults
        )
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(
            hessian + CURVE_PRIOR_STRENGTH * np.eye(len(defaults)), gradient
        )
        coefficients -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.round(6).tolist())


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
