"""Toxic-versus-clean log-odds for words and word stems, with a Dirichlet prior.

Each word is counted once per example. Frequent or significantly toxic words become tokens. The
rest back off to progressively shorter stems until the pooled counts qualify, and each token also
contributes the weight of one rare word to its stem. This lets a lexicon learnt from few examples
generalize to other forms of a word. Tokens that are not significantly toxic share a slightly
negative background score, so clean text scores trend downwards instead of accumulating noise.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from scenevault.llm.texts import TextBatch, map_texts
from scenevault.operators.frames import aggregate_by, with_columns

WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
WORD_END_MARKER = " "
STEM_LENGTHS = (8, 7, 6, 5, 4, 3)

# Pseudo-counts per token, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
FREQUENT_COUNT = 50
RARE_COUNT = 2
MIN_LOG_ODDS = 2.0
MIN_LOG_LIKELIHOOD_RATIO = 11.0
MAX_BACKGROUND_SCORE = -1e-3


class Lexicon(NamedTuple):
    """Scores by token, where a token is a whole word followed by `WORD_END_MARKER`, or a stem.

    A stem matches only longer words, because on its own it is often an unrelated word.
    """

    tokens: dict[str, float]
    background: float

    def scores(self, words: pa.Array) -> np.ndarray:
        """Score each word by longest-prefix match against the tokens."""
        encoded_words = words.dictionary_encode()
        vocabulary = pc.utf8_lower(encoded_words.dictionary)
        prefixes = pa.array(
            {_token_prefix(token) for token in self.tokens}, vocabulary.type
        )
        is_candidate = pc.is_in(
            pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTHS[-1]), prefixes
        )
        scores = np.full(len(vocabulary), self.background)
        scores[np.asarray(is_candidate)] = list(
            map(self.score, vocabulary.filter(is_candidate).tolist())
        )
        return scores[encoded_words.indices.to_numpy()]

    def score(self, word: str) -> float:
        stems = (word[:length] for length in STEM_LENGTHS if length < len(word))
        for token in (word + WORD_END_MARKER, *stems):
            if token in self.tokens:
                return self.tokens[token]
        return self.background


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn a lexicon from a bounded set of `text, toxic` rows. It is empty if a class is missing."""
    counts = _word_counts(examples).checkpoint()
    total_toxic, total_clean = counts.selectExpr("sum(n_toxic)", "sum(n_clean)").first()
    if not total_toxic or not total_clean:
        return Lexicon({}, MAX_BACKGROUND_SCORE)

    toxic_fraction = total_toxic / (total_toxic + total_clean)
    log_odds = f"{_log_odds('n_toxic', total_toxic, toxic_fraction)} - {_log_odds('n_clean', total_clean, 1 - toxic_fraction)}"
    log_likelihood_ratio = f"{_log_likelihood_term('n_toxic', toxic_fraction)} + {_log_likelihood_term('n_clean', 1 - toxic_fraction)}"
    is_toxic = (
        f"{log_odds} >= {MIN_LOG_ODDS} AND {log_likelihood_ratio} >= {MIN_LOG_LIKELIHOOD_RATIO}"
        " AND NOT first_witness <=> last_witness"
    )
    is_token = f"({is_toxic}) OR n_toxic + n_clean >= {FREQUENT_COUNT}"
    counts = with_columns(counts, settled="false")
    for stem_length in STEM_LENGTHS:
        counts = _pool_counts_by_stem(counts, is_token, stem_length)
    scored_tokens = counts.filter(is_token).selectExpr(
        "token", "n_toxic", "n_clean", f"IF({is_toxic}, {log_odds}, NULL) AS score"
    )
    token_rows = scored_tokens.collect()

    toxic_rows = [row for row in token_rows if row.score is not None]
    background_toxic_rate = (
        max(total_toxic - sum(row.n_toxic for row in toxic_rows), PRIOR_COUNT)
        / total_toxic
    )
    background_clean_rate = (
        max(total_clean - sum(row.n_clean for row in toxic_rows), PRIOR_COUNT)
        / total_clean
    )
    background_score = min(
        math.log(background_toxic_rate / background_clean_rate), MAX_BACKGROUND_SCORE
    )
    # Non-toxic tokens are only needed as exceptions to a toxic stem.
    toxic_stems = tuple(row.token for row in toxic_rows)
    return Lexicon(
        {
            row.token: row.score or background_score
            for row in token_rows
            if row.token.startswith(toxic_stems)
        },
        background_score,
    )


def _pool_counts_by_stem(
    counts: DataFrame, is_token: str, stem_length: int
) -> DataFrame:
    """Finalize new tokens, then aggregate their downweighted copies and pending rows by stem."""
    flagged = with_columns(counts, is_new=f"NOT settled AND ({is_token})")
    exploded = with_columns(
        flagged, settled="explode(IF(is_new, array(true, false), array(settled)))"
    )
    is_backoff_copy = "is_new AND NOT settled"
    weight = f"IF({is_backoff_copy}, {RARE_COUNT} / (n_toxic + n_clean), 1)"
    exceeds_stem_length = f"length(rtrim(token)) > {stem_length}"
    return aggregate_by(
        with_columns(
            exploded,
            token=f"IF({exceeds_stem_length} AND NOT settled, left(token, {stem_length}), token)",
        ),
        ["token", "settled"],
        n_toxic=f"sum(n_toxic * {weight})",
        n_clean=f"sum(n_clean * {weight})",
        first_witness="min(first_witness)",
        last_witness=f"max(IF({is_backoff_copy}, first_witness, last_witness))",
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples that contain each word.

    `first_witness` and `last_witness` are the minimum and maximum hashes of the toxic texts
    containing the word, so they differ if it occurs in more than one distinct toxic text.
    """

    def extract_distinct_words(texts: TextBatch) -> pa.Array:
        words = texts.words(WORD_CHAR_PATTERN)
        encoded_words = (
            pc.utf8_lower(texts.strings(words)).cast(pa.string()).dictionary_encode()
        )
        row_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        row_word_keys = np.sort(row_indices << 32 | encoded_words.indices.to_numpy())
        row_word_keys = row_word_keys[np.diff(row_word_keys, prepend=-1) > 0]
        offsets = np.searchsorted(row_word_keys >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, encoded_words.dictionary.take(row_word_keys & 0xFFFFFFFF)
        )

    words = examples.select(
        "toxic",
        expr("IF(toxic, xxhash64(text), NULL) AS witness"),
        map_texts("text", extract_distinct_words, "array<string>").alias("words"),
    ).selectExpr("toxic", "witness", "explode(words) AS word")
    counts = aggregate_by(
        words,
        ["word"],
        n_toxic="count_if(toxic)",
        n_clean="count_if(NOT toxic)",
        first_witness="min(witness)",
        last_witness="max(witness)",
    )
    return counts.withColumn("token", concat("word", lit(WORD_END_MARKER))).drop("word")


def _log_odds(count_column: str, total: int, class_fraction: float) -> str:
    prior = PRIOR_COUNT * class_fraction
    return f"ln(({count_column} + {prior}D) / (greatest({total} - {count_column}, 0) + {PRIOR_COUNT}D))"


def _log_likelihood_term(count_column: str, class_fraction: float) -> str:
    """Return SQL for one class's term of the log-likelihood ratio against class independence."""
    return f"IF({count_column} = 0, 0, {count_column} * ln({count_column} / ((n_toxic + n_clean) * {class_fraction}D)))"


def _token_prefix(token: str) -> str:
    return token[: STEM_LENGTHS[-1]].removesuffix(WORD_END_MARKER)
