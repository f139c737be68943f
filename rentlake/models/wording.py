"""Token probabilities per card field, stored as a small lookup table that tasks can use to score whole pages."""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.models.fields import build_field_examples
from rentlake.schemas import CARD_FIELDS
from rentlake.scratch import materialize

MIN_TOKEN_FREQUENCY = 0.003

# Matches words, numbers and single symbols. Behaves the same in the Java and Python regex engines.
_TOKEN_PATTERN = r"[A-Za-z\u00c0-\u024f\u0300-\u036f]+|[0-9]+|\S"
_NUMBER = "9"
_NEW_NAME = "<Name>"
_NEW_WORD = "<word>"
_MIN_PROBABILITY = 1e-5
# Extra probability for tokens missing from the training data: a new city has unseen names, possibly with numbers,
# and non-field text can contain any word.
_OPEN_VOCABULARY_PROBS = {
    "address": {_NEW_NAME: 0.3, _NEW_WORD: 0.003},
    "neighborhood": {_NEW_NAME: 0.3, _NEW_WORD: 0.003, _NUMBER: 0.03},
    "features": {_NEW_WORD: 0.003},
    "other": {_NEW_NAME: 0.15, _NEW_WORD: 0.35},
}


@dataclass(frozen=True)
class TokenModel:
    """Naive Bayes token model. `log_chances` has a row per token, a column per field and a last column for other text.

    Log probabilities are additive, so a page can be scored from its text nodes without concatenating them.
    """

    rows: dict[str, int]
    log_chances: np.ndarray

    @property
    def unrelated_word(self) -> np.ndarray:
        """Log probabilities of an out-of-vocabulary word, which is evidence against every field."""
        return self.log_chances[self.rows[_NEW_WORD]]

    def of_text(self, text: str) -> np.ndarray:
        """Return the summed log probabilities of the tokens in `text`."""
        return self.log_chances[
            [self._row(token) for token in re.findall(_TOKEN_PATTERN, text)]
        ].sum(axis=0)

    def _row(self, token: str) -> int:
        normalized = _NUMBER if "0" <= token[0] <= "9" else token.lower()
        return self.rows.get(
            normalized, self.rows[_NEW_NAME if token[0].isupper() else _NEW_WORD]
        )


def fit_token_model(cards: DataFrame) -> TokenModel:
    """Estimate token probabilities from card texts, weighting each text equally regardless of length.

    Tokens below `MIN_TOKEN_FREQUENCY` in every field are treated as out-of-vocabulary, which bounds the table size.
    """
    text_counts = materialize(
        build_field_examples(cards).groupBy("field_name", "field_text").count()
    )
    totals = text_counts.groupBy("field_name").agg(F.sum("count").alias("total"))
    tokens = F.regexp_extract_all(
        F.regexp_replace("field_text", "[0-9]+", _NUMBER),
        F.lit(f"(?U){_TOKEN_PATTERN}"),
        0,
    )
    tokenized_df = text_counts.join(totals, "field_name").withColumn("tokens", tokens)
    weight = F.try_divide("count", F.col("total") * F.size("tokens")).alias("share")
    by_token = tokenized_df.select(
        "field_name", weight, F.explode("tokens").alias("word")
    ).groupBy(F.lower("word"))
    freqs_df = by_token.pivot("field_name", CARD_FIELDS).sum("share").fillna(0)
    frequent_tokens = freqs_df.filter(
        F.greatest(*CARD_FIELDS) >= MIN_TOKEN_FREQUENCY
    ).collect()

    vocab = dict.fromkeys([_NUMBER, _NEW_NAME, _NEW_WORD], [0.0] * len(CARD_FIELDS))
    vocab |= {token: field_freqs for token, *field_freqs in frequent_tokens}
    token_index = {token: row for row, token in enumerate(vocab)}
    freqs = np.array(list(vocab.values()))
    probs = np.column_stack([freqs, freqs.mean(axis=1) / 2]) + _MIN_PROBABILITY
    for column, field in enumerate([*CARD_FIELDS, "other"]):
        for token, prob in _OPEN_VOCABULARY_PROBS.get(field, {}).items():
            probs[token_index[token], column] += prob
    return TokenModel(token_index, np.log(probs))
