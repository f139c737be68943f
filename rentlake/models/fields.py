"""Classify which card field a text belongs to, using only its content."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import is_blank, outline
from rentlake.models.features import fit_cached
from rentlake.schemas import CARD_FIELDS


@dataclass(frozen=True)
class FieldClassifier:
    """Naive Bayes classifier over a text's tokens (words and symbols), first token and outline."""

    model: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame) -> Self | None:
        """Train on rows of `field_name` and `field_text`. Return None if there are no examples."""
        stages = [
            StringIndexer(
                inputCol="field_name", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="clues", outputCol="features", numFeatures=2**16, binary=True
            ),
            NaiveBayes(smoothing=0.001),
        ]
        model = fit_cached(
            Pipeline(stages=stages), examples.select("field_name", _text_features())
        )
        return model and cls(model)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `predicted_field`, based only on `field_text`."""
        indexer, hashing_tf, naive_bayes = self.model.stages
        predictions = naive_bayes.transform(
            hashing_tf.transform(texts.select("*", _text_features()))
        )
        field = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
        return predictions.select(*texts.columns, field.alias("predicted_field"))


def build_field_examples(cards: DataFrame) -> DataFrame:
    """Unpivot card texts into rows of `field_name` and `field_text`, dropping blanks."""
    texts = cards.select(
        *(F.col(f"{field}_text").alias(field) for field in CARD_FIELDS)
    )
    return texts.unpivot([], CARD_FIELDS, "field_name", "field_text").filter(
        ~is_blank("field_text")
    )


def classify_latest_texts(cards: DataFrame) -> DataFrame:
    """Predict the field of each distinct text on the latest date, using a classifier trained on earlier dates."""
    latest_date = F.lit(cards.select(F.max("run_date")).first()[0])
    latest_texts = build_field_examples(
        cards.filter(F.col("run_date") == latest_date)
    ).distinct()
    if classifier := FieldClassifier.fit(
        build_field_examples(cards.filter(F.col("run_date") < latest_date)).distinct()
    ):
        return classifier.predict(latest_texts)
    return latest_texts.withColumn("predicted_field", F.lit(None).cast("string")).limit(
        0
    )


def _text_features() -> Column:
    text = F.lower(F.regexp_replace("field_text", r"\p{Nd}+", "9"))
    pattern = r"(?U)[\p{L}\p{M}]+|\S"
    first_token = F.concat(F.lit("first "), F.regexp_extract(text, pattern, 0))
    text_outline = F.concat(F.lit("outline "), outline("field_text"))
    return F.concat(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        F.array(first_token, text_outline),
    ).alias("clues")
