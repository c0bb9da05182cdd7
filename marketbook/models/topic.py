"""Classify a market's topic from its question text, so that the tag filter does not miss untagged markets."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.tags import has_any_tag

# Maps each topic to its tags. The first matching topic takes precedence.
TOPIC_TAGS = {"sports": ("sports",), "crypto": ("bitcoin", "crypto")}
OTHER = "other"

# Number of feature hashing buckets, which keeps the model size independent of the vocabulary.
NUM_HASH_FEATURES = 1 << 15

# Tokenizes a question into lowercase words and currency symbols, normalising every number to 0.
_WORDS = r"regexp_extract_all(regexp_replace(lower(question), '[0-9][0-9.,]*', '0'), r'\p{L}+|\p{Sc}|0', 0)"


def build_topic_examples(markets: DataFrame) -> DataFrame:
    """Return the `words` and tag-derived `known_topic` (null if untagged) of each market that has a question."""
    topic = F.when(F.expr("coalesce(array_size(tags), 0) = 0"), None)
    for name, tags in TOPIC_TAGS.items():
        topic = topic.when(has_any_tag("tags", tags), name)
    return markets.filter("question IS NOT NULL").select(
        "question_id",
        "accepting_order_timestamp",
        F.expr(_WORDS).alias("words"),
        topic.otherwise(OTHER).alias("known_topic"),
    )


def fit_topic_model(examples: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model that adds `predicted_topic` from `words`. With no examples, it predicts `other`."""
    topics = sorted(
        row[0] for row in examples.select("known_topic").distinct().collect()
    )
    if not topics:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, '{OTHER}' AS predicted_topic FROM __THIS__"
                )
            ]
        )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=topics
        ),
    ]
    label = F.array_position(F.lit(topics), F.col("known_topic")) - 1.0
    return Pipeline(stages=stages).fit(examples.withColumn("label", label))
