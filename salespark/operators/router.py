"""A learned question router: predicts the metric a hosted planner would choose from the
question text alone, as a Spark ML pipeline trained on the planner's recorded choices.

Features are hashed counts of word unigrams and bigrams (letters and digits of any script) plus
the keyword rule's tag as one more token, fed to multinomial naive Bayes, so the model starts from the keyword rule and learns where
the planner departs from it. Training and scoring run on executors; the fitted pipeline is saved
so new questions can be routed without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespark.operators.questions import keyword_metric

NUM_FEATURES = 1 << 18


def router_input(questions: DataFrame) -> DataFrame:
    """Question text, normalised, with the keyword tag appended as a marker token."""
    text = F.lower(F.trim(F.coalesce(F.col("question"), F.lit(""))))
    tag = F.concat(F.lit(" kwtag"), F.regexp_replace(keyword_metric("question"), "_", ""))
    return questions.withColumn("_text", F.concat(text, tag))


def router_pipeline(label_col: str = "chosen_tool") -> Pipeline:
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+",
                            toLowercase=True, minTokenLength=1)
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    merged = SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=NUM_FEATURES)
    # Multinomial naive Bayes trains in one aggregation pass over the data, unlike iterative
    # optimisers that run one Spark job per iteration.
    nb = NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_prediction",
                    modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[indexer, tokens, bigrams, merged, tf, nb])


def fit_router(labelled: DataFrame) -> PipelineModel:
    """Fit the router on questions with a non-null ``chosen_tool``."""
    model = router_pipeline().fit(router_input(labelled))
    labels = model.stages[0].labelsArray[0]
    to_name = IndexToString(inputCol="_prediction", outputCol="predicted_tool", labels=list(labels))
    return PipelineModel(stages=[*model.stages[1:], to_name])


def route(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """``question_id``, ``predicted_tool`` for each question."""
    return model.transform(router_input(questions)).select("question_id", "predicted_tool")
