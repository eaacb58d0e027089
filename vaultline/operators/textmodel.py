"""A text classifier as a Spark ML pipeline, trained and applied on executors.

Tokens are split like the search index (lower case, non letter/digit
boundaries); unigrams and bigrams are hashed, IDF-weighted, and fed to a
multinomial logistic regression. Bigrams let intent outweigh shared
keywords ("kyc status" versus "kyc requirements").
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame

from vaultline.functions.text import TOKEN_SPLIT

# Hashed feature space per n-gram order. Kept small: the coefficient matrix
# travels to every task on each optimiser iteration.
FEATURE_BITS = 12


def classifier_pipeline(text_col: str, label_col: str, reg: float = 0.01,
                        max_iter: int = 30) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="skip"),
        RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=TOKEN_SPLIT,
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="_tok", outputCol="_bi"),
        HashingTF(inputCol="_tok", outputCol="_tf1", numFeatures=1 << FEATURE_BITS),
        HashingTF(inputCol="_bi", outputCol="_tf2", numFeatures=1 << FEATURE_BITS),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
        LogisticRegression(featuresCol="_features", labelCol="_label",
                           predictionCol="_pred", probabilityCol="_prob",
                           rawPredictionCol="_raw", family="multinomial", regParam=reg,
                           maxIter=max_iter, tol=1e-4),
    ])


def train(train_df: DataFrame, text_col: str, label_col: str, **kw) -> PipelineModel:
    return classifier_pipeline(text_col, label_col, **kw).fit(train_df)


def predict(model: PipelineModel, df: DataFrame, out_col: str) -> DataFrame:
    """Add the predicted label as ``out_col``; drop the pipeline's working columns."""
    labels = model.stages[0].labels
    # The label indexer is a training-only stage: apply the rest.
    scored = PipelineModel(model.stages[1:]).transform(df)
    named = IndexToString(inputCol="_pred", outputCol=out_col, labels=labels).transform(scored)
    return named.drop("_label", "_tok", "_bi", "_tf1", "_tf2", "_tf", "_features", "_pred",
                      "_prob", "_raw")


def save_model(model: PipelineModel, root: str, name: str) -> str:
    """Save under ``root/name/version=<utc time>`` and return the version string."""
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    model.save(f"{root}/{name}/version={version}")
    return version
