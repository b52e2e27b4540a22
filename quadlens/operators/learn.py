"""Learning jobs on Spark MLlib: a language-tag classifier for literals, a class predictor for
subjects, k-means clusters of texts and an LDA topic model.

Features are built with SQL expressions and MLlib's hashing feature transformers; fitting runs
on MLlib's distributed estimators. Held-out rows are chosen by the first hex digit of a SHA-256
id, so the split is stable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlens.functions.terms import is_rdf_type_loose, text_id
from quadlens.operators.literals import object_literals

CHAR_FEATURES = 1 << 18
TEXT_CLUSTERS = 20
# Lead of the best language over the second, in units of log likelihood, beyond which all count alike.
FULL_LEAD = 100.0
LEAD_STEP = 0.5


def _distinct_entries(df: DataFrame, col: str) -> int:
    """How many different values the arrays in ``col`` hold: a vocabulary that drops none."""
    return max(1, df.select(F.explode(col)).distinct().count())


def _held_out(id_col: Column, digits: str) -> Column:
    return F.substring(id_col, 1, 1).isin(*list(digits))


def char_ngrams(text: Column) -> Column:
    """Character 1-, 2- and 3-grams of the lower-cased text, padded with a space at each end.

    Overlapping n-grams come from one look-ahead regular expression each, so the whole text is
    scanned a fixed number of times whatever its length.
    """
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.concat(
        F.split(padded, ""),
        F.regexp_extract_all(padded, F.lit("(?s)(?=(..))"), 1),
        F.regexp_extract_all(padded, F.lit("(?s)(?=(...))"), 1),
    )


def language_examples(quads: DataFrame) -> DataFrame:
    """Distinct (text, label) pairs of tagged object literals; label is the primary subtag."""
    lits = object_literals(quads).where(F.col("lang").isNotNull())
    return (
        lits.select("text", F.lower(F.substring_index("lang", "-", 1)).alias("label"))
        .distinct()
        .withColumn("text_id", text_id(F.col("text")))
    )


def _language_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=CHAR_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial",
                       smoothing=0.1),
        ]
    )


def _decode_labels(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[0].labelsArray[0]
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(df)


def _classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predictions for every row, also where the row's own label was never seen in training:
    the first stage, which numbers known labels, is left out."""
    _, features, classifier = model.stages
    return _decode_labels(model, classifier.transform(features.transform(df)))


def fit_language_classifier(examples: DataFrame) -> PipelineModel:
    train = examples.where(~_held_out(F.col("text_id"), "012"))
    return _language_pipeline().fit(train.withColumn("grams", char_ngrams(F.col("text"))))


def evaluate_language_classifier(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Held-out examples with the predicted tag: ``text_id, label, predicted``."""
    test = examples.where(_held_out(F.col("text_id"), "012")).withColumn(
        "grams", char_ngrams(F.col("text"))
    )
    return _classify(model, test).select("text_id", "label", "predicted")


def tag_untagged_literals(model: PipelineModel, quads: DataFrame) -> DataFrame:
    """A predicted tag for each distinct text of untagged, untyped object literals."""
    texts = (
        object_literals(quads)
        .where(F.col("lang").isNull() & F.col("datatype").isNull())
        .select("text")
        .distinct()
        .withColumn("text_id", text_id(F.col("text")))
        .withColumn("grams", char_ngrams(F.col("text")))
        .withColumn("label", F.lit(None).cast("string"))
    )
    return _classify(model, texts).select("text_id", "text", "predicted")


def _with_lead(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``examples`` with ``predicted`` and ``lead``, how far it is ahead of the second language."""
    scores = F.sort_array(vector_to_array("rawPrediction"), asc=False)
    lead = F.least(F.try_element_at(scores, F.lit(1)) - F.try_element_at(scores, F.lit(2)), F.lit(FULL_LEAD))
    classified = _classify(model, examples.withColumn("grams", char_ngrams(F.col("text"))))
    return classified.select(
        "text_id", "text", "label", "predicted",
        (F.floor(F.coalesce(lead, F.lit(0.0)) / LEAD_STEP) * LEAD_STEP).alias("lead"),
    )


def calibrate_language_classifier(
    model: PipelineModel, examples: DataFrame
) -> IsotonicRegressionModel:
    """How often a prediction with some lead is right, measured on held-out examples.

    Naive Bayes is far too sure of itself: it counts every n-gram as if it stood alone. The measured
    shares are fitted per step of the lead, whose number doesn't grow with the examples.
    """
    held_out = _with_lead(model, examples.where(_held_out(F.col("text_id"), "012")))
    right = held_out.groupBy("lead").agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("right"),
        F.count("*").cast("double").alias("n"),
    )
    return IsotonicRegression(featuresCol="lead", labelCol="right", weightCol="n").fit(right)


def language_mismatches(
    model: PipelineModel,
    calibration: IsotonicRegressionModel,
    examples: DataFrame,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Examples whose text the classifier surely takes for another language than their tag says:
    ``text_id, text, label, predicted, confidence``."""
    doubtful = _with_lead(model, examples).where(F.col("predicted") != F.col("label"))
    sure = calibration.setPredictionCol("confidence").transform(doubtful)
    return sure.where(F.col("confidence") >= min_confidence).drop("lead")


def class_examples(quads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Subjects with exactly one distinct class value and at least one property quad
    (``subject_id, label, preds``), and subjects with property quads but no type quad."""
    loose = is_rdf_type_loose(F.col("predicate"))
    per = quads.groupBy("subject").agg(
        F.collect_set(F.when(loose, F.col("object.value"))).alias("classes"),
        F.count_if(loose).alias("n_type"),
        F.collect_set(F.when(~loose, F.col("predicate.value"))).alias("preds"),
    )
    base = per.where(F.size("preds") > 0).withColumn(
        "subject_id", F.sha2(F.col("subject.value"), 256)
    )
    labelled = base.where(F.size("classes") == 1).select(
        "subject_id", F.col("classes")[0].alias("label"), "preds"
    )
    untyped = base.where(F.col("n_type") == 0).select("subject", "subject_id", "preds")
    return labelled, untyped


def fit_class_predictor(labelled: DataFrame) -> PipelineModel:
    """Multinomial logistic regression over the binary predicate-set vector of each subject."""
    train = labelled.where(~_held_out(F.col("subject_id"), "0123"))
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
            CountVectorizer(inputCol="preds", outputCol="features", binary=True,
                            vocabSize=_distinct_entries(train, "preds")),
            LogisticRegression(featuresCol="features", labelCol="y", maxIter=100,
                               regParam=0.01),
        ]
    )
    return pipe.fit(train)


def evaluate_class_predictor(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    test = labelled.where(_held_out(F.col("subject_id"), "0123"))
    return _classify(model, test).select("subject_id", "label", "predicted")


def suggest_classes(model: PipelineModel, untyped: DataFrame) -> DataFrame:
    return _classify(model, untyped).select("subject", "subject_id", F.col("predicted").alias("suggested_class"))


def text_clusters(tokens: DataFrame, k: int = TEXT_CLUSTERS, seed: int = 7) -> DataFrame:
    """k-means over L2-normalised TF-IDF vectors of the token lists: ``text_id, cluster``."""
    docs = tokens.where(F.size("tokens") > 0)
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipe.fit(docs)
    return model.transform(docs).select("text_id", F.col("cluster").cast("int"))


def topic_model(
    tokens: DataFrame, k: int = 10, seed: int = 7, max_iter: int = 20, num_buckets: int = 1 << 18
) -> DataFrame:
    """LDA topics over the token lists: per text its topic mixture and strongest topic.

    Words are counted in ``num_buckets`` hash buckets, so the model that the driver holds has a bounded
    size, however many distinct words there are. Buckets without words stay out of it: their
    prior weight would outweigh the words and draw all texts into one topic.
    """
    docs = tokens.where(F.size("tokens") > 0).withColumn(
        "buckets",
        F.transform("tokens", lambda w: F.pmod(F.xxhash64(w), F.lit(num_buckets)).cast("string")),
    )
    pipe = Pipeline(
        stages=[
            CountVectorizer(inputCol="buckets", outputCol="counts", vocabSize=num_buckets),
            LDA(featuresCol="counts", k=k, seed=seed, maxIter=max_iter, optimizer="online",
                topicDistributionCol="mix"),
        ]
    )
    model = pipe.fit(docs)
    mixed = model.transform(docs).select("text_id", vector_to_array("mix").alias("topics"))
    return mixed.select(
        "text_id",
        "topics",
        (F.array_position("topics", F.array_max("topics")) - 1).cast("int").alias("top_topic"),
    )
