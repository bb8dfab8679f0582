"""Learning jobs on document text with Spark MLlib.

Features are built JVM-side from the token arrays of
:func:`quire.functions.text.tokenize`: hashed term frequencies (no vocabulary
to collect on the driver) weighted by IDF.  Models train with MLlib's
distributed optimisers and are saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T
from quire.operators.pdf import FILLABLE, fillable_verdict, joined_text
from quire.operators.text import explode_terms
from quire.session import saved

HASH_FEATURES = 1 << 18
EVERY_TERM = (1 << 31) - 1


def with_terms(docs: DataFrame, min_len: int = 2) -> DataFrame:
    toks = F.filter(F.coalesce(T.tokenize(F.col("text")), F.array().cast("array<string>")),
                    lambda t: F.length(t) >= min_len)
    return docs.withColumn("terms", toks)


def tfidf_pipeline(num_features: int = HASH_FEATURES) -> list:
    return [HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="tfidf")]


# ---------------------------------------------------------------- form classifier

def labelled_split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reviewed documents with text; every fifth doc_id is held out for testing."""
    labelled = docs.where(F.col("form_label").isNotNull() & F.col("text").isNotNull())
    test = labelled.where(F.col("doc_id") % 5 == 0)
    train = labelled.where(F.col("doc_id") % 5 != 0)
    return train, test


# Layout cues of a fillable form that word tokens lose (Java regex): fill-in
# lines, "Label: " fields, check boxes, date blanks, empty brackets, money
# blanks, common labelled fields, office-use blocks and line breaks.
LAYOUT_PATTERNS = {
    "n_blanks": r"_{3,}",
    "n_fields": r"\p{L}+: ",
    "n_boxes": r"\[ \]|\u2610",
    "n_date_blanks": r"__/__/____",
    "n_paren_boxes": r"\(\s*\)",
    "n_money_blanks": r"\$\s*_+",
    "n_labels": r"(?:Name|Date|Address|Phone|Signature|Email)\s*:",
    "n_office_use": r"(?i)office use only|for official use",
    "n_lines": r"\n",
}


def with_layout(docs: DataFrame) -> DataFrame:
    """Log-scaled counts of the layout cues, computed natively per row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({name: F.log1p(F.size(F.regexp_extract_all(text, F.lit(p), 0)).cast("double"))
                             for name, p in LAYOUT_PATTERNS.items()})


# Words typical of form instructions, counted per document.
FORM_WORDS = ["signature", "form", "applicant", "date", "name", "address", "sign", "print",
              "return", "submit", "fee", "office", "use", "only"]


def _equals(word: str):
    return lambda t: t == F.lit(word)


def with_form_cues(docs: DataFrame) -> DataFrame:
    """Dense, log-scaled cue columns: layout cues, form words and text length."""
    df = with_layout(with_terms(docs))
    # One pass keeps the few terms that are cue words; each word is then counted among those.
    df = df.withColumn("cue_terms", F.filter("terms", lambda t: t.isin(*FORM_WORDS)))
    cues = {f"w_{w}": F.log1p(F.size(F.filter("cue_terms", _equals(w))).cast("double")) for w in FORM_WORDS}
    cues["log_terms"] = F.log1p(F.size("terms").cast("double"))
    return df.withColumns(cues)


FORM_CUES = list(LAYOUT_PATTERNS) + [f"w_{w}" for w in FORM_WORDS] + ["log_terms"]


def train_form_classifier(docs: DataFrame, model_path: str | None = None,
                          regs: tuple[float, ...] = (0.003, 0.03, 0.3)) -> PipelineModel:
    """Logistic regression on a few dense cues (robust with few labels, fast to fit).

    Its regularisation is chosen by cross-validation over the training rows;
    the held-out rows take no part.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    train, _ = labelled_split(docs)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, probabilityCol="probability")
    search = CrossValidator(estimator=regression, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(regs)).build(),
                            evaluator=BinaryClassificationEvaluator(labelCol="label"), numFolds=3, seed=7, parallelism=3)
    assembler = VectorAssembler(inputCols=FORM_CUES, outputCol="features")
    # Persisted (not checkpointed): the optimiser reads the cue rows once per
    # iteration; lost blocks are recomputed from lineage.
    data = assembler.transform(with_form_cues(train)).select("features", F.col("form_label").cast("double").alias("label")).persist()
    model = PipelineModel([assembler, search.fit(data).bestModel])
    data.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def score_forms(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``doc_id, form_prob, is_form``; NULL or empty text scores 0."""
    scored = model.transform(with_form_cues(docs))
    has_text = F.col("text").isNotNull() & (F.col("text") != "")
    prob = F.when(has_text, vector_to_array("probability")[1]).otherwise(F.lit(0.0))
    return scored.select("doc_id", prob.alias("form_prob"), (prob >= 0.5).alias("is_form"))


def evaluate_form_classifier(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """One row: train and test sizes, held-out accuracy and ROC AUC."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    train, test = labelled_split(docs)
    scored = (model.transform(with_form_cues(test)).withColumn("label", F.col("form_label").cast("double"))
                   .persist())
    # numBins=0: exact curve from a distributed sort, no down-sampling.
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    n_train = train.select(F.count(F.lit(1))).scalar()
    prob = vector_to_array("probability")[1]
    hit = ((prob >= 0.5).cast("int") == F.col("form_label")).cast("double")
    row = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit).alias("accuracy")).first()
    scored.unpersist()
    spark = docs.sparkSession
    return (spark.createDataFrame([(int(row["n_test"]), float(row["accuracy"] or 0.0), float(auc))],
                                  "n_test long, accuracy double, auc double")
                 .select(n_train.cast("long").alias("n_train"), "n_test", "accuracy", "auc"))


def identify_forms(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Every stored PDF as a fillable form, a form to print, another document or unknown.

    ``decoded`` comes from :func:`quire.operators.pdf.decoded_documents` with
    all text.  Fields anywhere in a document make it fillable; ``form_prob``
    is judged from its text alone, and NULL where that can't be extracted or
    holds no letters.
    """
    texts = decoded.select("pdf_url", fillable_verdict(0).alias("is_fillable"),
                           F.when(F.col("readable") & F.col("text_ok"), joined_text(F.col("pages"))).alias("text"))
    prob = F.when(F.col("text").rlike(r"\p{L}"), vector_to_array("probability")[1])
    kind = (F.when(F.col("is_fillable") == FILLABLE, "fillable").when(F.col("form_prob").isNull(), "unknown")
             .when(F.col("form_prob") >= 0.5, "print").otherwise("other"))
    return (model.transform(with_form_cues(texts)).select("pdf_url", "is_fillable", prob.alias("form_prob"))
                 .withColumn("kind", kind))


# ---------------------------------------------------------------- unsupervised

def cluster_documents(docs: DataFrame, k: int = 20, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """K-means over L2-normalised TF-IDF vectors (cosine geometry); one row per document."""
    data = with_terms(docs)
    hashing, idf = tfidf_pipeline()
    # Persisted (not checkpointed): weighing and clustering read the counts
    # many times, and the texts shall not be split into words each time.
    counts = hashing.transform(data).select("tf").persist()
    model = Pipeline(stages=[idf, Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
                             KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter)]).fit(counts)
    counts.unpersist()
    return model.transform(hashing.transform(data)).select("doc_id", F.col("cluster").cast("int").alias("cluster"))


def topic_model(docs: DataFrame, k: int = 10, seed: int = 7, max_iter: int = 20,
                stop_words: DataFrame | None = None):
    """LDA topics from token counts.

    Returns ``(doc_topics, topic_terms)``: each document's topic mixture as
    ``(doc_id, topic, weight)`` and each topic's ten heaviest terms.
    """
    data = with_terms(docs)
    if stop_words is not None:
        kept = (explode_terms(data, ["doc_id"], "terms", "word").join(stop_words.select("word"), "word", "left_anti")
                    .groupBy("doc_id").agg(F.collect_list("word").alias("terms")))
        data = data.drop("terms").join(kept, "doc_id", "left").withColumn("terms", F.coalesce("terms", F.array().cast("array<string>")))
    cv = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=EVERY_TERM, minDF=1)
    lda = LDA(featuresCol="counts", k=k, seed=seed, maxIter=max_iter, optimizer="online",
              topicDistributionCol="mix")
    # Persisted (not checkpointed): the optimiser reads the counts in every
    # iteration, and the texts shall not be split into words each time.
    terms = data.select("doc_id", "terms").persist()
    counter = cv.fit(terms)
    counts = counter.transform(terms).select("doc_id", "counts").persist()
    model = lda.fit(counts)
    mixed = saved(model.transform(counts).select("doc_id", vector_to_array("mix").alias("mix")), "doc_topics")
    counts.unpersist()
    terms.unpersist()
    doc_topics = mixed.select("doc_id", F.posexplode("mix").alias("topic", "weight")) \
                      .select("doc_id", F.col("topic").cast("int"), "weight")
    vocab = docs.sparkSession.createDataFrame(list(enumerate(counter.vocabulary)),
                                              "term_index int, term string")
    desc = model.describeTopics(10)
    topic_terms = (desc.select(F.col("topic").cast("int"),
                               F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "z"))
                       .select("topic", F.col("rank").cast("int"),
                               F.col("z.termIndices").alias("term_index"), F.col("z.termWeights").alias("weight"))
                       .join(vocab, "term_index")
                       .select("topic", "rank", "term", "weight"))
    return doc_topics, topic_terms
