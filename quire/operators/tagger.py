"""Names of people, places and offices, recognised by a tagger learned from reviewed sentences.

Spark expressions cut each sentence into words and describe every word by its
form and its neighbours.  MLlib's logistic regression learns how likely each
tag is for such a word: outside any name, or the beginning or the rest of a
name with some label.  A sentence's tags are the likeliest sequence in which
every name has a beginning.  So a name is found by the words around it and by
its parts, whether or not it was ever listed.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.entities import first_sentence, matches_with_offsets, tag_entities
from quire.session import saved, ship_package

FEATURES = 1 << 15
#: Words with their inner apostrophes and hyphens, initials with their dot, and single marks.
WORD = r"\p{Lu}\.(?=\s\p{L})|[\p{L}\p{M}\p{N}]+(?:['’-][\p{L}\p{M}\p{N}]+)*|[^\s\p{L}\p{M}\p{N}]"
_NEAR = 2


def _shape(word: Column) -> Column:
    return (F.when(word.rlike(r"^\p{Lu}\.$"), "initial").when(word.rlike(r"^\p{Lu}+$") & (F.length(word) > 1), "upper")
             .when(word.rlike(r"^\p{Lu}"), "title").when(word.rlike(r"^\p{L}"), "lower").when(word.rlike(r"^\p{N}"), "number").otherwise("mark"))


def _features(words: Column, shapes: Column, i: Column) -> Column:
    """What is known of word ``i``: itself, its form, its ends, and the same of its neighbours."""
    w = {d: F.element_at(words, (i + d + _NEAR + 1).cast("int")) for d in range(-_NEAR, _NEAR + 1)}
    s = {d: F.element_at(shapes, (i + d + _NEAR + 1).cast("int")) for d in range(-_NEAR, _NEAR + 1)}
    end = {d: F.right(w[d], F.lit(4)) for d in (-1, 0, 1)}
    parts = {f"w{d}": (w[d],) for d in w} | {f"s{d}": (s[d],) for d in s} | {
        "begins3": (F.left(w[0], F.lit(3)),), "ends3": (F.right(w[0], F.lit(3)),), "ends4": (end[0],), "ends5": (F.right(w[0], F.lit(5)),),
        "next ends": (end[1],), "last ends": (end[-1],), "last ends, form": (end[-1], s[0]),
        "before": (w[-2], w[-1]), "before, form": (w[-2], w[-1], s[0]), "last, form": (w[-1], s[0]), "last, form, next": (w[-1], s[0], w[1]),
        "after": (w[1], w[2]), "form, next": (s[0], w[1]), "forms": (s[-1], s[0], s[1]), "forms before": (s[-2], s[-1], s[0]),
        "ends, next ends": (end[0], s[1]), "last, ends": (w[-1], end[0]), "first": ((i == 0).cast("string"), s[0])}
    return F.array(*(F.concat_ws("|", F.lit(name), *values) for name, values in parts.items()))


def word_rows(sentences: DataFrame, keep: list[str], sentence: str = "sentence") -> DataFrame:
    """One row per word: the columns ``keep``, begin and end (code points), and features."""
    pad = F.array_repeat(F.lit(""), _NEAR)
    text = F.transform("words", lambda w: w["text"])
    # Where a whole sentence is in capitals, they say nothing about a word.
    calm = F.col(sentence) != F.upper(sentence)
    df = sentences.withColumn("words", matches_with_offsets(F.col(sentence), WORD))
    df = df.withColumns({"_low": F.concat(pad, F.transform(text, F.lower), pad),
                         "_shape": F.concat(pad, F.transform(text, lambda t: F.when(calm | t.rlike(r"^[^\p{L}]|\.$"), _shape(t)).otherwise("any")), pad)})
    # Features come after the split into rows, so that each is worked out once a word.
    rows = df.select(*keep, "_low", "_shape", F.posexplode_outer("words").alias("_i", "_word")).where("_word IS NOT NULL")
    return rows.select(*keep, "_word.begin", "_word.end", _features(F.col("_low"), F.col("_shape"), F.col("_i")).alias("features"))


def _tag(names: Column) -> Column:
    """The tag that reviewed names give a word: O, or its name's label after B- or I-."""
    around = F.try_element_at(F.filter(names, lambda n: (n["begin"] <= F.col("begin")) & (n["end"] >= F.col("end")) & n["ner"].isNotNull()), F.lit(1))
    return F.when(around.isNull(), "O").otherwise(F.concat(F.when(around["begin"] == F.col("begin"), "B-").otherwise("I-"), around["ner"]))


def train_tagger(reviewed: DataFrame, model_path: str | None = None, reg: float = 1e-3) -> tuple[PipelineModel, list[str]]:
    """Fit on ``sentence`` and ``names`` (begin, end, ner; null: not reviewed); returns the model and its tags."""
    words = word_rows(reviewed.where("names IS NOT NULL"), ["names"])
    hashing = HashingTF(inputCol="features", outputCol="hashed", numFeatures=FEATURES, binary=True)
    # Hashed once and stored, so that memory is left for the rows that the regression goes over again and again.
    rows = saved(hashing.transform(words.select(_tag(F.col("names")).alias("tag"), "features")).select("tag", "hashed"), "tagged_words")
    tags = sorted(r.tag for r in rows.select("tag").distinct().collect())
    numbered = rows.withColumn("label", (F.array_position(F.array(*map(F.lit, tags or ["O"])), F.col("tag")) - 1).cast("double"))
    regression = LogisticRegression(featuresCol="hashed", labelCol="label", family="multinomial", regParam=reg, maxIter=40, standardization=False)
    model = PipelineModel([hashing, regression.fit(numbered)])
    if model_path:
        model.save(f"{model_path}/model")
        reviewed.sparkSession.createDataFrame(list(enumerate(tags)), "number int, tag string").write.parquet(f"{model_path}/tags")
    return model, tags


def load_tagger(spark, model_path: str) -> tuple[PipelineModel, list[str]]:
    """A tagger that :func:`train_tagger` has saved."""
    tags = spark.read.parquet(f"{model_path}/tags").orderBy("number").collect()
    return PipelineModel.load(f"{model_path}/model"), [r.tag for r in tags]


def likeliest_tags(chances: np.ndarray, tags: list[str]) -> list[int]:
    """The likeliest sequence of tags in which the rest of a name follows its beginning or rest."""
    allowed = np.array([[b[0] != "I" or a != "O" and a[2:] == b[2:] for b in tags] for a in tags])
    barred = np.where(allowed, 0, -np.inf)
    logs = np.log(np.maximum(chances, 1e-12))
    best, back = logs[0] + np.array([-np.inf if t[0] == "I" else 0 for t in tags]), []
    for now in logs[1:]:
        steps = best[:, None] + barred
        back.append(steps.argmax(axis=0))
        best = steps.max(axis=0) + now
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def tag_names(sentences: DataFrame, tagger: tuple[PipelineModel, list[str]], key: str = "sentence_id") -> DataFrame:
    """``key, begin, end, text, ner`` of every name found in ``sentence``; found names don't overlap.

    ``key`` must be unique.  Null and blank sentences hold no names.
    """
    ship_package(sentences.sparkSession)
    model, tags = tagger
    judged = model.transform(word_rows(sentences, [key, "sentence"]))
    line = judged.groupBy(key).agg(F.first("sentence").alias("sentence"), F.sort_array(F.collect_list(F.struct(
        "begin", "end", vector_to_array("probability", "float32").alias("chances")))).alias("words"))

    @F.pandas_udf("array<int>")
    def decode(chances: pd.Series) -> pd.Series:
        return pd.Series([likeliest_tags(np.stack(c), tags) for c in chances])

    tagged = line.withColumn("tag", decode(F.transform("words", lambda w: w["chances"])))
    names = F.array(*map(F.lit, tags or ["O"]))
    steps = F.transform(F.arrays_zip("words", "tag"), lambda z: F.struct(z["words"]["begin"].alias("begin"), z["words"]["end"].alias("end"), F.element_at(names, z["tag"] + 1).alias("tag")))
    none = F.array().cast("array<struct<begin:int,end:int,ner:string>>")
    spans = F.aggregate(steps, none, lambda found, w: F.when(w["tag"] == "O", found).when(
        w["tag"].startswith("B-"), F.concat(found, F.array(F.struct(w["begin"].cast("int").alias("begin"), w["end"].cast("int").alias("end"), F.substr(w["tag"], F.lit(3)).alias("ner")))))
        .otherwise(F.concat(F.slice(found, 1, F.size(found) - 1), F.array(F.struct(F.element_at(found, -1)["begin"].alias("begin"), w["end"].cast("int").alias("end"), F.element_at(found, -1)["ner"].alias("ner"))))))
    return (tagged.select(key, "sentence", F.inline(spans))
            .select(key, "begin", "end", F.substr("sentence", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("text"), "ner"))


def listed_names(reviewed: DataFrame, key: str = "sentence_id") -> DataFrame:
    """``key, begin, end, text, ner`` of the names that reviewers marked; marks with a null or an impossible position are left out."""
    marks = reviewed.select(key, "sentence", F.inline("names")).where("begin >= 0 AND end > begin AND end <= length(sentence) AND ner IS NOT NULL")
    return marks.select(key, "begin", "end", F.substr("sentence", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("text"), "ner").distinct()


def tagging_quality(found: DataFrame, reviewed: DataFrame, fitted: DataFrame, key: str = "sentence_id") -> DataFrame:
    """One row: precision and recall of ``found`` in ``reviewed``, and recall of names that ``fitted`` sentences never listed."""
    listed = listed_names(reviewed, key)
    known = listed_names(fitted, key).select(F.lower("text").alias("_known")).distinct()
    listed = listed.join(known, F.lower("text") == F.col("_known"), "left").withColumn("unseen", F.col("_known").isNull()).drop("_known")
    ours = found.join(reviewed.where("names IS NOT NULL").select(key), key, "left_semi").withColumn("found", F.lit(True))
    both = listed.withColumn("listed", F.lit(True)).join(ours, [key, "begin", "end", "ner"], "full")
    return both.agg(F.count("listed").alias("n_listed"), F.count("found").alias("n_found"),
                    (F.expr("count_if(listed AND found)") / F.nullif(F.count("found"), F.lit(0))).alias("precision"),
                    (F.expr("count_if(listed AND found)") / F.nullif(F.count("listed"), F.lit(0))).alias("recall"),
                    (F.expr("count_if(listed AND found AND unseen)") / F.nullif(F.expr("count_if(unseen)"), F.lit(0))).alias("unseen_recall"))


def first_sentence_entities(docs: DataFrame, tagger: tuple[PipelineModel, list[str]]) -> DataFrame:
    """``doc_id, pos, text, ner, begin, end`` of names, addresses, dates and amounts in each text's first sentence or line.

    Where a learned name and a pattern overlap, the name stays.
    """
    lines = docs.select("doc_id", F.split(first_sentence(F.col("text")), r"[\n\f]", 2)[0].alias("sentence"))
    names = saved(tag_names(lines, tagger, "doc_id"), "entity_names")
    fixed = lines.select("doc_id", F.inline(tag_entities(F.col("sentence"), scope="all")))
    n, f = names.alias("n"), fixed.alias("f")
    apart = f.join(n, (F.col("f.doc_id") == F.col("n.doc_id")) & (F.col("f.begin") < F.col("n.end")) & (F.col("n.begin") < F.col("f.end")), "left_anti")
    both = names.unionByName(apart.select("doc_id", "begin", "end", "text", "ner"))
    order = Window.partitionBy("doc_id").orderBy("begin")
    return both.select("doc_id", (F.row_number().over(order) - 1).cast("int").alias("pos"), "text", "ner", "begin", "end")
