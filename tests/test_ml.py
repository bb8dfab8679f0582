import os

import pytest
from pyspark.sql import functions as F

from quire.operators import ml
from quire.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_form_classifier_held_out_quality(spark, data_dir, scale):
    docs = read_table(spark, os.path.join(data_dir, scale), "doc_texts")
    model = ml.train_form_classifier(docs)
    r = ml.evaluate_form_classifier(model, docs).first()
    assert r.accuracy >= 0.85 and r.auc >= 0.85
    scored = ml.score_forms(model, docs.where(F.col("form_label").isNull()))
    bad = scored.where((F.col("form_prob") < 0) | (F.col("form_prob") > 1)
                       | (F.col("is_form") != (F.col("form_prob") >= 0.5))).count()
    assert bad == 0


def test_forms_are_identified_by_fields_and_text(spark, data_dir):
    from quire.plans import jobs
    root = os.path.join(data_dir, "sf0.01")
    rows = jobs.identify_forms(spark, root).collect()
    fetched = read_table(spark, root, "pdf_fetches").toPandas().sort_values("fetched_at").drop_duplicates("pdf_url", keep="last")
    assert sorted(r.pdf_url for r in rows) == sorted(fetched[(fetched.http_status == 200) & fetched.content.notna()].pdf_url)
    for r in rows:
        want = ("fillable" if r.is_fillable == "Fillable PDF." else "unknown" if r.form_prob is None else "print" if r.form_prob >= 0.5 else "other")
        assert r.kind == want and (r.form_prob is None or 0 <= r.form_prob <= 1)
    judged = [(r.form_prob, r.is_fillable == "Fillable PDF.") for r in rows if r.form_prob is not None]
    forms, others = [p for p, f in judged if f], [p for p, f in judged if not f]
    assert sum((a > b) + (a == b) / 2 for a in forms for b in others) >= 0.9 * len(forms) * len(others)


def test_text_alone_judges_forms_to_print(spark):
    """Made-up documents: a printed form, prose, a scan without text and a broken file."""
    form = "Name: ____ Date: __/__/____ Signature: ____ [ ] Yes [ ] No applicant form office use only "
    prose = "the river ran past the old mill and over the stones of the weir "
    labelled = [(i, (form if i % 2 else prose) * (1 + i % 4), i % 2) for i in range(60)]
    model = ml.train_form_classifier(spark.createDataFrame(labelled, "doc_id long, text string, form_label int"))
    page = lambda t: [(1, t, [])]
    docs = [("form", True, True, page(form)), ("prose", True, True, page(prose)), ("scan", True, True, page("")), ("broken", False, False, None)]
    annots = "array<struct<annot_pos:int,subtype:string,own_ft:string,field_type:string,array_indirect:boolean,annot_indirect:boolean>>"
    decoded = spark.createDataFrame(docs, f"pdf_url string, readable boolean, text_ok boolean, pages array<struct<page_no:int,text:string,annots:{annots}>>")
    assert {r.pdf_url: r.kind for r in ml.identify_forms(decoded, model).collect()} == {
        "form": "print", "prose": "other", "scan": "unknown", "broken": "unknown"}


@pytest.mark.parametrize("learn, times", [(lambda docs: ml.cluster_documents(docs, k=2), 2), (lambda docs: ml.topic_model(docs, k=2, max_iter=4)[0], 1)])
def test_learning_seldom_splits_texts(spark, learn, times):
    """Made-up texts that count how often they are read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        reads.add(1)
        return ("river mill stone " if i % 2 else "form permit signature ") * (1 + i % 5)

    docs = spark.range(60).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    assert {r.doc_id for r in learn(docs).collect()} == set(range(60))
    assert reads.value == 60 * times
