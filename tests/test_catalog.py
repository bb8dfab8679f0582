"""The catalog of all PDFs: which record it shows, any order of runs, and what a merge moves."""
import random

from pyspark.sql import functions as F

from quire.plans import catalog

FILE = "source_file string, pdf_id long, from_page string, pdf_url string, dl_status string, scrape_status string, num_pages int, is_fillable string, text string"


def record(source, pdf_id, url, status, text, page="p"):
    return source, pdf_id, page, url, "Success", status, 1, None, text


OLD, NEW = "scrape_a_3_9_8_5.csv", "scrape_a_3_10_8_5.csv"       # as text, the older one sorts last
RECORDS = [record(OLD, 0, "u.pdf", "Success", "old"), record(NEW, 0, "u.pdf", "Success", "new", "q"), record(NEW, 1, "u.pdf", "Failed", None, ""),
           record(OLD, 1, "v.pdf", "Failed", None), record(OLD, 2, "v.pdf", "Failed", "later", None), record(OLD, 3, "page.html", "Success", "no"),
           record(OLD, 4, "w.pdf", "Success", "kept", "p"), record(OLD, 5, None, "Success", "no")]
QUEUE = [record("", 0, "w.pdf", "Failed", None, "p"), record("", 1, "x.pdf", None, None, "r"), record("", 2, "u.pdf", "Success", "present", "q")]
WANT = [("u.pdf", "queue", "present", 2), ("v.pdf", OLD, "later", 1), ("w.pdf", OLD, "kept", 1), ("x.pdf", "queue", None, 1)]


def test_shows_the_newest_good_record_whatever_the_order(spark, scratch):
    runs = [catalog.file_records(spark.createDataFrame([r], FILE)) for r in RECORDS[:3]]
    runs += [catalog.file_records(spark.createDataFrame(RECORDS[3:], FILE)), catalog.queue_records(spark.createDataFrame(QUEUE, FILE))]
    for seed in (1, 2):
        order = runs + [runs[0], runs[-1]]
        random.Random(seed).shuffle(order)
        for run in order:
            catalog.add_run(run, f"{scratch}/{seed}")
        rows = catalog.catalog(spark, f"{scratch}/{seed}").select("pdf_url", "source", "text", "n_referrers")
        assert sorted(map(tuple, rows.collect())) == WANT


def test_only_the_new_run_is_moved(spark, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = spark.range(5000).select(F.lit(OLD).alias("source_file"), F.col("id").alias("pdf_id"), F.lit("p").alias("from_page"), F.concat("id", F.lit(".pdf")).alias("pdf_url"),
                                        F.lit("Success").alias("dl_status"), F.lit("Success").alias("scrape_status"), F.lit(1).alias("num_pages"), F.lit("").alias("is_fillable"), F.lit("t").alias("text"))
        catalog.add_run(catalog.file_records(many), f"{scratch}/big")
        held = spark.table(catalog._table(spark, f"{scratch}/big", "records")).groupBy("pdf_url").agg(F.max("rank").alias("held"))
        batch = spark.createDataFrame([("7.pdf",), ("new.pdf",)], "pdf_url string")
        merged = batch.join(held, "pdf_url", "left")
        merged.collect()
        plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        assert catalog.catalog(spark, f"{scratch}/big").count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
