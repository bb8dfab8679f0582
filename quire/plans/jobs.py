"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
as ``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs
that persist tables (scrape records, archives, quarantines) write under the
cluster's checkpoint folder (``spark.checkpoint.dir``): tables that later runs
merge into in a lasting place, all else in a fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import entities, features, fetch, links, pdf, text
from quire.plans import catalog, downloads, scrape
from quire.sources import history
from quire.session import scratch_path, table_path_for
from quire.sources.tables import read_table, table_path
from quire.sources.versions import read_current, table_stamp, write_next

# Needles counted by the substring-count jobs: form words, a fill-in line,
# currency, sentence dots, an accented letter and the empty needle.
FORM_NEEDLES = ["form", "Form", "signature", "____", "$", ".", "é", ""]
# Terms of the wide document-term matrix job.
MATRIX_TERMS = ["form", "permit", "signature", "applicant", "fee", "tax"]
SCRAPE_MAXPAGES = 5


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- link queue

def read_links(spark: SparkSession, root: str) -> DataFrame:
    from quire.sources.tables import read_links as rl
    return rl(spark, root)


def dedupe_link_queue(spark, root):
    return links.dedupe_link_queue(_t(spark, root, "link_queue"))


def assign_pdf_ids(spark, root):
    return links.assign_pdf_ids(_t(spark, root, "link_queue")).select("seq", "pdf_id", "pdf_url")


def limit_links(spark, root, to_scrape: int = 1000):
    return links.limit_links(_t(spark, root, "link_queue"), to_scrape).select("seq", "from_page", "pdf_url")


def is_pdf_url(spark, root):
    return links.label_pdf_links(_t(spark, root, "link_queue"))


def escape_url(spark, root):
    return links.escape_urls(_t(spark, root, "link_queue"))


def url_file_name(spark, root):
    return links.url_file_names(_t(spark, root, "link_queue"))


def links_per_host(spark, root):
    return links.links_per_host(_t(spark, root, "link_queue"))


def approx_distinct_urls_per_host(spark, root):
    return links.approx_distinct_urls_per_host(_t(spark, root, "link_queue"))


def time_label(spark, root):
    return links.time_labels(_t(spark, root, "link_queue"))


# ---------------------------------------------------------------- fetch log

def fetch_pdfs(spark, root):
    return fetch.fetch_pdfs(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"),
                            store_path=scratch_path(spark, "fetch_pdfs"))


def read_pdf_files(spark, root):
    return fetch.read_pdf_files(_t(spark, root, "pdf_fetches"))


def archive_pdfs(spark, root):
    return fetch.archive_pdfs(_t(spark, root, "pdf_fetches"), table_path_for(spark, "pdf_archive", root))


def validate_pdf_store(spark, root):
    return fetch.validate_pdf_store(_t(spark, root, "pdf_fetches"), scratch_path(spark, "pdf_quarantine"))


def duplicate_pdf_content(spark, root):
    return fetch.duplicate_pdf_content(_t(spark, root, "pdf_fetches"))


def document_revisions(spark, root):
    """Revisions of stored documents, and whether text, pages or form fields changed."""
    return pdf.document_revisions(_t(spark, root, "pdf_fetches"))


def fetch_log_summary(spark, root):
    return fetch.fetch_log_summary(_t(spark, root, "pdf_fetches"))


def page_text_quality(spark, root):
    return pdf.page_text_quality(_decoded(spark, root))


def changed_documents(spark, root):
    return fetch.changed_documents(_t(spark, root, "pdf_fetches"))


# ---------------------------------------------------------------- PDF documents

def _decoded(spark, root, text="all"):
    return pdf.decoded_documents(_t(spark, root, "pdf_fetches"), text=text)


def pdf_page_count(spark, root):
    return pdf.page_count(_decoded(spark, root, None))


def page_count_histogram(spark, root):
    return pdf.page_count_histogram(pdf.page_count(_decoded(spark, root, None)))


def approx_page_count_quantiles(spark, root):
    return pdf.approx_page_count_quantiles(pdf.page_count(_decoded(spark, root, None)))


def pdf_page_text(spark, root):
    return pdf.page_text(_decoded(spark, root))


def document_text(spark, root):
    return pdf.document_text(_decoded(spark, root))


def extraction_status(spark, root):
    return pdf.extraction_status(_decoded(spark, root))


def pdf_annotations(spark, root):
    return pdf.annotations(_decoded(spark, root, None))


def page_fillable(spark, root):
    return pdf.page_fillable(_decoded(spark, root, None))


def document_fillable(spark, root):
    return pdf.document_fillable(_decoded(spark, root, None), SCRAPE_MAXPAGES)


def document_fillable_compat(spark, root):
    return pdf.document_fillable(_decoded(spark, root, None), SCRAPE_MAXPAGES, compat=True)


def _selected_pages(spark, root, maxpages, base, k, seed, compat):
    from quire.functions.pages import select_pages_expr
    docs = _decoded(spark, root, None).where("readable")
    sel = select_pages_expr(F.col("n_pages"), F.col("pdf_url"), maxpages, base, k, seed, compat)
    return docs.select("pdf_url", F.posexplode(sel).alias("ord", "page_no")).select(
        "pdf_url", F.col("page_no").cast("int").alias("page_no"), (F.col("ord") + 1).cast("int").alias("ord"))


def select_pages(spark, root):
    return _selected_pages(spark, root, 0, 2, 3, "7", False)


def select_pages_compat(spark, root):
    return _selected_pages(spark, root, 5, 2, 3, "7", True)


# ---------------------------------------------------------------- scraping

def _records(spark, root, compat: bool = False) -> DataFrame:
    """Scrape records with seq, saved once for all reports over the same queue and fetch log."""
    stamp = table_stamp(spark, *(table_path(root, t) for t in ("link_queue", "pdf_fetches")))
    path = table_path_for(spark, f"records-{'compat-' * compat}{stamp}", root)
    saved = read_current(spark, path)
    return saved if saved is not None else write_next(
        scrape.scrape_records(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"), maxpages=SCRAPE_MAXPAGES, compat=compat), path)


def scrape_links(spark, root):
    return scrape.scrape_links(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"),
                               maxpages=SCRAPE_MAXPAGES, output_path=scratch_path(spark, "scrape_links"))


def scrape_links_compat(spark, root):
    return scrape.scrape_links(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"),
                               maxpages=SCRAPE_MAXPAGES, compat=True,
                               output_path=scratch_path(spark, "scrape_links_compat"))


def scrape_links_sampled(spark, root):
    return scrape.scrape_links(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"),
                               maxpages=0, base=2, sample_size=3, to_scrape=1000, seed="7",
                               output_path=scratch_path(spark, "scrape_links_sampled"))


def scrape_text(spark, root):
    return scrape.scrape_text(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"))


def pages_scraped(spark, root):
    return scrape.pages_scraped(_records(spark, root))


def pages_scraped_compat(spark, root):
    return scrape.pages_scraped_compat(_records(spark, root, compat=True))


def fillable_forms_by_referrer(spark, root):
    return scrape.fillable_forms_by_referrer(_records(spark, root))


def scrape_status_summary(spark, root):
    return scrape.scrape_status_summary(_records(spark, root))


def fillable_form_catalog(spark, root):
    return scrape.fillable_form_catalog(_records(spark, root))


def retry_failed_links(spark, root):
    return scrape.retry_failed_links(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"))


def _download_store(spark, root, name):
    """Where downloads for these links from this site are kept."""
    stamp = table_stamp(spark, *(table_path(root, t) for t in ("link_queue", "pdf_fetches")))
    return table_path_for(spark, f"{name}-{stamp}", root)


def download_queue(spark, root):
    """Requests, last turn and outcome of every queued PDF link, with the fetch log as the site."""
    return downloads.download_queue(_t(spark, root, "link_queue"), downloads.from_log(_t(spark, root, "pdf_fetches")),
                                    _download_store(spark, root, "download_queue"))


def download_and_scrape(spark, root):
    """Every queued PDF link downloaded, kept as a file and scraped, with the fetch log's latest answers as the site."""
    fetches = _t(spark, root, "pdf_fetches")

    def latest(requests):
        found = fetch.fetch_requests(requests, fetches)
        return found.select("request_url", "http_status", "content")

    return downloads.download_and_scrape(_t(spark, root, "link_queue"), latest, _download_store(spark, root, "downloads"))


# ---------------------------------------------------------------- text

def _docs(spark, root):
    from quire.operators.parallel import spread
    return spread(_t(spark, root, "doc_texts"))


def tokenize(spark, root):
    return text.tokenize(_docs(spark, root))


def count_substrings(spark, root):
    return text.count_substrings(_docs(spark, root), FORM_NEEDLES)


def count_substrings_lower(spark, root):
    return text.count_substrings(_docs(spark, root), FORM_NEEDLES, force_lower=True)


def concat_text(spark, root):
    return text.concat_text(_docs(spark, root))


def duplicate_texts(spark, root):
    return text.duplicate_texts(_docs(spark, root))


def remove_stopwords(spark, root):
    return text.remove_stopwords(_docs(spark, root), _t(spark, root, "stop_words"))


def stem_porter(spark, root):
    return text.stem_tokens(_docs(spark, root), "porter")


def stem_snowball(spark, root):
    return text.stem_tokens(_docs(spark, root), "snowball")


def lemmatize(spark, root):
    return text.lemmatize(_docs(spark, root), _t(spark, root, "lexicon"), _t(spark, root, "lemma_exceptions"))


def preprocess(spark, root):
    return text.preprocess(_docs(spark, root), _t(spark, root, "stop_words"), stemmer="porter")


def preprocess_lemmas(spark, root):
    return text.preprocess_lemmas(_docs(spark, root), _t(spark, root, "lexicon"),
                                  _t(spark, root, "lemma_exceptions"), _t(spark, root, "stop_words"))


def fit_vocabulary(spark, root):
    return features.fit_vocabulary(_docs(spark, root))


def count_vectors(spark, root):
    return features.count_vectors(_docs(spark, root))


def tfidf_vectors(spark, root):
    return features.tfidf_vectors(_docs(spark, root))


def tfidf_vectors_compat(spark, root):
    return features.tfidf_vectors_compat(_docs(spark, root))


def hash_vectors(spark, root):
    return features.hash_vectors(_docs(spark, root))


def term_matrix(spark, root):
    return features.term_matrix(_docs(spark, root), MATRIX_TERMS)


def top_terms_corpus(spark, root):
    return features.top_terms_corpus(_docs(spark, root), _t(spark, root, "stop_words"))


def top_keywords_per_document(spark, root):
    return features.top_keywords_per_document(features.tfidf_vectors(_docs(spark, root)))


def normalized_vectors(spark, root):
    """Counts and TF-IDF weights of lemmas that are no stop words."""
    docs, path = _docs(spark, root), scratch_path(spark, "normalized_counts")
    lemmas = text.lemma_table(text.tokenize(docs), _t(spark, root, "lexicon"), _t(spark, root, "lemma_exceptions"))
    features.doc_terms(docs, lemmas=lemmas, stop_words=_t(spark, root, "stop_words")).write.parquet(path)
    return features.normalized_vectors(docs, spark.read.parquet(path))


def corpus_phrases(spark, root):
    """Two-word phrases typical of the corpus."""
    return features.corpus_phrases(_docs(spark, root), _t(spark, root, "stop_words"))


# Searches that the search job answers.
SEARCHES = ["permit application fee", "notary signature", "FAÇADE inspection", "children birth"]


def search_documents(spark, root):
    """The ten most relevant documents for each of SEARCHES, from an index saved as tables."""
    from quire.operators import search
    path = scratch_path(spark, "search_index")
    search.build_index(_docs(spark, root), path)
    return search.search(spark, path, SEARCHES)


def form_indicative_terms(spark, root):
    return features.form_indicative_terms(_docs(spark, root))


def approx_distinct_terms(spark, root):
    return features.approx_distinct_terms(_docs(spark, root))


def approx_top_terms(spark, root):
    return features.approx_top_terms(_docs(spark, root))


# ---------------------------------------------------------------- earlier scrape files

def _parsed_history(spark, root):
    return history.parsed_records(_t(spark, root, "scrape_history")).checkpoint(eager=True)


def load_scrape_table(spark, root):
    out = scratch_path(spark, "scrape_table")
    loaded = history.load_scrape_table(_t(spark, root, "scrape_history"), table_path=f"{out}/records",
                                       quarantine_path=f"{out}/quarantine")
    loaded.createOrReplaceTempView("scrape_records")
    return spark.sql("SELECT * FROM scrape_records")


def quarantine_scrape_history(spark, root):
    out = scratch_path(spark, "scrape_quarantine")
    history.quarantine(_parsed_history(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def assign_global_history_ids(spark, root):
    from quire.operators.ids import dense_ids
    loaded = history.loaded_records(_parsed_history(spark, root))
    return dense_ids(loaded.select("source_file", "pdf_id", "pdf_url"), ["source_file", "pdf_id"],
                     "global_id").select("source_file", "pdf_id", "global_id", "pdf_url")


def merge_scrape_results(spark, root):
    loaded = history.loaded_records(_parsed_history(spark, root))
    return history.merge_scrape_results(loaded, table_path_for(spark, "merged_scrapes", root))


def pdf_catalog(spark, root):
    """All earlier scrape files and the present queue in one lasting table, also to be queried as ``pdf_catalog``."""
    stamp = table_stamp(spark, *(table_path(root, t) for t in ("link_queue", "pdf_fetches", "scrape_history")))
    path = table_path_for(spark, f"pdf_catalog-{stamp}", root)
    catalog.add_run(catalog.file_records(history.loaded_records(_parsed_history(spark, root))), path)
    catalog.add_run(catalog.queue_records(_records(spark, root)), path)
    catalog.catalog(spark, path).createOrReplaceTempView("pdf_catalog")
    return spark.sql("SELECT * FROM pdf_catalog")


def history_entities(spark, root):
    return history.history_entities(history.loaded_records(_parsed_history(spark, root)))


def history_status_by_file(spark, root):
    parsed = _parsed_history(spark, root)
    return history.history_status_by_file(_t(spark, root, "scrape_history"), parsed,
                                          history.loaded_records(parsed))


def new_links_since_history(spark, root):
    loaded = history.loaded_records(_parsed_history(spark, root))
    return links.new_links_since(_t(spark, root, "link_queue"), loaded.select("pdf_url"))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark, name):
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def scrape_stream(spark, root):
    from quire.schemas import SCRAPE_COLUMNS
    from quire.streaming import links as S
    out, ck = _stream_dirs(spark, "scrape_stream")
    S.scrape_stream(S.stream_links(spark, root), lambda: _t(spark, root, "pdf_fetches"), out, ck,
                    maxpages=SCRAPE_MAXPAGES)
    return S.scrape_stream_result(spark, out).select("seq", *SCRAPE_COLUMNS)


def scrape_stream_in_runs(spark, root, n_runs: int = 4):
    """The queue scraped in ``n_runs`` capped runs: two leading pages and three sampled ones of each document."""
    from quire.streaming import links as S
    out, ck = _stream_dirs(spark, "scrape_runs")
    n_links = _t(spark, root, "link_queue").select("seq").distinct().count()
    S.scrape_in_runs(S.stream_links(spark, root), lambda: _t(spark, root, "pdf_fetches"), out, ck,
                     to_scrape=-(-n_links // n_runs), maxpages=0, base=2, sample_size=3, seed="7")
    return S.scrape_runs_result(spark, out).select(
        "seq", "run", "from_page", "pdf_url", "dl_status", "scrape_status", "num_pages", "num_pages_scraped", "is_fillable", "text")


def stream_dedupe_links(spark, root):
    from quire.streaming import links as S
    out, ck = _stream_dirs(spark, "stream_dedupe_links")
    S.stream_dedupe_links(S.stream_links(spark, root), out, ck)
    return spark.read.parquet(out)


def stream_new_urls(spark, root):
    from quire.streaming import links as S
    out, ck = _stream_dirs(spark, "stream_new_urls")
    S.stream_new_urls(S.stream_links(spark, root), out, ck)
    return S.new_urls_result(spark, out)


def stream_links_per_referrer(spark, root):
    from quire.streaming import links as S
    out, ck = _stream_dirs(spark, "stream_links_per_referrer")
    S.stream_links_per_referrer(S.stream_links(spark, root), out, ck)
    return S.links_per_referrer_result(spark, out)


# Documents scraped before this instant (2026-05-01 00:00 UTC, in epoch
# microseconds) fit the vocabulary that later arrivals are vectorised against.
VOCABULARY_CUTOFF_MICROS = 1_777_593_600_000_000


def stream_count_vectors(spark, root):
    from quire.streaming import links as S
    base = scratch_path(spark, "stream_count_vectors")
    docs = _docs(spark, root)
    fitted = docs.where(F.col("scraped_at") < F.timestamp_micros(F.lit(VOCABULARY_CUTOFF_MICROS)))
    features.fit_vocabulary(fitted).write.mode("overwrite").parquet(f"{base}/vocabulary")
    vocab = spark.read.parquet(f"{base}/vocabulary")
    S.stream_count_vectors(S.stream_docs(spark, root), vocab, f"{base}/out", f"{base}/checkpoint")
    return S.read_output(spark, f"{base}/out")


# ---------------------------------------------------------------- entities

def gazetteer_mentions(spark, root):
    return entities.gazetteer_mentions(_docs(spark, root), _t(spark, root, "gazetteer"))


def entity_label_counts(spark, root):
    docs = _docs(spark, root)
    return entities.entity_label_counts(entities.gazetteer_mentions(docs, _t(spark, root, "gazetteer")), docs)


def _tagger(spark, root):
    """The tagger learned from reviewed sentences (four fifths of them), fitted once for an unchanged table."""
    from quire.operators import tagger
    reviewed = _t(spark, root, "first_sentences").where("names IS NOT NULL")
    path = table_path_for(spark, f"entity-tagger-{table_stamp(spark, table_path(root, 'first_sentences'))}", root)
    if read_current(spark, f"{path}/quality") is None:
        fitted, held_out = reviewed.where("sentence_id % 5 != 0"), reviewed.where("sentence_id % 5 = 0")
        model_path = f"{path}/{uuid.uuid4().hex}"
        found = tagger.tag_names(held_out, tagger.train_tagger(fitted, model_path))
        write_next(tagger.tagging_quality(found, held_out, fitted).withColumn("model_path", F.lit(model_path)), f"{path}/quality")
    return tagger.load_tagger(spark, read_current(spark, f"{path}/quality").first().model_path)


def learned_entities(spark, root):
    """Names of people, places and offices in all first sentences; precision and recall are kept beside the saved tagger."""
    from quire.operators import tagger
    return tagger.tag_names(_t(spark, root, "first_sentences"), _tagger(spark, root))


def extract_entities(spark, root):
    """Names, addresses, dates and amounts in the first sentence of each scraped text."""
    from quire.operators import tagger
    return tagger.first_sentence_entities(_docs(spark, root), _tagger(spark, root))


# ---------------------------------------------------------------- learning

def train_form_classifier(spark, root):
    from quire.operators import ml
    docs = _docs(spark, root)
    model = ml.train_form_classifier(docs, model_path=scratch_path(spark, "form_classifier"))
    return ml.evaluate_form_classifier(model, docs)


def predict_form_labels(spark, root):
    from quire.operators import ml
    docs = _docs(spark, root)
    model = ml.train_form_classifier(docs, model_path=scratch_path(spark, "form_classifier"))
    return ml.score_forms(model, docs.where(F.col("form_label").isNull()))


def identify_forms(spark, root):
    """Fillable forms by their fields and forms to print by their text, learned from reviewed texts."""
    from quire.operators import ml
    model = ml.train_form_classifier(_docs(spark, root), model_path=scratch_path(spark, "form_classifier"))
    return ml.identify_forms(_decoded(spark, root), model)


def cluster_documents(spark, root):
    from quire.operators import ml
    return ml.cluster_documents(_docs(spark, root), k=20)


def topic_model(spark, root):
    from quire.operators import ml
    doc_topics, topic_terms = ml.topic_model(_docs(spark, root), k=10, stop_words=_t(spark, root, "stop_words"))
    topic_terms.write.mode("overwrite").parquet(scratch_path(spark, "topic_terms"))
    return doc_topics


def similar_documents_lsh(spark, root):
    from quire.operators import similarity
    return similarity.similar_pairs(_docs(spark, root))


def incremental_scrape_records(spark, root):
    return scrape.incremental_scrape_records(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"),
                                             table_path_for(spark, "incremental_scrapes", root),
                                             maxpages=SCRAPE_MAXPAGES)


def write_scrape_csv(spark, root):
    from quire.sources import csvio
    base = scratch_path(spark, "scrape_csv")
    records = scrape.scrape_links(_t(spark, root, "link_queue"), _t(spark, root, "pdf_fetches"),
                                  maxpages=SCRAPE_MAXPAGES, output_path=f"{base}/table")
    csvio.write_scrape_csv(records, f"{base}/csv")
    return csvio.read_scrape_csv(spark, f"{base}/csv")
