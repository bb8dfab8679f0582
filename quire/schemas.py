"""Declared schemas of the input tables and of the records the jobs produce."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


LINK_QUEUE = _s(("seq", LongType()), ("queued_at", TimestampType()), ("from_page", StringType()),
                ("pdf_url", StringType()), ("crawler", StringType()))

PDF_FETCHES = _s(("pdf_url", StringType()), ("fetched_at", TimestampType()),
                 ("http_status", IntegerType()), ("content", BinaryType()))

SCRAPE_HISTORY = _s(("source_file", StringType()), ("line_no", LongType()), ("record", StringType()))

DOC_TEXTS = _s(("doc_id", LongType()), ("source", StringType()), ("pdf_url", StringType()),
               ("scraped_at", TimestampType()), ("text", StringType()), ("form_label", IntegerType()))

FIRST_SENTENCES = _s(("sentence_id", LongType()), ("sentence", StringType()), ("names", ArrayType(StructType([
    StructField("begin", IntegerType()), StructField("end", IntegerType()), StructField("ner", StringType())]))))

LEXICON = _s(("lemma", StringType()))
LEMMA_EXCEPTIONS = _s(("form", StringType()), ("lemma", StringType()))
GAZETTEER = _s(("phrase", StringType()), ("ner", StringType()))
STOP_WORDS = _s(("word", StringType()))

TABLES = {
    "link_queue": LINK_QUEUE,
    "pdf_fetches": PDF_FETCHES,
    "scrape_history": SCRAPE_HISTORY,
    "doc_texts": DOC_TEXTS,
    "first_sentences": FIRST_SENTENCES,
    "lexicon": LEXICON,
    "lemma_exceptions": LEMMA_EXCEPTIONS,
    "gazetteer": GAZETTEER,
    "stop_words": STOP_WORDS,
}

# One named-entity mention: 0-based, end-exclusive character offsets.
MENTION = StructType([StructField("text", StringType()), StructField("ner", StringType()),
                      StructField("begin", IntegerType()), StructField("end", IntegerType())])

# The scrape record: the ten fields of the scrape CSV header plus `error`.
SCRAPE_RECORD = _s(("pdf_id", LongType()), ("from_page", StringType()), ("pdf_url", StringType()),
                   ("dl_status", StringType()), ("scrape_status", StringType()),
                   ("num_pages", IntegerType()), ("num_pages_scraped", IntegerType()),
                   ("is_fillable", StringType()), ("text", StringType()),
                   ("nlp", ArrayType(MENTION)), ("error", StringType()))

SCRAPE_COLUMNS = [f.name for f in SCRAPE_RECORD.fields]

# Scrape record as loaded from CSV files: nlp stays the printed string.
LOADED_RECORD = _s(("source_file", StringType()), ("pdf_id", LongType()), ("from_page", StringType()),
                   ("pdf_url", StringType()), ("dl_status", StringType()),
                   ("scrape_status", StringType()), ("num_pages", IntegerType()),
                   ("num_pages_scraped", IntegerType()), ("is_fillable", StringType()),
                   ("text", StringType()), ("nlp", StringType()), ("error", StringType()))

ANNOTATION = StructType([
    StructField("annot_pos", IntegerType()), StructField("subtype", StringType()),
    StructField("own_ft", StringType()), StructField("field_type", StringType()),
    StructField("array_indirect", BooleanType()), StructField("annot_indirect", BooleanType()),
])

PAGE = StructType([
    StructField("page_no", IntegerType()), StructField("text", StringType()),
    StructField("annots", ArrayType(ANNOTATION)),
])

# Columns the PDF decode stage appends.
DECODED_FIELDS = [
    StructField("readable", BooleanType()), StructField("declared_pages", IntegerType()),
    StructField("n_pages", IntegerType()), StructField("parse_error", StringType()),
    StructField("text_ok", BooleanType()), StructField("text_error", StringType()),
    StructField("pages", ArrayType(PAGE)),
]
