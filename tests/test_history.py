"""Loading earlier scrape files (made-up records) and the CSV round trip."""
from quire.sources import history
from quire.sources.history import split_record

HEAD = "pdf_id`from_page`pdf_url`dl_status`scrape_status`num_pages`num_pages_scraped`is_fillable`text`nlp"


def test_split_record():
    assert split_record('1`a`"x`y ""q"""`z') == (["1", "a", 'x`y "q"', "z"], None)
    assert split_record('1`"open') == (None, "unbalanced_quote")
    assert split_record("") == ([""], None)


def _history(spark):
    f = "scrape_node0001_3_7_9_21.csv"
    g = "scrape_node0002_4_1_0_5.csv"
    recs = [
        (f, 0, HEAD),
        (f, 1, '0`p`https://h/a.pdf`Success`Success`3`3`Fillable PDF.`" edge\r\ntext ""q"" `tick\f"`[]'),
        (f, 2, "1`p`https://h/b.pdf`Failed``````"),
        (f, 3, "1`p`https://h/b.pdf`Error`[Errno 2] No such file"),
        (f, 3, "1`p`https://h/b.pdf`Error`[Errno 2] No such file"),
        (f, 4, "x`p`https://h/c.pdf`Success`Success`1`1`Not a fillable PDF.`t`"),
        (f, 5, "2`p`https://h/d.pdf`Success"),
        (f, 6, '3`p`"https://h/e.pdf'),
        (g, 0, HEAD),
        (g, 1, "0`q`https://h/a.pdf`Success`Success`4`4`Not a fillable PDF.`newer`"
               "[{'text': 'Orrin Falls', 'ner': 'LOCATION', 'characterOffsetBegin': 0, 'characterOffsetEnd': 11}]"),
    ]
    return spark.createDataFrame(recs, "source_file string, line_no long, record string")


def test_load_quarantine_and_merge(spark):
    h = _history(spark)
    parsed = history.parsed_records(h)
    q = {(r.source_file[-9:], r.line_no): r.reason for r in history.quarantine(parsed).collect()}
    assert q == {("_9_21.csv", 4): "bad_number", ("_9_21.csv", 5): "field_count",
                 ("_9_21.csv", 6): "unbalanced_quote"}
    loaded = {(r.source_file[-9:], r.pdf_id): r for r in history.loaded_records(parsed).collect()}
    assert len(loaded) == 3
    a = loaded[("_9_21.csv", 0)]
    assert a.text == ' edge\r\ntext "q" `tick\f' and a.num_pages == 3 and a.nlp == "[]"
    b = loaded[("_9_21.csv", 1)]
    assert (b.dl_status, b.error, b.scrape_status) == ("Failed", "[Errno 2] No such file", None)
    merged = {r.pdf_url: r for r in history.merge_scrape_results(history.loaded_records(parsed)).collect()}
    assert merged["https://h/a.pdf"].text == "newer"
    ents = history.history_entities(history.loaded_records(parsed)).collect()
    assert [(e.text, e.ner, e.begin, e.end, e.pos) for e in ents] == [("Orrin Falls", "LOCATION", 0, 11, 0)]
