"""Feed parsing: padding, nulls, character references, page choice and audits."""

from pyspark.sql import functions as F

from regiopanel.plans import ingest
from regiopanel.sources.feeds import parse_entries, parse_entry_fields
from feedkit import PAGE_SCHEMA, dimension_pages, feed, page


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_padding_nulls_and_character_references(spark):
    body = feed([{"Key": "1020   ", "Title": "Gehuwd", "Description": "Regel&#xD;\nnaïef", "CategoryGroupID": None}])
    missing = feed([{"Key": "B1", "Title": "Zonder"}])
    df = pages_df(spark, [page(1, "BurgerlijkeStaat", None, body=body), page(2, "BurgerlijkeStaat", None, body=missing)])
    rows = {r.page_id: r for r in parse_entries(df, ["Key", "Title", "Description", "CategoryGroupID"]).collect()}
    assert rows[1].Key == "1020   "
    assert rows[1].Description == "Regel\r\nnaïef"
    assert rows[1].CategoryGroupID is None
    assert rows[2].Description is None and rows[2].CategoryGroupID is None
    assert rows[1].entry_no == 1


def test_unparseable_and_failed_pages_give_no_rows(spark):
    df = pages_df(spark, [page(1, "RegioS", None, body="<feed><entry>broken"), page(2, "RegioS", None, status=503),
                          page(3, "RegioS", [{"Key": "GM1", "Title": "A"}])])
    out = ingest.feed_scan(df).collect()
    assert [(r.page_id, r.Key) for r in out] == [(3, "GM1")]
    fields = ingest.xml_extract_fields(df).collect()
    assert sorted((r.field, r.value) for r in fields) == [("Key", "GM1"), ("Title", "A")]


def test_field_pairs_keep_case_and_nulls(spark):
    body = feed([{"ID": "7", "IJsselmeerMarkermeer_33": None, "Woonterrein_7": " 12 "}])
    df = pages_df(spark, [page(1, "TypedDataSet", None, body=body, dataset="LX8802")])
    got = {(r.field, r.value) for r in parse_entry_fields(df).collect()}
    assert got == {("ID", "7"), ("IJsselmeerMarkermeer_33", None), ("Woonterrein_7", " 12 ")}


def test_paged_scan_reads_each_offset_once(spark):
    entry = lambda i: {"ID": str(i), "RegioS": "GM0001", "Perioden": "2000JJ00"}
    rows = [page(10, "TypedDataSet", [entry(1), entry(2)], skip=0, day=9, dataset="LX8802"),
            page(11, "TypedDataSet", None, skip=2, status=503, day=9, dataset="LX8802"),
            page(12, "TypedDataSet", [entry(3)], skip=2, day=10, dataset="LX8802"),
            page(13, "TypedDataSet", [entry(1), entry(2)], skip=0, day=8, dataset="LX8802"),
            page(14, "TypedDataSet", [], skip=3, day=10, dataset="LX8802")]
    out = ingest.feed_paged_scan(pages_df(spark, rows))
    assert sorted((r.skip, r.ID) for r in out.collect()) == [(0, "1"), (0, "2"), (2, "3")]
    audit = {r.skip: r for r in ingest.feed_page_audit(pages_df(spark, rows)).collect()}
    assert (audit[2].attempts, audit[2].failures, audit[2].successes, audit[2].entries) == (2, 1, 1, 1)
    assert audit[0].entries == 2 and audit[3].entries == 0 and audit[3].status == "ok"


def test_dimension_members_latest_fetch_wins(spark):
    rows = dimension_pages() + [page(7, "RegioS", [{"Key": "GM0001", "Title": "Aadorp-Nieuw"}], day=11)]
    members = ingest.dimension_members(pages_df(spark, rows))
    got = {(r.dimension, r.member_key): r for r in members.collect()}
    assert got[("RegioS", "GM0001")].title == "Aadorp-Nieuw"
    assert got[("BurgerlijkeStaat", "1010   ")].description == "Nooit\r\ngehuwd"
    assert got[("Perioden", "2001JJ00")].year == 2001 and got[("Perioden", "2001JJ00")].extra == "Voorlopig"
    assert got[("CategoryGroups", "2")].group_id == 1 and got[("CategoryGroups", "2")].extra == "Leeftijd"
    assert members.groupBy("dimension", "member_key").count().where(F.col("count") > 1).count() == 0


def test_audit_marks_offsets_without_a_success_as_failed(spark):
    rows = [page(50, "RegioS", None, skip=0, status=503, day=9), page(51, "RegioS", None, skip=0, status=500, day=10),
            page(52, "RegioS", [{"Key": "GM1", "Title": "A"}], skip=400, day=9)]
    audit = {r.skip: r for r in ingest.feed_page_audit(pages_df(spark, rows)).collect()}
    assert (audit[0].status, audit[0].attempts, audit[0].failures, audit[0].entries) == ("failed", 2, 2, None)
    assert (audit[400].status, audit[400].entries) == ("ok", 1)
