"""Builders of small, made-up feed pages for tests (not real fetched data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

NS = ('xmlns="http://www.w3.org/2005/Atom" xmlns:d="http://schemas.microsoft.com/ado/2007/08/dataservices" '
      'xmlns:m="http://schemas.microsoft.com/ado/2007/08/dataservices/metadata"')

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("entity", T.StringType()), T.StructField("skip", T.LongType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def element(name: str, value) -> str:
    if value is None:
        return f'<d:{name} m:null="true" />'
    space = ' xml:space="preserve"' if value != value.strip() else ""
    return f"<d:{name}{space}>{value}</d:{name}>"


def feed(entries: list[dict]) -> str:
    body = "".join(
        "<entry><id>x</id><content type=\"application/xml\"><m:properties>"
        + "".join(element(k, v) for k, v in e.items()) + "</m:properties></content></entry>" for e in entries)
    return f'<?xml version="1.0" encoding="utf-8"?><feed {NS}><title type="text">t</title>{body}</feed>'


def when(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def page(page_id, entity, entries, skip=0, status=200, day=9, hour=0, dataset="PX4471", body=None):
    text = body if body is not None else (feed(entries) if status == 200 else "<html><body>Service Unavailable</body></html>")
    return (page_id, dataset, entity, skip, status, when(day, hour), text)


def dimension_pages(regions=(("GM0001", "Aadorp"), ("GM0002", "Beekveld"), ("NL01  ", "Nederland"))):
    """A complete set of small dimension feeds: three sexes, three marital statuses, two
    age classes plus their total, two periods and the given regions."""
    return [
        page(1, "CategoryGroups", [
            {"ID": "1", "DimensionKey": "Leeftijd", "Title": "Totaal", "Description": None, "ParentID": None},
            {"ID": "2", "DimensionKey": "Leeftijd", "Title": "Klassen", "Description": None, "ParentID": "1"}]),
        page(2, "Geslacht", [
            {"Key": "T001038", "Title": "Totaal mannen en vrouwen", "Description": None, "CategoryGroupID": None},
            {"Key": "3000   ", "Title": "Mannen", "Description": None, "CategoryGroupID": None},
            {"Key": "4000   ", "Title": "Vrouwen", "Description": None, "CategoryGroupID": None}]),
        page(3, "BurgerlijkeStaat", [
            {"Key": "T001019", "Title": "Totaal burgerlijke staat", "Description": None, "CategoryGroupID": None},
            {"Key": "1010   ", "Title": "Ongehuwd", "Description": "Nooit&#xD;\ngehuwd", "CategoryGroupID": None},
            {"Key": "1020   ", "Title": "Gehuwd", "Description": None, "CategoryGroupID": None}]),
        page(4, "Leeftijd", [
            {"Key": "10000", "Title": "Totaal leeftijd", "Description": None, "CategoryGroupID": "1"},
            {"Key": "10010", "Title": "Jong", "Description": None, "CategoryGroupID": "2"},
            {"Key": "10020", "Title": "Oud", "Description": None, "CategoryGroupID": "2"}]),
        page(5, "Perioden", [
            {"Key": "2000JJ00", "Title": "2000", "Description": None, "Status": "Definitief"},
            {"Key": "2001JJ00", "Title": "2001", "Description": None, "Status": "Voorlopig"}]),
        page(6, "RegioS", [{"Key": k, "Title": t, "Description": None, "CategoryGroupID": None} for k, t in regions]),
    ]
