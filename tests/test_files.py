"""CSV files of places and polls keep every value."""

from __future__ import annotations

import datetime as dt

import pytest

from ridesnap.sources import files
from ridesnap.sources.schemas import schema_of

# Made-up texts that CSV files easily change.
ODD = [None, "", "None", " a ", 'say "x"', "a;b,c", "\\", "a\\,b", "l\r\nm", "\r", "œ’é", "#1", '""']


def test_published_place_file(spark, tmp_folder):
    names = files.PUBLISHED_PLACE_COLUMNS
    rows = [(f"0{i}", text, "x", text, 48.1234567, -0.1) for i, text in enumerate(ODD)]
    places = spark.createDataFrame(rows, schema_of("places"))
    mixed = places.selectExpr("lon as LonDD", "'more' as Extra", *[f"{c} as {names[c]}" for c in places.columns[:5]])
    mixed.write.options(**files.CSV_TEXT, sep=";").csv(f"{tmp_folder}/places")
    back = files.scan_places_csv(spark, f"{tmp_folder}/places", columns=names)
    assert back.schema == places.schema and sorted(map(tuple, back.collect())) == sorted(rows)
    mixed.drop("LatDD").write.options(**files.CSV_TEXT, sep=";").csv(f"{tmp_folder}/short")
    with pytest.raises(ValueError, match="LatDD"):
        files.scan_places_csv(spark, f"{tmp_folder}/short", columns=names)


def test_poll_archive_keeps_every_value(spark, tmp_folder):
    at = dt.datetime(2024, 3, 1, 7, 30, 0, 123456)
    rows = [(i, dt.date(2024, 3, 1 + i % 2), i % 3, 6, text, text, None, at, text, text, i, text, None, 0.1 + i)
            for i, text in enumerate(ODD)]
    polls = spark.createDataFrame([*rows, rows[0]], schema_of("snapshots"))
    # A date above the archive says nothing about its files.
    folder = f"{tmp_folder}/2024-03-02"
    files.write_poll_archive(polls, folder)
    back = files.scan_snapshot_csvs(spark, folder)
    assert back.schema == polls.schema
    assert back.exceptAll(polls).count() == 0 and back.count() == len(rows) + 1
    day = files.scan_snapshot_csvs(spark, folder, dt.date(2024, 3, 2))
    assert {r.seq for r in day.collect()} == {r[0] for r in rows if r[1].day == 2}
