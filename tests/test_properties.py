"""Property tests: generated snapshot rows against a plain Python reading."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridesnap.plans import snapshots as S

SNAP = ("seq bigint, scrape_date date, day_counter int, origin_dept int, commune string, "
        "coord string, dest_dept int, api_scrape_time timestamp_ntz, link string, "
        "trip_id string, num_id bigint, start_date_time string, end_date_time string, "
        "price double")
DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
# Departure texts made up for the test, including unreadable ones.
STARTS = ["2024-03-01T08:00:00", "2024-03-01T23:59:00+01:00", "2024-03-02T00:10:00",
          "2024-03-03T09:00:00", "None", None, "garbage"]

row = st.tuples(st.sampled_from(DAYS), st.integers(0, 4), st.sampled_from([1, 2, 3, None]),
                st.sampled_from(STARTS), st.sampled_from([10.0, 12.5, None]),
                st.sampled_from([69, 75]))


def build(rows):
    out = []
    for seq, (day, counter, num, start, price, dest) in enumerate(rows):
        trip = f"{num}-a-b" if num is not None else None
        out.append((seq, day, counter, 1, "Paris", "1.0,2.0", dest,
                    dt.datetime(2024, 3, 1, 6), None, trip, num, start, None, price))
    return out


def local_day(text):
    if text is None:
        return None
    core = text[:-6] if text.endswith("+01:00") else text
    try:
        return dt.datetime.fromisoformat(core).date()
    except ValueError:
        return None


def expected_worklist(rows):
    groups = {}
    for r in rows:
        if r[9] is None or r[10] is None:
            continue
        groups.setdefault((r[1], r[10]), []).append(r)
    out = set()
    for (day, num), members in groups.items():
        latest = max(members, key=lambda r: (r[2], r[0]))
        if local_day(latest[11]) == day:
            out.add((day, num, latest[9], latest[2], min(m[2] for m in members), latest[13]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_worklist_matches_plain_reading(spark, rows):
    data = build(rows)
    df = spark.createDataFrame(data, SNAP)
    got = {tuple(r) for r in S.daily_worklist(df).collect()}
    assert got == expected_worklist(data)
    copies = S.daily_worklist(df.unionByName(df))
    assert {tuple(r) for r in copies.collect()} == got
    assert all(r.iter_found <= r.day_counter for r in S.latest_trip_versions(df).collect())


PAGES = ("request_id bigint, scrape_date date, run_ts timestamp_ntz, origin_dept int, "
         "dest_dept int, try_no int, page_no int, fetched_at timestamp_ntz, body string")

page_kind = st.sampled_from(["trips", "empty", "html", "quota"])


def page_body(kind, request, page, n):
    """A search page body made up for the test (HTML and quota errors included)."""
    if kind == "html":
        return "<html>502</html>"
    if kind == "quota":
        return '{"message": "quota"}'
    trips = [] if kind == "empty" else [
        '{"link": "https://x/trip?id=%d%02d%d-a-b", "waypoints": '
        '[{"date_time": "2024-03-01T08:00:00"}], "price": %d}' % (request, page, i, i)
        for i in range(n)]
    return '{"trips": [%s]}' % ", ".join(trips)


request_pages = st.lists(st.tuples(page_kind, st.integers(0, 3), st.booleans()),
                         min_size=1, max_size=4)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request_pages, min_size=1, max_size=4), st.randoms())
def test_request_assembly_matches_plain_reading(spark, requests, rnd):
    from ridesnap.plans import search as Q

    rows, expected = [], {}
    for req, pages in enumerate(requests, start=1):
        links, ok = [], True
        for no, (kind, n, copy) in enumerate(pages, start=1):
            body = page_body(kind, req, no, n)
            row = (req, DAYS[0], dt.datetime(2024, 3, 1, 6), 75, 69, 1, no,
                   dt.datetime(2024, 3, 1, 6, no), body)
            rows += [row, row] if copy else [row]
            if kind in ("html", "quota"):
                ok = False
            elif kind == "trips":
                links += [f"https://x/trip?id={req}{no:02d}{i}-a-b" for i in range(n)]
        expected[req] = (("ok", links) if ok else ("failed", None), len(pages))
    rnd.shuffle(rows)
    got = Q.search_request_results(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.request_id: ((r.outcome, r.trip_links), r.n_pages) for r in got} == expected


RATING_PAGES = "attempt_seq bigint, trip_id string, page_no int, http_status int, body string"
rating_page = st.tuples(st.sampled_from([200, 200, 500]),
                        st.sampled_from(["ratings", "none", "html", "null"]),
                        st.integers(0, 3), st.booleans())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(rating_page, min_size=1, max_size=4), min_size=1, max_size=3),
       st.randoms())
def test_rating_lists_match_plain_reading(spark, attempts, rnd):
    from ridesnap.plans.details import rating_lists

    rows, expected = [], {}
    for seq, pages in enumerate(attempts, start=1):
        ids, ok, failed, total = [], 0, 0, None
        for no, (status, kind, n, copy) in enumerate(pages, start=1):
            # Rating page bodies made up for the test, including broken ones.
            uuids = [f"s{seq}-{no}-{i}" for i in range(n)]
            body = {"ratings": '{"ratings": [%s], "pager": {"total": %d}}' % (
                        ", ".join('{"sender_uuid": "%s"}' % u for u in uuids), 10 * seq),
                    "none": '{"message": "no ratings yet"}',
                    "html": "<html>503</html>", "null": None}[kind]
            row = (seq, f"t{seq}", no, status, body)
            rows += [row, row] if copy else [row]
            if status == 200 and kind == "ratings":
                ids += uuids
                ok += 1
                total = 10 * seq if total is None else total
            else:
                failed += 1
        expected[seq] = (ids, len(ids), ok, failed, total)
    rnd.shuffle(rows)
    got = rating_lists(spark.createDataFrame(rows, RATING_PAGES)).collect()
    assert {r.attempt_seq: (r.reviewer_ids, r.n_ratings, r.pages_ok, r.pages_failed,
                            r.reported_total) for r in got} == expected
