"""Extraction round trip: pages rendered from made-up rows are extracted back
to the same rows.  All names, links and figures are invented for the test."""

import html as h

from ringledger.operators import extract as X

BASE = "http://archive.test"


def _event_list(events):
    rows = "".join(
        f'<tr><td><i><a href="{u}">{h.escape(n)}</a><span> {d} </span></i></td><td> {h.escape(loc)} </td></tr>'
        for u, n, d, loc in events)
    return f"<html><body><table><tr><th>Name</th><th>Location</th></tr>{rows}</table></body></html>"


def _results(bouts):
    rows = []
    for bout_url, outcome, f1, u1, f2, u2, wc, method, rnd, tm in bouts:
        first, rest = (method.split(" ", 1) + [""])[:2]
        cells = [f'<td><a href="{bout_url}"><i>{outcome}</i></a></td>',
                 f'<td><p><a href="{u1}">{h.escape(f1)}</a></p><p><a href="{u2}">{h.escape(f2)}</a></p></td>',
                 "<td>0</td>", "<td>0</td>", "<td>0</td>", "<td>0</td>",
                 f"<td>{wc}</td>", f"<td><p>{first}<br/>{rest}</p></td>", f"<td>{rnd}</td>", f"<td>{tm}</td>"]
        rows.append("<tr>" + "".join(cells) + "</tr>")
    return "<table><tr><th>W/L</th></tr>" + "".join(rows) + "</table>"


def _detail(referee, rounds, totals, breakdown):
    def cells(vals):
        return "".join(f'<td><p class="b-fight-details__table-text">{v}</p></td>' for v in vals)
    t1 = "".join(f"<tr>{cells(r)}</tr>" for r in totals)
    t2 = "".join(f"<tr>{cells(r)}</tr>" for r in breakdown)
    return (f'<p><i>Time format: {rounds} Rnd (5-5-5)</i><i>Referee: <span>{referee}</span></i></p>'
            f'<table class="b-fight-details__table"><tr><th>R</th></tr>{t1}</table>'
            f'<table class="b-fight-details__table">{t2}</table>')


def _pages(spark, items):
    return spark.createDataFrame([(i, u, html) for i, (u, html) in enumerate(items)],
                                 "page_id long, url string, html string")


def test_events_round_trip(spark):
    events = [(f"{BASE}/event-details/e1", "Night & Day 1", "June 05, 2026", "Riverton, Test"),
              (f"{BASE}/event-details/e2", "Second Card", "July 5 2026", "Stonefield")]
    pages = _pages(spark, [(f"{BASE}/statistics/events/completed", _event_list(events))])
    got = [(r["event_url"], r["event_name"], r["event_date"], r["event_location"])
           for r in X.listed_events(pages).orderBy("position").collect()]
    assert got == events


def test_results_round_trip_with_relative_links(spark):
    bouts = [(f"{BASE}/fight-details/b1", "win", "Ann Example", "/fighter-details/a1", "Bea Sample",
              f"{BASE}/fighter-details/b2", "Lightweight", "KO/TKO Punches", "2", "3:10"),
             (f"{BASE}/fight-details/b2", "draw", "Cid Test", f"{BASE}/fighter-details/c3", "Dee Made",
              f"{BASE}/fighter-details/d4", "Flyweight", "S-DEC", "3", "5:00"),
             (f"{BASE}/fight-details/b3", "next", "Eve Up", f"{BASE}/fighter-details/e5", "Fay Up",
              f"{BASE}/fighter-details/f6", "Flyweight", "", "", "")]
    pages = _pages(spark, [(f"{BASE}/event-details/e1", _results(bouts))])
    got = {r["bout_url"]: r for r in X.bout_results(pages).collect()}
    assert set(got) == {f"{BASE}/fight-details/b1", f"{BASE}/fight-details/b2"}
    b1 = got[f"{BASE}/fight-details/b1"]
    assert (b1["winner"], b1["fighter_1_url"], b1["method"], b1["round"], b1["time"]) == (
        "Ann Example", f"{BASE}/fighter-details/a1", "KO/TKO Punches", "2", "3:10")
    assert got[f"{BASE}/fight-details/b2"]["winner"] == ""


def test_detail_totals_and_truncated_page(spark):
    totals = [["A", "B", "1", "0", "5 of 10", "6 of 12", "", "", "9 of 20", "8 of 15", "1 of 2", "0 of 0",
               "", "", "1", "0", "0", "1", "1:05", "--"]]
    breakdown = [["A", "B", "", "", "", "", "1 of 2", "2 of 3", "3 of 4", "4 of 5", "1 of 4", "0 of 4",
                  "5 of 10", "6 of 12", "0 of 0", "0 of 0", "0 of 0", "0 of 0"]]
    page = _detail("Rita Ref", 3, totals * 2, breakdown * 2)
    pages = _pages(spark, [(f"{BASE}/fight-details/b1", page),
                           (f"{BASE}/fight-details/b2", page[: len(page) - 300])])
    sums = {(r["page_id"], r["side"]): r for r in X.sum_round_statistics(pages).collect()}
    assert sums[(0, 1)]["sig_str_landed"] == 10 and sums[(0, 1)]["ctrl_seconds"] == 130
    assert sums[(0, 2)]["ctrl_seconds"] == 0 and sums[(0, 2)]["rev"] == 2
    assert sums[(0, 1)]["head_sig_str_attempted"] == 4
    assert (1, 1) in sums  # a truncated page still yields totals of what it holds
    header = X.extract(pages, "extract_bout_header").where("page_id = 0").first()
    assert (header["referee"], header["number_of_rounds"]) == ("Rita Ref", "3")


def test_profiles_and_links(spark):
    profile = ('<h2 class="b-content__title"><span class="b-content__title-highlight"> Ann &amp; Co </span>'
               '<span class="b-content__title-record">Record: 1-0-0</span></h2><ul>'
               '<li><i>Height:</i> 5\' 6"</li><li><i>Weight:</i> 125 lbs.</li><li><i>Reach:</i> --</li>'
               '<li><i>STANCE:</i> Southpaw</li><li><i>DOB:</i> Jan 02, 1995</li></ul>')
    index = ('<a href="/fighter-details/a1">x</a><a href="/fighter-details/a1">y</a>'
             f'<a href="{BASE}/fighter-details/a1">z</a><a href="/fighter-details/">no</a>')
    pages = _pages(spark, [(f"{BASE}/fighter-details/a1", profile), (f"{BASE}/statistics/fighters?char=a", index)])
    p = X.extract(pages, "extract_profiles").first()
    assert (p["full_name"], p["height"], p["reach"], p["stance"], p["date_of_birth"]) == (
        "Ann & Co", "5' 6\"", "", "Southpaw", "Jan 02, 1995")
    links = [r["fighter_url"] for r in X.extract(pages, "extract_profile_links").where("page_id = 1")
             .orderBy("position").collect()]
    assert links == [f"{BASE}/fighter-details/a1", f"{BASE}/fighter-details/a1"]


def test_rows_of_many_pages_are_passed_on_in_pieces():
    import pyarrow as pa

    from ringledger.operators import extract as X

    page = "<a href='/fighter-details/a1'>A</a>" + " " * (X.PIECE_CHARS // 4)  # made up for this test
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(12)), "url": ["http://x/"] * 12, "html": [page] * 12})
    pieces = list(X._runner("extract_profile_links")([batch]))
    assert max(p.num_rows for p in pieces) <= 4
    assert [i for p in pieces for i in p["page_id"].to_pylist()] == list(range(12))
