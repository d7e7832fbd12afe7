"""Golden cases for the text rules: listing lines, detail pages, dirty records, CSV lines.

Every page, line and record here is made up for the test, each to exercise one rule.
"""

import datetime as dt

from pyspark.sql import functions as F

from waymark.functions.csvfmt import csv_line, float_text, types_literal
from waymark.functions.markup import page_address, page_name
from waymark.operators import details as D
from waymark.operators import pages as P

BASE = "https://b.example/"

LISTING_CASES = [
    (
        '<li><span> <a href="/map/1">map</a></span> <strong>Springfield:</strong> <a href="/story/1">Big Ball</a> open daily</li>',
        'Springfield <a href="/story/1">Big Ball',
        "/story/1",
    ),
    ('<li><span><a href="/x">no space in marker</a></span></li>', None, None),
    ('<li><span> <a href="/story/2">No Town</a></span></li>', '<li><span> <a href="/story/2">No Town', "/story/2"),
    (
        '<li><span> <a href="/story/3"><strong>Salem:</strong> Tall Boot</a></span></li>',
        "Salem Tall Boot",
        "Salem Tall Boot",
    ),
    (
        '<li><span> <a href="/m">m</a><strong>A:</strong><strong>B:</strong> <a href="/story/4" class="x">N</a>',
        'B <a href="/story/4" class="x">N',
        '/story/4" class="x',
    ),
]

PAGE_CASES = [
    (
        '<h1>Big Ball</h1>\n<dt>Address:</dt><dd><a href="/m">1 Main St, Springfield, IL</a></dd><dt>Hours</dt>',
        "Big Ball",
        "1 Main St, Springfield, IL",
    ),
    ('<h1><a href="/t">Salem, OR</a>: Tall   Boot</h1>', ": Tall Boot", ""),
    ("<h1>A</h1><h1>B</h1>", "A</h1><h1>B", ""),
    ("<h1>A</h1>\n<h1>B</h1>", "A B", ""),
    ("<h1>A\nB</h1>", "", ""),
    ("<h1>A\rB</h1>", "A\rB", ""),
    ('<h1 class="t">A</h1>', "", ""),
    ('<h1><a href="/t">A</a></h1>', "", ""),
    (
        "<h1>R &amp; B</h1>\nAddress:<a>1 Main St</a></dd><dt>Web:</dt><dd><a>site</a></dd><dt>",
        "R &amp; B",
        "site",
    ),
    ("Address: 2  Elm St</a></dd><dt>", "", " 2 Elm St"),
    ("Address:<a>3 Oak St</a></dd><dt>\nAddress:<a>Unit 4</a></dd><dt>", "", "3 Oak St Unit 4"),
    ("", "", ""),
    (None, "", ""),
]

DIRTY_CASES = [
    ('"u1"|"Big Ball"|"1 Main St"', "u1", "Big Ball", "1 Main St"),
    ('"u2" :: "<a href="/t">Salem</a>: Tall  Boot" :: " 2\tElm St "', "u2", "Tall Boot", "2 Elm St"),
    ('"u3"|": Tall Boot"|""', "u3", ": Tall Boot", ""),
    ('"u4"|"The "Big" One"|"4 Oak St"', "u4", "The Big One", "4 Oak St"),
    ('"u5"|"A|B"|"5 Ash St"', "u5", "A", "B"),
    ("u6|only name", "u6", "only name", ""),
    ("no delimiter", "no delimiter", "no delimiter", "no delimiter"),
    ("", "", "", ""),
    ("u9:::n|a", "u9", ":n", "a"),
    ('"u10"|"x\r"|"y "\r', "u10", "x\r", "y \r"),
]

PARSE_CASES = [
    ('"u1"|"A ""q"" b"|"x"', ("u1", 'A "q" b', "x")),
    ('"u2"|"n"|""', ("u2", "n", "")),
    ("", None),
    ('"u4"|"n"', None),
    ('"u5"|"n"|"a"|"extra"', ("u5", "n", "a")),
    ('"u6"|"a|b"|" "', ("u6", "a|b", " ")),
    ('"u7"|"The "Big" One"|"x"', ("u7", 'The Big" One"', "x")),
    ('"u8"|"n"|"a"\r', ("u8", "n", "a")),
    ("|", None),
    ("||", ("", "", "")),
    ('"u11"|"open|quote', None),
    ('"u12"|"n"|"open|quote', ("u12", "n", "open|quote")),
    ('u13|plain "q"|a""b', ("u13", 'plain "q"', 'a""b')),
    ('"u14"|"a"""|"b"""c', ("u14", 'a"', 'b"c')),
]


def _pages(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i + 1, 1, url, ts, 200, html) for i, (url, html) in enumerate(rows)],
        "capture_id long, crawl_id long, url string, fetched_at timestamp, http_status int, html string",
    )


def test_listing_entries_cut_lines_and_links(spark):
    page = "<ul>\n" + "\n".join(c[0] for c in LISTING_CASES) + "\n</ul>"
    regions = spark.createDataFrame([("AL", 1)], "region string, region_no int")
    pages = _pages(spark, [(BASE + "/location/al/all", page)])
    got = P.listing_entries_from_digest(P.capture_digest(pages, regions, BASE), BASE).orderBy("line_no").collect()
    want = [(e, link) for _, e, link in LISTING_CASES if e is not None]
    assert [(r.line_no, r.entry, r.url) for r in got] == [
        (i + 1, e, BASE + link) for i, (e, link) in enumerate(want)
    ]


def test_detail_pages_give_name_and_address(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _, _) in enumerate(PAGE_CASES)], "i int, html string")
    got = df.select("i", page_name(F.col("html")).alias("n"), page_address(F.col("html")).alias("a"))
    got = {r.i: (r.n, r.a) for r in got.collect()}
    for i, (_, name, address) in enumerate(PAGE_CASES):
        assert got[i] == (name, address), PAGE_CASES[i]


def test_dirty_records_are_cleaned(spark):
    lines = spark.createDataFrame(
        [("f", "AL", i + 1, c[0]) for i, c in enumerate(DIRTY_CASES)], "source string, region string, line_no int, line string"
    )
    got = {r.line_no: (r.url, r.name, r.address) for r in D.clean_details(lines).collect()}
    assert len(got) == len(DIRTY_CASES)
    for i, (_, url, name, address) in enumerate(DIRTY_CASES):
        assert got[i + 1] == (url, name, address), DIRTY_CASES[i]


def test_quoted_records_parse_like_python_csv(spark):
    lines = spark.createDataFrame(
        [("f", "AL", i + 1, c[0]) for i, c in enumerate(PARSE_CASES)], "source string, region string, line_no int, line string"
    )
    got = {r.line_no: r for r in D.parse_details(lines).collect()}
    for i, (line, want) in enumerate(PARSE_CASES):
        r = got[i + 1]
        if want is None:
            assert r.malformed and (r.url, r.name, r.address) == (None, None, None), line
        else:
            assert not r.malformed and (r.url, r.name, r.address) == want, line


def test_parse_agrees_with_python_csv_on_random_lines(spark):
    import csv
    import random

    rnd = random.Random(7)
    alphabet = ['"', "|", "a", "b", " ", "\t"]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame(
        [("f", "AL", i + 1, l) for i, l in enumerate(lines)], "source string, region string, line_no int, line string"
    )
    got = {r.line_no: r for r in D.parse_details(df).collect()}
    checked = 0
    for i, l in enumerate(lines):
        rows = list(csv.reader([l], delimiter="|", quotechar='"', strict=False))
        row = rows[0] if rows else []
        r = got[i + 1]
        if len(row) < 3:
            assert r.malformed, l
        else:
            assert (r.url, r.name, r.address) == tuple(row[:3]), l
        checked += 1
    assert checked == len(lines)


def test_places_csv_line_matches_python_writer(spark):
    import csv
    import io

    rows = [
        ("Big Ball", "1 Main St, Springfield, IL, USA", 39.75, -89.625, ["establishment", "point_of_interest"], "Sangamon County", "Illinois", "u1"),
        ('The "Big" One', "x", 0.0001, 1e-05, ["it's"], None, "", "u2"),
        ("line\rbreak", "y", 12345678.5, -0.0, [], "C", "S", "u3"),
        ("n", None, None, None, None, None, None, "u4"),
    ]
    df = spark.createDataFrame(
        rows,
        "name string, formatted_address string, lat double, lng double, types array<string>, county string, state string, url string",
    )
    line = csv_line(
        F.col("name"), F.col("formatted_address"), float_text(F.col("lat")), float_text(F.col("lng")),
        types_literal(F.col("types")), F.col("county"), F.col("state"), F.col("url"),
    )
    got = [r.line for r in df.select(line.alias("line")).collect()]
    for row, text in zip(rows, got):
        buf = io.StringIO()
        py = list(row)
        py[4] = None if row[4] is None else row[4]
        csv.writer(buf, delimiter=",", quotechar='"', lineterminator="\r\n").writerow(py)
        assert text + "\r\n" == buf.getvalue()


def test_pending_regions_skip_saved_listings(spark):
    from waymark.operators.harvest import pending_regions
    from waymark.sources.tables import region_seed

    regions = region_seed(spark)
    crawls = spark.createDataFrame([(1,), (2,)], "crawl_id long")
    saved = spark.createDataFrame([(1, "AL", 1, "e"), (1, "AK", 1, "e")], "crawl_id long, region string, line_no int, entry string")
    got = pending_regions(regions, crawls, saved)
    per_crawl = {r.crawl_id: r.n for r in got.groupBy("crawl_id").agg(F.count("*").alias("n")).collect()}
    assert per_crawl == {1: 51, 2: 53}
    assert got.filter("crawl_id = 1 and region in ('AL', 'AK')").count() == 0
    assert [r.region for r in regions.orderBy("region_no").limit(3).collect()] == ["AL", "AK", "AZ"]
