"""Boilerplate lines against counting sites in plain Python, with odd rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from airpanel.llm.lines import drop_boilerplate, widespread_lines

SCHEMA = "n_lines int, doc_id long, text string, source string"


def expected(rows, min_sites):
    sites, first = defaultdict(set), {}
    for i, text, source in sorted(rows, key=lambda r: r[0]):
        for at, line in enumerate((text or "").split("\n")):
            if key := line.strip(" "):
                sites[key].add(source)
                first.setdefault(key, (i, at))
    out = {}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        left = [x for at, x in enumerate(lines) if len(sites[x.strip(" ")] - {None}) < min_sites or first[x.strip(" ")] == (i, at)]
        out[i] = (None if text is None else "\n".join(left), 0 if text is None else len(lines), len(lines) - len(left))
    return out


def test_lines_match_plain_counting(spark):
    rows = [(i, f"Menu\nown {i}\n  Menu \nshared {i % 5}\n\nfour sites only", f"s{i % 7}") for i in range(60)]
    rows = [(i, t if i % 7 < 4 else t.replace("four sites only", "x"), s) for i, t, s in rows]
    rows += [(100, None, "s1"), (101, "", "s2"), (102, "Menu", None), (103, "\n\n", None), (104, "Menu\n" * 3000, "s3"), (105, "Menu", "s9")]
    df = spark.createDataFrame([(7, *r) for r in rows], SCHEMA)
    found = drop_boilerplate(df, min_sites=5)
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == expected(rows, 5)
    assert found.columns == ["doc_id", "text", "source", "n_lines", "n_removed"]
    assert drop_boilerplate(df.where(F.lit(False))).count() == 0


def test_other_columns_pass_unchanged(spark):
    df = spark.createDataFrame([(i, f"Menu\nown {i}", f"s{i}", 5, (i, "a"), 7) for i in range(6)],
                               "doc_id long, text string, source string, gone int, `a.b c` struct<`x y`: int, z: string>, n_lines int")
    found = drop_boilerplate(df, min_sites=5, counts=False)
    assert found.columns == df.columns
    rows = found.orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["Menu\nown 0", *(f"own {i}" for i in range(1, 6))]
    assert [tuple(r)[3:] for r in rows] == [(5, (i, "a"), 7) for i in range(6)]


def test_lines_near_the_threshold_are_counted_exactly(spark):
    seen = [(line, f"site {s}", line * 10_000 + s) for line in range(30) for s in range(1980 + line)]
    found = widespread_lines(spark.createDataFrame(seen, "line long, site string, place long"), min_sites=2000, precision=10)
    assert {r.line for r in found.collect()} == set(range(20, 30))


def test_repeated_rows_lose_the_same_lines(spark):
    rows = [(0, i, "Menu\nown", f"s{i}") for i in range(6)] + [(0, 3, "Menu\nown", "s3"), (0, None, "Menu", "s1")]
    found = drop_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=5).where("doc_id = 3").collect()
    assert [r.text for r in found] == ["", ""]
