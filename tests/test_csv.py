"""CSV export readers on small made-up exports, including malformed lines."""

from __future__ import annotations

from tabml.sources.csv_lines import (HEADER_TEXT, lenient_rows, named_table, read_csv, register_table,
                                     validated_rows)

# A made-up export of a three-column table: a bad number, a '?' marker,
# a short line and a trailing blank line.
MESSY = ["1, red, 7", "2, ?, 8", "x, blue, 9", "4, blue", ""]


def test_spark_csv_with_header_drops_first_line(spark, tmp_path):
    path = tmp_path / "messy.csv"
    path.write_text("\n".join(MESSY) + "\n")
    df = read_csv(spark, str(path), header=True, schema="a DOUBLE, b STRING, c DOUBLE")
    assert [tuple(r) for r in df.collect()] == [(2.0, " ?", 8.0), (None, " blue", 9.0),
                                                (4.0, " blue", None)]
    df2 = read_csv(spark, str(path), header=False, schema="a DOUBLE, b STRING, c DOUBLE",
                   ignoreLeadingWhiteSpace=True, nullValue="?")
    assert [tuple(r) for r in df2.collect()] == [(1.0, "red", 7.0), (2.0, None, 8.0),
                                                 (None, "blue", 9.0), (4.0, "blue", None)]


def lines_frame(spark, files):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


# Made-up census export lines in survey order.
GOOD = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K"
QUOTED = '50, Private, 1000, "Some-college, evening", 10, Divorced, ?, Own-child, White, Female, 0, 0, 17, X, >50K'


def test_lenient_reader_binds_by_position(spark):
    files = {1: [HEADER_TEXT, GOOD, "", GOOD + ", extra", "7, short"],
             2: [GOOD + "\r", "abc, Private"]}
    rows = {(r["file_id"], r["line_no"]): r for r in lenient_rows(lines_frame(spark, files)).collect()}
    assert set(rows) == {(1, 2), (1, 4), (1, 5), (2, 2)}
    assert rows[(1, 2)]["workclass"] == " State-gov" and rows[(1, 2)]["age"] == 39.0
    assert rows[(1, 4)]["income"] == " <=50K"
    assert rows[(1, 5)]["workclass"] == " short" and rows[(1, 5)]["fnlwgt"] is None
    assert rows[(2, 2)]["age"] is None


def test_validating_reader_quarantines_bad_lines(spark):
    files = {1: [HEADER_TEXT, GOOD, QUOTED, "x7" + GOOD[2:], "1, 2", "", GOOD + ", extra"]}
    good, quarantine, counts = validated_rows(lines_frame(spark, files))
    g = {r["line_no"]: r for r in good.collect()}
    assert set(g) == {2, 3}
    assert g[3]["education"] == "Some-college, evening" and g[3]["occupation"] is None
    assert g[2]["workclass"] == "State-gov"
    q = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert set(q) == {4, 5, 7}
    c = counts.collect()[0]
    assert (c["good_lines"], c["skipped_lines"], c["quarantined_lines"]) == (2, 2, 3)


def test_a_quote_without_a_partner_hides_no_comma(spark):
    stray = GOOD.replace("United-States", 'United"States')
    good, quarantine, _ = validated_rows(lines_frame(spark, {1: [HEADER_TEXT, stray, QUOTED]}))
    assert {r["line_no"]: r["education"] for r in good.collect()} == {2: "Bachelors", 3: "Some-college, evening"}
    assert quarantine.isEmpty()


def test_a_named_table_follows_its_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    assert register_table(spark, "followed", str(tmp_path), "x DOUBLE").count() == 1
    (tmp_path / "b.csv").write_text("x\n2\n3\n")
    assert named_table(spark, "followed").count() == 3
    spark.sql("DROP TABLE followed")
