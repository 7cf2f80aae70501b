import os

from edgetally.operators.people import (
    accepted_people, as_records, people_per_work, people_rejects, select_positions,
)
from edgetally.sources.files import read_lines, read_numbered_lines


def write(path, lines, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + newline for line in lines))


def people_files(root):
    # Made-up people files: a byte order mark, CR LF endings, quoted commas,
    # bad ages, wrong field counts and empty lines, at three depths.
    write(f"{root}/landing/people/a.csv", ["﻿name,age,work", "Ann,30,Engineer", '"Lee, Jo", 41 ,engineer ',
                                           "", "Bo,forty,cook", "Cy,,", "Di,22,nurse,extra"])
    write(f"{root}/landing/people/d1/b.csv", ["name,age,work", "Ed,3000000000,cook", "Flo,50,Cook", "bad"],
          newline="\r\n")
    write(f"{root}/landing/people/d1/d2/c.csv", ["name,age,work", "Gus,7,"])


def test_people_csv(spark, tmp_folder):
    people_files(tmp_folder)
    lines = read_numbered_lines(spark, f"{tmp_folder}/landing/people", relative_to=tmp_folder)
    got = {(r["file_path"], r["line_no"]): (r["name"], r["age"], r["work"]) for r in accepted_people(lines).collect()}
    assert got == {
        ("/landing/people/a.csv", 2): ("Ann", 30, "Engineer"),
        ("/landing/people/a.csv", 3): ("Lee, Jo", 41, "engineer "),
        ("/landing/people/a.csv", 6): ("Cy", None, None),
        ("/landing/people/d1/b.csv", 3): ("Flo", 50, "Cook"),
        ("/landing/people/d1/d2/c.csv", 2): ("Gus", 7, None),
    }
    rejects = {(r["file_path"], r["line_no"]): (r["reason"], r["line"]) for r in people_rejects(lines).collect()}
    assert rejects == {
        ("/landing/people/a.csv", 5): ("age", "Bo,forty,cook"),
        ("/landing/people/a.csv", 7): ("fields", "Di,22,nurse,extra"),
        ("/landing/people/d1/b.csv", 2): ("age", "Ed,3000000000,cook\r"),
        ("/landing/people/d1/b.csv", 4): ("fields", "bad\r"),
    }
    people = accepted_people(lines)
    cols = select_positions(people, [1, 2]).columns
    assert cols == ["file_path", "line_no", "age", "work"]
    rec = {r["line_no"]: r["person"] for r in as_records(people).where("file_path = '/landing/people/a.csv'").collect()}
    assert tuple(rec[6]) == ("Cy", None, None)
    per = {r["work"]: (r["people"], r["avg_age"]) for r in people_per_work(people).collect()}
    assert per == {"engineer": (2, 35.5), "cook": (1, 50.0), None: (2, 7.0)}


def test_line_numbers_across_splits(spark, tmp_folder):
    big = [f"row {i}" for i in range(30000)]
    write(f"{tmp_folder}/big/x.txt", big)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_numbered_lines(spark, f"{tmp_folder}/big", relative_to=tmp_folder)
        assert got.rdd.getNumPartitions() > 4
        rows = got.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 30000
    assert all(r["line"] == f"row {r['line_no'] - 1}" for r in rows)


def test_text_reads_top_level_or_recursive(spark, tmp_folder):
    write(f"{tmp_folder}/landing/text/p0/a.txt", ["x", "", "y"])
    write(f"{tmp_folder}/landing/text/p0/nested/b.txt", ["z"])
    top = read_lines(spark, f"{tmp_folder}/landing/text/*", relative_to=tmp_folder).collect()
    assert sorted(r["line"] for r in top) == ["", "x", "y"]
    deep = read_lines(spark, f"{tmp_folder}/landing/text", recursive=True, relative_to=tmp_folder).collect()
    assert sorted((r["file_path"], r["line"]) for r in deep)[-1] == ("/landing/text/p0/nested/b.txt", "z")
