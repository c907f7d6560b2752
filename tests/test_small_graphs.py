"""Hand-worked results on a small graph the test builds, and on dirty variants of it.

All rows here are made up for the test: nine users with short friend lists,
one-way listings (6), friends sharing nobody (4 and 5), a pair ordered as text
(2 and 10), an empty list (7), a line without a tab (8), a leap-day birthday
(3) and a birthday on the date ages are taken (4).
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from urllib.parse import urlparse

import pytest

from friendgraph.plans import jobs, mutual, profiles
from friendgraph.sources.schemas import FRIEND_LISTS_SCHEMA, PAIR_REQUESTS_SCHEMA, PROFILES_SCHEMA
from friendgraph.sources.tables import FRIEND_LISTS, PROFILES, table_path

T0 = dt.datetime(2022, 6, 1, 12, 0)

ADJACENCY = {1: "2,3,4,10", 2: "1,3,4,10", 3: "1,2", 4: "1,2,5", 5: "4", 6: "1,2", 7: "", 8: None, 10: "1,2"}

PROFILE_LINES = {
    1: "Ada,Ames,1 Oak St,Dallas,TX,x,x,x,1/15/1980",
    2: "Ben,Bell,2 Elm St,Austin,TX,x,x,x,3/1/1990",
    3: "Cy,Cole,3 Ash St,Reno,NV,x,x,x,2/29/2000",
    4: "Di,Dunn,4 Fir St,Salem,OR,x,x,x,2/28/1970",
    5: "Ed,Eng,5 Yew St,Boise,ID,x,x,x,12/31/2004",
    6: "Flo,Fox,6 Bay St,Provo,UT,x,x,x,7/4/1960",
    7: "Gus,Gray,7 Gum St,Tampa,FL,x,x,x,5/5/1955",
    8: "Hal,Hart,8 Box St,Akron,OH,x,x,x,8/8/1988",
    10: "Jo,Jung,10 Fig St,Macon,GA,x,x,x,10/10/1995",
}

Q1_LINES = ["1,2\t3,4,10", "1,3\t2", "1,4\t2", "1,10\t2", "2,3\t1", "2,4\t1", "10,2\t1"]

Q4_LINES = [
    "5\tEd Eng, 5 Yew St, Boise, ID, 53",
    "3\tCy Cole, 3 Ash St, Reno, NV, 32",
    "6\tFlo Fox, 6 Bay St, Provo, UT, 32",
    "10\tJo Jung, 10 Fig St, Macon, GA, 32",
    "1\tAda Ames, 1 Oak St, Dallas, TX, 23",
    "2\tBen Bell, 2 Elm St, Austin, TX, 23",
    "4\tDi Dunn, 4 Fir St, Salem, OR, 18",
]


def write_tables(spark, friend_rows, profile_rows, requests=()):
    """Write the three tables as Parquet into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="friendgraph-small-")
    lines = [(u, text, f"f{i // 4}.txt", i % 4 + 1, T0, T0 + dt.timedelta(hours=1))
             for i, (u, text) in enumerate(friend_rows)]
    spark.createDataFrame(lines, FRIEND_LISTS_SCHEMA).write.parquet(table_path(folder, FRIEND_LISTS))
    profs = []
    for i, (u, text, updated) in enumerate(profile_rows):
        fields = (text.split(",") + [None] * 9)[:9]
        profs.append((u, *fields, updated, "p.csv", i + 1))
    spark.createDataFrame(profs, PROFILES_SCHEMA).write.parquet(table_path(folder, PROFILES))
    reqs = [(i + 1, a, b, T0) for i, (a, b) in enumerate(requests)]
    spark.createDataFrame(reqs, PAIR_REQUESTS_SCHEMA).write.parquet(table_path(folder, "pair_requests"))
    return folder


def base_friends():
    return list(ADJACENCY.items())


def base_profiles():
    return [(u, text, T0) for u, text in PROFILE_LINES.items()]


def ordered_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


def q1_lines(spark, folder):
    return ordered_lines(jobs.write_mutual_friends(spark, table_path(folder, FRIEND_LISTS),
                                                   tempfile.mkdtemp(prefix="q1-") + "/out"))


def q3_lines(spark, folder, a, b):
    return ordered_lines(jobs.write_pair_details(spark, table_path(folder, FRIEND_LISTS),
                                                 table_path(folder, PROFILES),
                                                 tempfile.mkdtemp(prefix="q3-") + "/out", a, b))


def q4_lines(spark, folder):
    root = tempfile.mkdtemp(prefix="q4-")
    return ordered_lines(jobs.write_youngest_friend_ranking(spark, table_path(folder, FRIEND_LISTS),
                                                            table_path(folder, PROFILES),
                                                            f"{root}/work", f"{root}/out"))


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, base_friends(), base_profiles(), [(2, 1), (10, 2), (3, 4), (None, 2), (5, 5)])


def test_golden_mutual_friend_lines(spark, golden):
    assert q1_lines(spark, golden) == Q1_LINES


def test_golden_top_pairs(spark, golden):
    rows = mutual.top_mutual_pairs(spark, golden, k=3).orderBy("rank").collect()
    assert [(r.user_a, r.user_b, r.mutual_count, r.rank) for r in rows] == [(1, 2, 3, 1), (1, 3, 1, 2), (1, 4, 1, 3)]


def test_golden_pair_details_either_order(spark, golden):
    assert q3_lines(spark, golden, 2, 1) == ["1,2\t[Cy:NV, Di:OR, Jo:GA]"]
    assert q3_lines(spark, golden, 1, 2) == ["1,2\t[Cy:NV, Di:OR, Jo:GA]"]
    assert q3_lines(spark, golden, 2, 10) == ["10,2\t[Ada:TX]"]
    for a, b in [(3, 4), (1, 6), (4, 5), (1, 1), (1, 99)]:
        assert q3_lines(spark, golden, a, b) == []


def test_golden_requests(spark, golden):
    got = {r.request_id: (r.is_friend_pair, r.mutual_count)
           for r in mutual.mutual_counts_for_requests(spark, golden).collect()}
    assert got == {1: (True, 3), 2: (True, 1), 3: (False, 2), 4: (False, None), 5: (False, None)}
    details = {r.request_id: r.details_text for r in mutual.pair_details_for_requests(spark, golden).collect()}
    assert details == {1: "[Cy:NV, Di:OR, Jo:GA]", 2: "[Ada:TX]"}


def test_golden_youngest_friend_lines(spark, golden):
    assert q4_lines(spark, golden) == Q4_LINES


def test_golden_ages_on_leap_day_and_birthday(spark, golden):
    ages = {r.user_id: r.age for r in profiles.user_ages(spark, golden).collect()}
    assert ages[3] == 23 and ages[4] == 53 and ages[2] == 32


def test_repeated_ids_and_lines_change_nothing(spark):
    rows = base_friends() + [(1, "2,2,3,4,10"), (1, "2,3,4,10")]
    assert q1_lines(spark, write_tables(spark, rows, base_profiles())) == Q1_LINES


def test_missing_profile_gives_null_entry_and_empty_address(spark):
    folder = write_tables(spark, base_friends(), [p for p in base_profiles() if p[0] != 3])
    assert q3_lines(spark, folder, 1, 2) == ["1,2\t[null, Di:OR, Jo:GA]"]
    lines = q4_lines(spark, folder)
    assert "3\t, 32" in lines
    assert "1\tAda Ames, 1 Oak St, Dallas, TX, 27" in lines and "2\tBen Bell, 2 Elm St, Austin, TX, 27" in lines


def test_latest_profile_version_wins(spark):
    older = (3, "Al,Cole,3 Ash St,Reno,NV,x,x,x,2/29/2000", T0 - dt.timedelta(days=1))
    folder = write_tables(spark, base_friends(), base_profiles() + [older])
    assert q3_lines(spark, folder, 1, 2) == ["1,2\t[Cy:NV, Di:OR, Jo:GA]"]


def test_padded_and_empty_tokens_change_nothing(spark):
    rows = [(u, "1, 2,,\r" if u == 3 else t) for u, t in base_friends()]
    assert q1_lines(spark, write_tables(spark, rows, base_profiles())) == Q1_LINES


def test_invalid_token_quarantines_the_line(spark):
    rows = [(u, "1,abc" if u == 3 else t) for u, t in base_friends()]
    folder = write_tables(spark, rows, base_profiles())
    lines = q1_lines(spark, folder)
    assert "1,3\t2" not in lines and "2,3\t1" not in lines
    bad = jobs.invalid_friend_lines(spark, folder).collect()
    assert [(r.user_id, r.bad_token) for r in bad] == [(3, "abc")]


def test_bad_birth_dates_are_null(spark):
    for text in ["2/30/1990", "2004-12-31", "12/31/04", " 12/31/2004"]:
        profs = [(u, t.rsplit(",", 1)[0] + "," + text if u == 5 else t, w) for u, t, w in base_profiles()]
        lines = q4_lines(spark, write_tables(spark, base_friends(), profs))
        assert "4\tDi Dunn, 4 Fir St, Salem, OR, 32" in lines


def test_self_listing(spark):
    rows = [(u, "1,2,3" if u == 3 else t) for u, t in base_friends()]
    folder = write_tables(spark, rows, base_profiles())
    lines = q1_lines(spark, folder)
    assert "1,3\t2,3" in lines and "2,3\t1,3" in lines and not any(line.startswith("3,3") for line in lines)
    assert "3\tCy Cole, 3 Ash St, Reno, NV, 23" in q4_lines(spark, folder)


def test_separators_in_street_stay_intact(spark):
    profs = [(u, t.replace("5 Yew St", "Unit:5; Yew St") if u == 5 else t, w) for u, t, w in base_profiles()]
    assert "5\tEd Eng, Unit:5; Yew St, Boise, ID, 53" in q4_lines(spark, write_tables(spark, base_friends(), profs))


@pytest.fixture(scope="module")
def golden_files():
    """The same network as original text files, with two invalid lines made up for the test."""
    folder = tempfile.mkdtemp(prefix="friendgraph-files-")
    with open(f"{folder}/friends.txt", "w", encoding="utf-8") as out:
        out.writelines(f"{u}\n" if text is None else f"{u}\t{text}\n" for u, text in ADJACENCY.items())
        out.write("3\t1,oops\n")
    with open(f"{folder}/profiles.csv", "w", encoding="utf-8") as out:
        out.writelines(f"{u},{text}\n" for u, text in PROFILE_LINES.items())
        out.write("nobody,No,Body\n")
    return folder


@pytest.mark.parametrize("query,row", [
    (profiles.youngest_friend_age, (5, "Ed Eng, 5 Yew St, Boise, ID", 53)), (profiles.friend_age_stats, (5, 1, 53, 53, 53.0)),
    (profiles.friend_details, (7, [])), (profiles.friend_age_gap, (10, 2, 5)), (profiles.same_state_friend_share, (1, 4, 1, 0.25)),
    (jobs.youngest_friend_ranking_job, (Q4_LINES[0],))], ids=lambda value: getattr(value, "__name__", ""))
def test_lists_that_are_read_once_are_not_saved(spark, query, row):
    folder = write_tables(spark, ADJACENCY.items(), [(u, text, T0) for u, text in PROFILE_LINES.items()])
    saved = urlparse(spark.sparkContext.getCheckpointDir()).path + "/members-*"
    before = set(glob.glob(saved))
    assert row in [tuple(found) for found in query(spark, folder).collect()]
    assert set(glob.glob(saved)) == before
