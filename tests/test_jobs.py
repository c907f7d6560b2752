"""File jobs: ordered text output, saved stages, refusal to overwrite, and exit statuses."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from friendgraph.plans import jobs, mutual, profiles
from friendgraph.sources.friend_lists import INGEST_FRIEND_LISTS_SQL, INVALID_FRIEND_LINES_SQL
from friendgraph.sources.profiles import INGEST_PROFILES_SQL, INVALID_BIRTH_DATES_SQL
from friendgraph.sources.tables import FRIEND_LISTS, PROFILES, table_path
from tests.conftest import assert_same_rows, duck_for, sf_dir

SF = "sf0.001"


def ordered_lines(folder: str) -> list[str]:
    """Lines of a text folder in part-file order."""
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


@pytest.fixture(scope="module")
def con():
    return duck_for(sf_dir(SF))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="friendgraph-jobs-")


def test_mutual_friends_lines_in_numeric_order(spark, con, scratch):
    out = jobs.write_mutual_friends(spark, table_path(sf_dir(SF), FRIEND_LISTS), f"{scratch}/q1",
                                    f"{scratch}/quarantine")
    got = ordered_lines(out)
    want = [f"{a},{b}\t{','.join(str(m) for m in ms)}"
            for a, b, ms in con.sql(mutual.MUTUAL_FRIENDS_SQL + " ORDER BY user_a, user_b").fetchall()]
    assert got == want
    assert_same_rows(spark.read.parquet(f"{scratch}/quarantine"), con, INVALID_FRIEND_LINES_SQL)


def test_jobs_refuse_existing_output(spark, scratch):
    os.makedirs(f"{scratch}/taken")
    with pytest.raises(FileExistsError):
        jobs.write_mutual_friends(spark, table_path(sf_dir(SF), FRIEND_LISTS), f"{scratch}/taken")


def test_top_pairs_ranked_from_saved_lines(spark, con, scratch):
    out = jobs.write_top_mutual_pairs(spark, table_path(sf_dir(SF), FRIEND_LISTS), f"{scratch}/all",
                                      f"{scratch}/top")
    want = [f"{a},{b}\t{','.join(str(m) for m in ms)}"
            for a, b, _, ms, _ in con.sql(mutual.TOP_MUTUAL_PAIRS_SQL).fetchall()]
    assert ordered_lines(out) == want
    ranked = jobs.rank_saved_mutual_friends(spark, f"{scratch}/all", 10)
    top = mutual.top_mutual_pairs(spark, sf_dir(SF)).drop("rank")
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, top.collect()))


def test_pairs_saved_for_the_ranking_are_compressed(spark, scratch):
    jobs.write_top_mutual_pairs(spark, table_path(sf_dir(SF), FRIEND_LISTS), f"{scratch}/all", f"{scratch}/top")
    saved = glob.glob(f"{scratch}/all/part-*")
    assert saved and all(part.endswith(".txt.gz") for part in saved)


def test_pair_details_line_and_empty_folder(spark, con, scratch):
    a, b, _, text = con.sql(mutual.PAIR_MUTUAL_DETAILS_SQL).fetchall()[0]
    out = jobs.write_pair_details(spark, table_path(sf_dir(SF), FRIEND_LISTS), table_path(sf_dir(SF), PROFILES),
                                  f"{scratch}/q3", b, a)
    assert ordered_lines(out) == [f"{a},{b}\t{text}"]
    empty = jobs.write_pair_details(spark, table_path(sf_dir(SF), FRIEND_LISTS),
                                    table_path(sf_dir(SF), PROFILES), f"{scratch}/none", a, a)
    assert os.path.exists(f"{empty}/_SUCCESS") and ordered_lines(empty) == []


def test_youngest_ranking_lines_and_resume(spark, con, scratch):
    fl, pr = table_path(sf_dir(SF), FRIEND_LISTS), table_path(sf_dir(SF), PROFILES)
    out = jobs.write_youngest_friend_ranking(spark, fl, pr, f"{scratch}/work", f"{scratch}/out")
    want = [f"{u}\t{addr or ''}, {age}"
            for u, addr, age, _ in con.sql(profiles.TOP_USERS_BY_YOUNGEST_FRIEND_SQL).fetchall()]
    assert ordered_lines(out) == want
    # Resuming with both stages saved never touches the friend lists.
    again = jobs.write_youngest_friend_ranking(spark, "/nonexistent/friend_lists", pr, f"{scratch}/work",
                                               f"{scratch}/out2")
    assert ordered_lines(again) == want
    # Ages on another date are worked out anew.
    later = jobs.write_youngest_friend_ranking(spark, fl, pr, f"{scratch}/work", f"{scratch}/out3", as_of="2033-02-28")
    assert [int(line.rsplit(", ", 1)[1]) for line in ordered_lines(later)] == [r[2] + 10 for r in con.sql(
        profiles.TOP_USERS_BY_YOUNGEST_FRIEND_SQL).fetchall()]


def test_ingest_jobs_write_clean_tables(spark, con, scratch):
    sets, quarantine = jobs.write_friend_sets(spark, table_path(sf_dir(SF), FRIEND_LISTS), f"{scratch}/sets")
    assert_same_rows(spark.read.parquet(sets), con, INGEST_FRIEND_LISTS_SQL)
    clean, report = jobs.write_profiles(spark, table_path(sf_dir(SF), PROFILES), f"{scratch}/profiles")
    assert_same_rows(spark.read.parquet(clean), con, INGEST_PROFILES_SQL)
    assert_same_rows(spark.read.parquet(report), con, INVALID_BIRTH_DATES_SQL)
