"""Birthdays, second accounts and ties between states against reference SQL and small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from friendgraph.plans import people
from tests.conftest import assert_same_rows, duck_for, rows_of, sf_dir

D = dt.date


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (people.birthday_reminders, people.BIRTHDAY_REMINDERS_SQL),
    (people.second_account_candidates, people.SECOND_ACCOUNT_CANDIDATES_SQL),
    (people.state_connectedness, people.STATE_CONNECTEDNESS_SQL)], ids=["birthdays", "second accounts", "states"])
def test_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf_dir(sf)), duck_for(sf_dir(sf)), sql)


@pytest.mark.parametrize("first, days, expected", [
    (D(2023, 2, 28), 1, [(1, D(2023, 2, 28), 23), (2, D(2023, 2, 28), 1)]),
    (D(2024, 2, 28), 2, [(1, D(2024, 2, 29), 24), (2, D(2024, 2, 28), 2)]),
    (D(2022, 12, 30), 4, [(3, D(2023, 1, 1), 33)]),
    (D(2022, 2, 28), 1, [(1, D(2022, 2, 28), 22)]),
    (D(2021, 12, 31), 367, [(1, D(2022, 2, 28), 22), (3, D(2022, 1, 1), 32), (3, D(2023, 1, 1), 33)])])
def test_birthdays_of_made_up_people(spark, first, days, expected):
    # a leap day, somebody born within the span, New Year's Day and an unknown date
    born = [(1, "a", D(2000, 2, 29)), (2, None, D(2022, 2, 28)), (3, "c", D(1990, 1, 1)), (4, "d", None)]
    table = spark.createDataFrame(born, "user_id bigint, first_name string, birth_date date")
    assert rows_of(people.birthdays_within(table, F.lit(first), days).drop("first_name")) == sorted(expected, key=repr)


@pytest.mark.parametrize("block", [1, 2, 100])
def test_second_accounts_of_one_frequent_name(spark, block):
    # made-up users: 1 to 12 carry one name in different spellings, 13 has a blank and 14 no last name
    people_rows = [(i, " Ann"[i % 2:], ["Lee", "LEE\t"][i % 2], D(1990, 1, 1 + i % 3) if i % 5 else None) for i in range(1, 13)]
    people_rows += [(13, "Ann", " ", None), (14, "Ann", None, None)]
    lists = {i: {100, i % 4, 1, i} for i in range(1, 15)}
    profiles = spark.createDataFrame(people_rows, "user_id bigint, first_name string, last_name string, birth_date date")
    edges = spark.createDataFrame([(u, f) for u, fs in lists.items() for f in fs], "user_id bigint, friend_id bigint")
    born = {r[0]: r[3] for r in people_rows}
    expected = [(a, b, len((lists[a] & lists[b]) - {a, b}), born[a] == born[b] if born[a] and born[b] else None)
                for a in range(1, 13) for b in range(a + 1, 13)]
    assert rows_of(people.second_accounts(edges, profiles, block)) == sorted(expected, key=repr)
    assert people.second_accounts(edges, profiles.limit(0), block).count() == 0
