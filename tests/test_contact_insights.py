"""Jobs about contacts, members and authors on hand-worked rows. All names, posts and pages are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest

from civicflow.plans.author_reach import authors_in_last_days, daily_authors
from civicflow.plans.handle_freshness import handle_freshness, page_handles
from civicflow.plans.reassignment import evidence_of, reassignment_impact, trial_run
from civicflow.plans.service_periods import service_periods
from civicflow.plans.stakeholders import posts_with_contacts, stored_posts
from civicflow.plans.warehouse import publish
from civicflow.plans.watch_phrases import phrase_candidates


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_posts_are_listed_with_every_contact_behind_them(spark):
    t = datetime(2023, 5, 1)
    posts = spark.createDataFrame([(t, 1, "x", "AnnB"), (t, 2, "y", "nobody")], "datetime timestamp, tweetID bigint, text string, userName string")
    social = spark.createDataFrame([(1, 10, " ann b"), (2, 10, "annb"), (3, 11, "ANNB"), (4, 12, None)], "id bigint, entity_id bigint, twitter_handle_9 string")
    contacts = spark.createDataFrame(
        [(10, "Individual", "Member of X", "Ann B"), (11, "Household", None, None), (12, "Individual", None, "C")],
        "id bigint, contact_type string, contact_sub_type string, display_name string")
    held = spark.createDataFrame([(10, 5), (10, 4), (10, 5), (10, 6), (10, 99), (12, 4)], "entity_id bigint, tag_id bigint")
    tags = spark.createDataFrame([(4, "b"), (5, "a"), (6, "a")], "id bigint, name string")
    assert rows(posts_with_contacts(posts, social, contacts, held, tags)) == [
        (1, 10, t, "AnnB", "x", "Individual", "MemberofX", "Ann B", ["a", "b"]),
        (1, 11, t, "AnnB", "x", "Household", None, None, []),
        (2, None, t, "nobody", "y", None, None, None, []),
    ]


def test_stored_posts_are_those_of_the_same_input(spark, monkeypatch):
    for source, name in (("in/a", "one"), ("in/b", "two")):
        publish(spark, spark.createDataFrame([(name,)], "userName string"), "posts", source=source)
    monkeypatch.setattr("civicflow.plans.stakeholders.monitor_posts", lambda *_: pytest.fail("searched again"))
    assert [r.userName for r in stored_posts(spark, "in/a/").collect()] == ["one"]


def test_pairs_of_words_stop_at_stop_words_and_watched_phrases(spark):
    posts = spark.createDataFrame([
        ("Solar ROOF, solar roof! Electric car new battery",), ("solar the roof electric car's charger",),
        ("solar &amp; roof",), ("no topic here",), ("red electric car blue",),
    ], "text string")
    got = {r.phrase: (r.posts, r.matching, round(r.lift, 6)) for r in phrase_candidates(posts).collect()}
    # Three of five posts have a watched phrase. "solar roof" is in two posts, one of them with such a phrase.
    assert got == {"solar roof": (2, 1, 0.833333), "roof solar": (1, 1, 1.666667), "new battery": (1, 1, 1.666667)}


def released(spark, present, coming):
    addresses = spark.createDataFrame([(1, 1, "A1 1AA"), (2, 2, "a11ab"), (3, 3, "A1 1AC"), (4, 4, "zz")], "id bigint, contact_id bigint, postal_code string")
    relationships = spark.createDataFrame(
        [(1, 900, 16, 1), (1, 900, 16, 1), (2, 900, 16, 1), (4, 901, 16, 1), (3, 900, 16, 0), (3, 900, 5, 1)],
        "contact_id_a bigint, contact_id_b bigint, relationship_type_id int, is_active int")
    lookups = [spark.createDataFrame(x, "pcd string, entity_id bigint") for x in (present, coming)]
    contacts = spark.createDataFrame([(900, "North"), (901, "South")], "id bigint, display_name string")
    return rows(reassignment_impact(trial_run(addresses, relationships, *lookups), contacts))


def test_impact_of_a_release(spark):
    present = [("a11aa", 900), ("a11ab", 902), ("a11ac", 902)]
    coming = [("a11aa", 901), ("a11ab", 902), ("a11ac", 902)]
    got = released(spark, present, coming)
    assert got == [(900, "North", 2, 0, 0, 2, 0, 1), (901, "South", 1, 2, 1, 0, 1, 0), (902, None, 0, 2, 2, 0, 0, 0)]
    for _, _, before, after, gained, lost, *_ in got:
        assert after == before + gained - lost
    assert all(r[-2:] == (0, 0) for r in released(spark, coming, coming))


def test_evidence_for_relationships(spark):
    relationships = spark.createDataFrame(
        [(i, 1, b, 16, s, 1) for i, b, s in [(1, 900, date(2010, 5, 9)), (2, 900, date(2015, 1, 1)), (3, 900, date(1999, 1, 1)), (4, 901, date(2010, 1, 1)), (5, 900, None)]],
        "id bigint, contact_id_a bigint, contact_id_b bigint, relationship_type_id int, start_date date, is_active int")
    addresses = spark.createDataFrame([(1, 1, "A1 1AA"), (2, 1, "a11aa"), (3, 1, "SW1A 1AA")], "id bigint, contact_id bigint, postal_code string")
    directory = spark.createDataFrame([("A1  1AA", "E1", "200001", "201501"), ("SW1A1AA", "E1", "199001", None)], "pcd string, pcon string, dointr string, doterm string")
    areas = spark.createDataFrame([("E1", 900), ("E1", 900)], "ons_code_7 string, entity_id bigint")
    assert [(r.id, r.postcodes, r.in_use, r.evidence) for r in evidence_of(relationships, addresses, directory, areas).orderBy("id").collect()] == [
        (1, 1, 1, "in use"), (2, 1, 0, "ended"), (3, 1, 0, "not introduced"), (4, 0, 0, "none")
    ]


@pytest.mark.parametrize("handles,expected", [
    (["ann", "bob", "ann", "bob", "cy"], ("cy", False, 3)),
    (["bob", "ann"], ("ann", True, None)),
    (["bob", None, "cy"], ("cy", False, 0)),
    (["ann", "bob", None], (None, None, None)),
    ([], (None, None, None)),
])
def test_since_when_a_handle_differs(spark, handles, expected):
    at = [datetime(2024, 1, 1) + timedelta(days=i) for i in range(9)]
    members = spark.createDataFrame([(1, "Ann-B")], "id bigint, slug string")
    social = spark.createDataFrame([(1, 1, " "), (2, 1, "@ Ann"), (3, 1, "late")], "id bigint, entity_id bigint, twitter_handle_9 string")
    pages = spark.createDataFrame([("Ann-B", at[i], i, h) for i, h in enumerate(handles)], "slug string, fetched_at timestamp, request_id bigint, handle string")
    handle, matches, since = expected
    assert rows(handle_freshness(members, social, pages)) == [(1, "ann", handle, matches, None if since is None else at[since])]


def test_only_the_last_successful_attempt_of_a_request_counts(spark):
    t = datetime(2024, 1, 1)
    fetches = spark.createDataFrame(
        [(1, 7, 1, "s", 200, t, "<p>"), (2, 7, 2, "s", 200, t + timedelta(1), "<p>"), (3, 7, 3, "s", 503, t, ""), (4, 8, 1, "s", 404, t, "")],
        "fetch_id bigint, request_id bigint, attempt int, slug string, status int, fetched_at timestamp, body string")
    assert rows(page_handles(fetches)) == [("s", t + timedelta(1), 7, None)]


def test_posts_held_merge_into_periods(spark):
    held = [
        ("2001-01-01", "2001-12-31"), ("2001-03-01", "2001-04-01"),  # nested
        ("2002-01-01T00:00:00", "2002-02-01"),  # starts on the next day
        ("2002-02-03", "2002-02-03"), ("2002-02-03", "2002-02-03"),  # a free day before; repeated
        ("2010-01-01", None), ("2011-01-01", "2011-02-01"), ("2030-01-01", "2030-01-02"),  # still held
        (None, None), ("2001-02-30", None), ("2003-01-01", "soon"), ("2003-01-02", "2003-01-01"),  # left out
    ]
    posts = spark.createDataFrame([(1, "committee", *p) for p in held], "member_id bigint, kind string, start_date string, end_date string")
    assert rows(service_periods(posts)) == sorted([
        (1, "committee", date(2001, 1, 1), date(2002, 2, 1), 3), (1, "committee", date(2002, 2, 3), date(2002, 2, 3), 1),
        (1, "committee", date(2010, 1, 1), None, 3),
    ], key=repr)


def test_authors_of_any_period_follow_from_daily_summaries(spark):
    start = datetime(2023, 1, 1, 12)
    days = {0: range(0, 3000), 1: range(1000, 4000), 9: range(3900, 5000), 40: range(10)}
    posts = spark.createDataFrame([(start + timedelta(days=d), f"{'Aa'[a % 2]}{a}") for d, authors in days.items() for a in authors] * 2, "posted_at timestamp, user_name string")
    summaries = daily_authors(posts)
    for length in (7, 28):
        got = {(r.day - start.date()).days: r.authors for r in authors_in_last_days(summaries, length).collect()}
        assert got.keys() == days.keys()
        for day, n in got.items():
            exact = len(set().union(*[a for d, a in days.items() if day - length < d <= day]))
            assert abs(n - exact) <= 0.05 * exact
