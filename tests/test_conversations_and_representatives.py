"""Conversations, representatives and member status on small made-up tables with answers worked out by hand."""

import json
from datetime import datetime

from civicflow.plans.conversations import conversations_of
from civicflow.plans.representatives import refreshed_member_fields, representatives_of


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def member(number, seat, since, end=None):
    body = {"value": {"id": number, "nameDisplayAs": f"M{number}", "latestParty": {"name": "P"}, "latestHouseMembership": {
        "house": 1, "membershipFromId": seat, "membershipStartDate": since, "membershipEndDate": end}}}
    return number, "member", number, 200, datetime(2024, 1, 1), json.dumps(body)


def responses(spark):
    found = [member(1, 7, "2019"), member(2, 7, "2021"), member(3, 7, "2021"), member(4, 8, "2022", "2023")]
    return spark.createDataFrame(found, "id long, endpoint string, member_id long, status int, fetched_at timestamp, body string")


def test_conversations_follow_chains_through_missing_posts(spark):
    day = [datetime(2024, 1, d) for d in range(1, 8)]
    posts = spark.createDataFrame([
        (2, day[1], "Ann", "An electric car!", day[1]), (2, day[1], "Ann", "old text", day[0]), (3, day[2], "bob", "hi", day[2]),
        (4, day[3], "zed", None, day[3]), (5, day[4], "ann", "x", day[4]), (6, day[5], "ANN", "x", day[5]),
    ], "post_id long, posted_at timestamp, user_name string, text string, fetched_at timestamp")
    # Post 1 never landed, and joins 2 and 3. Posts 5 and 6 have one author; a quote joins nothing.
    links = spark.createDataFrame([
        (2, "reply", 1), (1, "reply", 3), (3, "reply", 4), (4, "reply", 4), (3, "reply", None), (6, "reply", 5), (5, "quote", 2), (2, "reply", 1),
    ], "post_id long, kind string, target_id long")
    handles = spark.createDataFrame([("an n",), ("BOB",), (" ",), (None,)], "twitter_handle_9 string")
    assert rows(conversations_of(posts, links, handles)) == [(1, 3, 3, 2, 1, day[1], day[3])]


def test_representative_is_the_latest_active_member_of_the_seat(spark):
    relationships = spark.createDataFrame(
        [(10, 20, 16, 1), (10, 20, 16, 1), (10, 21, 16, 1), (11, 20, 16, 1), (12, 20, 16, 0), (12, 20, 4, 1)],
        "contact_id_a long, contact_id_b long, relationship_type_id int, is_active int",
    )
    contacts = spark.createDataFrame([(10, "A", 0), (11, "B", 1), (12, "C", 0), (20, "North", 0)], "id long, display_name string, is_deleted int")
    seats = spark.createDataFrame([(20, " 7 "), (21, "8"), (21, None)], "entity_id long, seat_number_12 string")
    assert sorted(representatives_of(relationships, contacts, seats, responses(spark)).collect(), key=lambda r: r[1]) == [
        (10, 20, "A", "North", 2, "M2", "P"), (10, 21, "A", None, None, None, None),
    ]


def test_member_status_follows_the_api_and_settles(spark):
    fields = spark.createDataFrame(
        [(1, 1, "1.0", "Active"), (2, 2, " 4", " active"), (3, 3, "n/a", "ACTIVE"), (4, 4, "99", None), (5, 5, "2", None)],
        "id long, entity_id long, parliament_api_number_68 string, active_or_former_member__64 string",
    )
    once = refreshed_member_fields(fields, responses(spark))
    assert [(r[0], r[3], r[4]) for r in sorted(once.collect(), key=lambda r: r[0])] == [
        (1, "Active", False), (2, "Former", True), (3, "ACTIVE", False), (4, None, False), (5, "Active", True),
    ]
    assert refreshed_member_fields(once, responses(spark)).where("changed").isEmpty()
