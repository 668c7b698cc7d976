"""Column rules on small hand-made rows, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicflow.functions.disk import band, report_fields, use_percent
from civicflow.functions.html import handle_from_url, profile_link
from civicflow.functions.members import house_label, job_title, profile_slug, whole_number
from civicflow.functions.text import (
    canonical_handle, content_tokens, mentions, mentions_phrase, normalize_postcode, unescape_amp,
)
from civicflow.plans.constituencies import eligible_addresses, postcode_problem


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_postcode_trims_unicode_space_and_lowers(spark):
    got = one_col(spark, [" SW1A 1AA ", "\tab1  2cd\n", "N/A", "e1 6an", " E16AN", None], normalize_postcode)
    assert got == ["sw1a1aa", "ab12cd", "n/a", "e1 6an", "e16an", None]


def test_eligible_addresses_prefix_is_tested_on_the_raw_value(spark):
    rows = [(1, 1, "SW1A 1AA"), (2, 1, "sw10 9zz"), (3, 1, " SW1A 1AA"), (4, 1, "E1 6AN"), (5, 1, None)]
    df = spark.createDataFrame(rows, "id bigint, contact_id bigint, postal_code string")
    assert sorted(r.id for r in eligible_addresses(df).collect()) == [3, 4]


def test_postcode_problem_reasons(spark):
    got = one_col(spark, [None, "  ", "ZZ 99", "e1 6an", "SW1A 1AA", "N/A"], postcode_problem)
    assert got == ["null", "blank", "pattern", None, None, "pattern"]


def test_handle_from_url_keeps_only_the_expected_host(spark):
    links = [
        "https://twitter.com/SomeMember",
        "https://twitter.com/SomeMember/",
        "https://twitter.com/SomeMember?lang=en",
        "https://www.twitter.com/SomeMember",
        "http://twitter.com/SomeMember",
        "https://example.org/x",
        None,
    ]
    got = one_col(spark, links, handle_from_url)
    assert got == ["SomeMember", "", "SomeMember?lang=en", None, None, None, None]


PAGE = (
    "<html><body><div class='other'><a href='https://twitter.com/wrong'>x</a></div>"
    "<div class=\"col-sm-12 text-center mt-0\">"
    "<a href='https://a.example/1'>1</a> <a href='https://a.example/2'>2</a> "
    "<br><a href='https://a.example/3'>3</a> <a href='https://twitter.com/Member'>t</a>"
    "</div></body></html>"
)


def test_profile_link_counts_text_nodes_and_survives_unclosed_tags():
    # children: a, text, a, text, br, a, text, a  -> position 7 is the last link
    assert profile_link(PAGE) == "https://twitter.com/Member"
    assert profile_link(PAGE, position=4) is None  # the <br> has no href
    assert profile_link(PAGE, position=1) is None  # a text node
    assert profile_link(PAGE, position=8) is None  # too few children
    assert profile_link("<html><body>no profile block</body></html>") is None
    assert profile_link("") is None
    assert profile_link(None) is None
    assert profile_link("<div class='col-sm-12 text-center mt-0'><a href='u'") is None


def test_profile_link_udf_matches_the_python_rule(spark):
    from civicflow.functions.html import extract_profile_link

    pages = [PAGE, None, "<p>", PAGE.replace("Member", "Other")]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r[0] for r in df.select(extract_profile_link(F.col("html"))).collect()]
    assert got == [profile_link(p) for p in pages]


def test_use_percent_reads_every_digit(spark):
    got = one_col(spark, ["5%", "100%", "42%", "%", "abc", "7", None, "99999999999%"], use_percent)
    assert got == [5, 100, 42, None, None, None, None, None]


def test_band_thresholds(spark):
    got = one_col(spark, [0, 59, 60, 79, 80, 100, None], band, "int")
    assert got == ["ok", "ok", "warn", "warn", "critical", "critical", None]


def test_report_fields_missing_line_is_null(spark):
    report = "Filesystem Size Used Avail Use% Mounted\nudev 1G 0 1G 0% /dev\ntmpfs 1G 1M 1G 1% /run\n/dev/sda1   50G  30G  20G  60% /"
    df = spark.createDataFrame([(report,), ("only\none\nline",), (None,)], "r string")
    got = [r[0] for r in df.select(report_fields(F.col("r"))).collect()]
    assert got[0] == ["/dev/sda1", "50G", "30G", "20G", "60%", "/"]
    assert got[1] is None and got[2] is None


def test_job_title_rules(spark):
    df = spark.createDataFrame(
        [("Health Committee", "Chaired"), ("Health Committee", None), ("Minister", "Chaired"),
         ("health committee", None), (None, None)],
        "name string, info string",
    )
    got = [r[0] for r in df.select(job_title(F.col("name"), F.col("info"))).collect()]
    assert got == ["Chair of Health Committee", "Member of Health Committee", "Minister", "health committee", None]


def test_house_label_and_slug(spark):
    assert one_col(spark, [1, 2, None], house_label, "int") == ["Commons", "Lords", "Lords"]
    df = spark.createDataFrame([("Ann", "O'Neil"), (None, "Smith")], "f string, l string")
    assert [r[0] for r in df.select(profile_slug(F.col("f"), F.col("l"))).collect()] == ["Ann-O'Neil", None]


def test_whole_number_tolerates_dirty_numbers(spark):
    got = one_col(spark, ["1234", " 1234.0", "n/a", "", None, "12.5", "1e99"], whole_number)
    assert got == [1234, 1234, None, None, None, None, None]


def test_phrase_matching_is_whole_phrase_and_ignores_case(spark):
    texts = ["Electric Car!", "electric cars", "my (electric car)", "noelectric car", None]
    got = one_col(spark, texts, lambda c: mentions_phrase(c, ["electric car"]))
    assert got == [True, False, True, False, None]


def test_tokens_unescape_and_mentions(spark):
    assert one_col(spark, ["a &amp;amp; b"], unescape_amp) == ["a &amp; b"]
    toks = one_col(spark, ["The café's EV https://t.co/x — don't stop"], content_tokens)
    assert toks == [["café's", "ev", "x", "don't", "stop"]]
    assert one_col(spark, ["hi @Alice and e@mail é@name @bob_1!"], mentions) == [["alice", "bob_1"]]


def test_canonical_handle(spark):
    got = one_col(spark, [" @Some Member ", "@@x", " abc", None], canonical_handle)
    assert got == ["somemember", "@x", "abc", None]


def test_only_letters_digits_and_underscores_break_a_phrase(spark):
    texts = ["\u2764\ufe0felectric car", "électric car", "éelectric car", "electric car_", "electric car4", "(electric car)"]
    found = one_col(spark, texts, lambda c: mentions_phrase(c, ["electric car"]))
    assert found == [True, False, False, False, False, True]


def test_terms_are_counted_by_occurrence_and_by_post(spark):
    from civicflow.plans.posts import term_counts

    posts = spark.createDataFrame(
        [(1, "Bus bus the tram"), (2, "bus"), (3, "the"), (4, ""), (5, None)], "post_id bigint, text string"
    )
    assert {tuple(r) for r in term_counts(posts).collect()} == {("bus", 3, 2), ("tram", 1, 1)}
