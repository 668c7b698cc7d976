"""Monitoring of social posts by tracked authors.

Posts are landed with repeats: the same post landed again later (new
``fetched_at``) or twice exactly. Every job counts each ``post_id`` once,
from its latest landing. Filters are applied to candidate rows first and
then checked against a narrow ``(post_id, latest fetched_at)`` table, so
the wide text column is shuffled only for rows that pass; this is exact
because a post passes exactly when its latest row does.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions.text import (
    STOP_WORDS, WATCHED_PHRASES, compact_handle, content_token_set, is_blank_handle, is_content_token,
    matched_phrases, mentions, mentions_phrase, tokens, unescape_amp,
)
from civicflow.operators.relational import latest_by
from civicflow.operators.series import utc_day
from civicflow.plans.warehouse import clean_handles, publish, warehouse_handles_snapshot
from civicflow.session import run_dir, shared_dir, table

MONITOR_SINCE = datetime(2022, 1, 1, tzinfo=timezone.utc)
SEARCH_SINCE = datetime(2023, 1, 1, tzinfo=timezone.utc)
SEARCH_PHRASES = ("range anxiety", "charge point")
POSTS_PER_AUTHOR = 301
CLOUD_TERMS = 200
HEAVY_SHARE = 0.001
MONITOR_COLUMNS = ["datetime", "tweetID", "text", "userName"]


def at_utc(ts: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    micros = int(ts.astimezone(timezone.utc).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def author_key(c: Column) -> Column:
    return F.lower(c)


def tracked_authors(handles: DataFrame) -> DataFrame:
    """Distinct lower-cased tracked handles ``(author)`` from a handle table.

    A handle counts when it is non-empty ignoring trailing blanks; its spaces
    are removed before comparing with post authors, ignoring case.
    """
    h = F.col("twitter_handle_9")
    return handles.where(~is_blank_handle(h)).select(author_key(compact_handle(h)).alias("author")).distinct()


def posts_by_handles(posts: DataFrame, handles: DataFrame) -> DataFrame:
    """Posts whose author is a tracked handle, compared ignoring case."""
    authors = tracked_authors(handles)
    return posts.join(authors, author_key(F.col("user_name")) == authors["author"], "left_semi")


def latest_keys(posts: DataFrame) -> DataFrame:
    """``(post_id, _latest, _first)``: each post's latest and earliest landing time."""
    return posts.groupBy("post_id").agg(
        F.max("fetched_at").alias("_latest"), F.min("fetched_at").alias("_first")
    )


def keep_latest(candidates: DataFrame, posts: DataFrame, keep_first: bool = False) -> DataFrame:
    """The candidate rows that are their post's latest landing, one per post.

    Rows equal in ``(post_id, fetched_at)`` are copies, so any one of them
    stands for the post. With ``keep_first`` the earliest landing time of the
    post is kept as ``first_fetched_at``.
    """
    keys = latest_keys(posts)
    kept = candidates.join(keys, "post_id").where(F.col("fetched_at") == F.col("_latest"))
    kept = kept.dropDuplicates(["post_id"])
    if keep_first:
        kept = kept.withColumnRenamed("_first", "first_fetched_at")
    else:
        kept = kept.drop("_first")
    return kept.drop("_latest")


def latest_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every post once, from its latest landing (one aggregation, no filter to apply first).

    With ``columns`` only those columns (and ``post_id``) are carried through
    the aggregation, so the shuffle holds no column the job does not use.
    """
    if columns is not None:
        keep = ["post_id"] + [c for c in columns if c != "post_id"]
        posts = posts.select(*dict.fromkeys(keep + ["fetched_at"]))
        return latest_by(posts, ["post_id"], ["fetched_at"]).select(*keep)
    return latest_by(posts, ["post_id"], ["fetched_at"])


def search_posts_of(posts: DataFrame, phrases: Sequence[str] = SEARCH_PHRASES,
                    since: datetime | None = SEARCH_SINCE) -> DataFrame:
    """Posts mentioning any of ``phrases`` as whole phrases, from ``since`` (inclusive), any author."""
    cond = mentions_phrase(F.col("text"), phrases)
    if since is not None:
        cond = cond & (F.col("posted_at") >= at_utc(since))
    found = keep_latest(posts.where(cond), posts)
    return found.select("posted_at", "post_id", "text", "user_name")


def search_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts from 2023 on mentioning 'range anxiety' or 'charge point'."""
    return search_posts_of(table(spark, tables, "posts"))


def cap_per_author(posts: DataFrame, n: int = POSTS_PER_AUTHOR) -> DataFrame:
    """The ``n`` newest posts of each author (ignoring case), ties to the larger post id.

    Written as ``row_number() <= n`` so Spark limits each author's rows
    inside every task before the shuffle; a prolific author sends at most
    ``n`` rows per task.
    """
    w = Window.partitionBy(author_key(F.col("user_name"))).orderBy(
        F.col("posted_at").desc(), F.col("post_id").desc()
    )
    return posts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def monitor_posts_of(posts: DataFrame, handles: DataFrame, phrases: Sequence[str] = WATCHED_PHRASES,
                     since: datetime = MONITOR_SINCE, per_author: int = POSTS_PER_AUTHOR) -> DataFrame:
    """Distinct matching posts by tracked authors since ``since``, newest ``per_author`` each, entities unescaped."""
    candidates = posts_by_handles(posts, handles).where(
        (F.col("posted_at") >= at_utc(since)) & mentions_phrase(F.col("text"), phrases)
    )
    kept = cap_per_author(keep_latest(candidates, posts), per_author)
    return kept.select(
        F.col("posted_at").alias("datetime"), F.col("post_id").alias("tweetID"),
        unescape_amp(F.col("text")).alias("text"), F.col("user_name").alias("userName"),
    )


def posts_by_tracked_authors(spark: SparkSession, tables: str) -> DataFrame:
    """Every post of a tracked author once, from its latest landing, all columns."""
    posts = table(spark, tables, "posts")
    found = keep_latest(posts_by_handles(posts, table(spark, tables, "social_media")), posts)
    return found.select("post_id", "posted_at", "user_name", "text", "lang", "fetched_at")


def term_counts(texts: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``(term, n, posts)`` over rows ``(post_id, text)``, one per post: occurrences and posts using each term.

    Every text gives its words once with repeats and once without, and both
    are counted in one aggregation by term. Each task combines its words
    first, so the shuffle holds one row per term and task.
    """
    listed = texts.select(tokens(F.col("text")).alias("words"))
    both = listed.select(F.inline(F.array(
        F.struct(F.col("words"), F.lit(1).alias("_n"), F.lit(0).alias("_posts")),
        F.struct(F.array_distinct("words").alias("words"), F.lit(0).alias("_n"), F.lit(1).alias("_posts")),
    )))
    terms = both.select(F.explode("words").alias("term"), "_n", "_posts")
    return terms.where(is_content_token(F.col("term"), stop_words)).groupBy("term").agg(
        F.sum("_n").cast("bigint").alias("n"), F.sum("_posts").cast("bigint").alias("posts")
    )


def term_frequencies(posts: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Word frequencies over every distinct landed post."""
    return term_counts(latest_posts(posts, ["text"]), stop_words)


def post_term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Word frequencies over every distinct post, with the number of posts using each word."""
    return term_frequencies(table(spark, tables, "posts"))


def top_terms(freqs: DataFrame, k: int = CLOUD_TERMS) -> DataFrame:
    """The ``k`` most frequent terms (ties by term) with weights relative to the most frequent."""
    top = freqs.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    return top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy())).select("term", "n", "weight")


def post_word_cloud_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The 200 most frequent words of the monitored posts with relative weights."""
    posts = table(spark, tables, "posts")
    monitored = monitor_posts_of(posts, clean_handles(table(spark, tables, "social_media")))
    counts = term_counts(monitored.select(F.col("tweetID").alias("post_id"), "text"))
    return top_terms(counts)


def heavy_terms(posts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Terms making up at least ``share`` of all word occurrences, with their counts.

    Counts are exact (combined per task before shuffling), which is within
    any error an approximate sketch would be allowed.
    """
    shared_dir(posts.sparkSession)
    counts = term_frequencies(posts).select("term", "n").checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    ratio = Fraction(share).limit_denominator(10**9)
    heavy = F.col("n") * F.lit(ratio.denominator) >= F.lit(ratio.numerator * total)
    return counts.where(heavy).select("term", F.col("n").alias("n_est"))


def approx_heavy_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Words making up at least 0.1% of all word occurrences."""
    return heavy_terms(table(spark, tables, "posts"))


def distinct_authors_daily(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct authors (HyperLogLog++, mergeable across tasks) and exact rows."""
    return posts.groupBy(utc_day(F.col("posted_at")).alias("day")).agg(
        F.approx_count_distinct(author_key(F.col("user_name")), rsd).cast("bigint").alias("authors"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_distinct_authors_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate number of distinct authors posting each day."""
    return distinct_authors_daily(table(spark, tables, "posts"))


def keyword_matrix(posts: DataFrame, handles: DataFrame, phrases: Sequence[str] = WATCHED_PHRASES,
                   since: datetime = MONITOR_SINCE) -> DataFrame:
    """Per tracked author and phrase: matching posts, first and last posting time; no cap."""
    candidates = posts_by_handles(posts, handles).where(
        (F.col("posted_at") >= at_utc(since)) & mentions_phrase(F.col("text"), phrases)
    )
    kept = keep_latest(candidates, posts)
    exploded = kept.select(
        author_key(F.col("user_name")).alias("author"), "post_id", "posted_at",
        F.explode(matched_phrases(F.col("text"), phrases)).alias("phrase"),
    )
    return exploded.groupBy("author", "phrase").agg(
        F.count_distinct("post_id").cast("bigint").alias("posts"),
        F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"),
    )


def author_keyword_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """How many posts each tracked author wrote per watched phrase, without the cap."""
    return keyword_matrix(table(spark, tables, "posts"), table(spark, tables, "social_media"))


def mention_counts(posts: DataFrame, handles: DataFrame) -> DataFrame:
    """Per (author, mentioned tracked handle): posts with at least one such mention."""
    kept = keep_latest(posts.where(F.col("text").contains("@")), posts)
    tracked = tracked_authors(handles).select(F.col("author").alias("mentioned"))
    pairs = kept.select(
        author_key(F.col("user_name")).alias("author"), "post_id",
        F.explode(F.array_distinct(mentions(F.col("text")))).alias("mentioned"),
    ).join(tracked, "mentioned", "left_semi")
    return pairs.groupBy("author", "mentioned").agg(F.count_distinct("post_id").cast("bigint").alias("posts"))


def author_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Who mentions whom: posts in which an author mentions a tracked handle."""
    return mention_counts(table(spark, tables, "posts"), table(spark, tables, "social_media"))


def author_activity(posts: DataFrame, handles: DataFrame, phrases: Sequence[str] = WATCHED_PHRASES) -> DataFrame:
    """Monthly posts, matching posts and worst landing delay of every tracked author."""
    kept = keep_latest(posts_by_handles(posts, handles), posts, keep_first=True)
    month = F.trunc(utc_day(F.col("posted_at")), "month")
    delay = F.floor((F.unix_micros("first_fetched_at") - F.unix_micros("posted_at")) / F.lit(3_600_000_000))
    return kept.groupBy(author_key(F.col("user_name")).alias("author"), month.alias("month")).agg(
        F.count_distinct("post_id").cast("bigint").alias("posts"),
        F.count_distinct(F.when(mentions_phrase(F.col("text"), phrases), F.col("post_id"))).cast("bigint").alias("matching"),
        F.max(delay).cast("bigint").alias("max_delay_hours"),
    )


def tracked_author_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly posting activity of every tracked author."""
    return author_activity(table(spark, tables, "posts"), table(spark, tables, "social_media"))


def constituency_activity(posts: DataFrame, social: DataFrame, relationships: DataFrame, contacts: DataFrame,
                          phrases: Sequence[str] = WATCHED_PHRASES, since: datetime = MONITOR_SINCE) -> DataFrame:
    """Watched-phrase posts by tracked authors per constituency their CRM contacts belong to."""
    h = compact_handle(F.col("twitter_handle_9"))
    owners = social.where(F.col("twitter_handle_9").isNotNull() & (h != "")).select(
        author_key(h).alias("author"), "entity_id"
    ).distinct()
    candidates = posts.where(
        (F.col("posted_at") >= at_utc(since)) & mentions_phrase(F.col("text"), phrases)
    ).join(owners.select("author").distinct(), author_key(F.col("user_name")) == F.col("author"), "left_semi")
    kept = keep_latest(candidates, posts).select("post_id", author_key(F.col("user_name")).alias("author"))
    places = relationships.where(
        (F.col("relationship_type_id") == 16) & (F.col("is_active") == 1)
    ).select(F.col("contact_id_a").alias("entity_id"), "contact_id_b").distinct()
    attributed = kept.join(owners, "author").join(places, "entity_id")
    counts = attributed.groupBy("contact_id_b").agg(
        F.count_distinct("post_id").cast("bigint").alias("posts"),
        F.count_distinct("author").cast("bigint").alias("authors"),
    )
    names = contacts.select(F.col("id").alias("contact_id_b"), F.col("display_name").alias("name"))
    return counts.join(names, "contact_id_b", "left").select("contact_id_b", "name", "posts", "authors")


def constituency_post_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Watched-phrase posts by tracked authors, attributed to their constituencies."""
    return constituency_activity(
        table(spark, tables, "posts"), table(spark, tables, "social_media"),
        table(spark, tables, "relationships"), table(spark, tables, "contacts"),
    )


def duplicate_audit(posts: DataFrame) -> DataFrame:
    """Per author as stored: landed rows, distinct rows and distinct posts.

    Rows of an author that are equal in ``(post_id, fetched_at)`` are copies, so the texts needn't be compared.
    """
    per_row = posts.groupBy("user_name", "post_id", "fetched_at").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("user_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("post_id").cast("bigint").alias("distinct_posts"),
    )


def post_duplicate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per author: exact repeats and repeated landings of the same post."""
    return duplicate_audit(table(spark, tables, "posts"))
