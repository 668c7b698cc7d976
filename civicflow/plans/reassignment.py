"""Checks around a constituency run: what it would change, and whether past changes had a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import normalize_postcode
from civicflow.plans.constituencies import CONSTITUENT_OF, eligible_addresses, lookup_rows
from civicflow.session import table


def trial_run(addresses: DataFrame, relationships: DataFrame, present: DataFrame, coming: DataFrame) -> DataFrame:
    """``(contact_id_a, before, with_present, with_coming)``: each contact's constituencies in three states.

    These are those of today, and those after a run with the ``present`` or
    the ``coming`` postcode lookup. A run leaves contacts alone for whom it
    finds no constituency. All three are gathered in one grouping by contact;
    no list can outgrow the number of constituencies.
    """
    lookup = present.distinct().withColumn("state", F.lit("present")).unionByName(coming.distinct().withColumn("state", F.lit("coming")))
    by_state = lookup.groupBy("pcd", "state").agg(F.collect_set("entity_id").alias("ids"))
    homes = eligible_addresses(addresses).select(F.col("contact_id").alias("contact_id_a"), normalize_postcode("postal_code").alias("pcd")).distinct()
    assigned = homes.join(by_state, "pcd").select("contact_id_a", "state", F.explode("ids").alias("contact_id_b"))
    today = relationships.where((F.col("relationship_type_id") == CONSTITUENT_OF) & (F.col("is_active") == 1)).select(
        "contact_id_a", F.lit("before").alias("state"), "contact_id_b"
    )

    def ids(state: str) -> Column:
        return F.collect_set(F.when(F.col("state") == state, F.col("contact_id_b"))).alias(state)

    def after(state: str) -> Column:
        return F.when(F.size(state) > 0, F.col(state)).otherwise(F.col("before")).alias(f"with_{state}")

    states = today.unionByName(assigned).groupBy("contact_id_a").agg(*[ids(s) for s in ("before", "present", "coming")])
    return states.select("contact_id_a", "before", after("present"), after("coming"))


def reassignment_impact(states: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per constituency: its contacts before and after the coming release, and how many of the changes are due to it."""
    each = states.select("*", F.explode(F.array_union("before", "with_coming")).alias("contact_id_b"))
    before, present, coming = (F.array_contains(c, F.col("contact_id_b")) for c in ("before", "with_present", "with_coming"))
    counts = each.groupBy("contact_id_b").agg(*[F.count_if(c).alias(name) for name, c in {
        "contacts_before": before, "contacts_after": coming, "gained": coming & ~before, "lost": before & ~coming,
        "gained_by_release": coming & ~before & ~present, "lost_by_release": before & ~coming & present,
    }.items()])
    names = contacts.select(F.col("id").alias("contact_id_b"), F.col("display_name").alias("name"))
    return counts.join(names, "contact_id_b", "left").select(
        "contact_id_b", "name", "contacts_before", "contacts_after", "gained", "lost", "gained_by_release", "lost_by_release"
    )


def constituency_reassignment_impact(spark: SparkSession, tables: str) -> DataFrame:
    """What the next postcode directory release would change for each constituency. Nothing is written."""
    areas = table(spark, tables, "constituency_areas")
    present, coming = (lookup_rows(table(spark, tables, n), areas) for n in ("postcode_directory", "postcode_directory_next"))
    states = trial_run(table(spark, tables, "addresses"), table(spark, tables, "relationships"), present, coming)
    return reassignment_impact(states, table(spark, tables, "contacts"))


def evidence_of(relationships: DataFrame, addresses: DataFrame, directory: DataFrame, areas: DataFrame) -> DataFrame:
    """For each dated constituency relationship, how many of the contact's postcodes there were in use when it began."""
    opened = relationships.where((F.col("relationship_type_id") == CONSTITUENT_OF) & F.col("start_date").isNotNull()).select(
        "id", "contact_id_a", "contact_id_b", "start_date"
    )
    codes = areas.select(F.col("ons_code_7").alias("pcon"), F.col("entity_id").alias("contact_id_b")).distinct()
    places = directory.join(codes, "pcon").select("contact_id_b", normalize_postcode("pcd").alias("postcode"), "dointr", "doterm")
    homes = eligible_addresses(addresses).select(F.col("contact_id").alias("contact_id_a"), normalize_postcode("postal_code").alias("postcode")).distinct()
    month = F.date_format("start_date", "yyyyMM")
    begun, ended = F.col("dointr") <= month, F.coalesce(F.col("doterm") <= month, F.lit(False))
    reasons = opened.join(homes, "contact_id_a").join(places, ["contact_id_b", "postcode"]).groupBy("id").agg(
        F.count(F.lit(1)).alias("postcodes"), F.count_if(begun & ~ended).alias("in_use"), F.count_if(ended).alias("ended")
    )
    none = F.lit(0).cast("bigint")
    return opened.join(reasons, "id", "left").select(
        "id", "contact_id_a", "contact_id_b", "start_date", F.coalesce("postcodes", none).alias("postcodes"), F.coalesce("in_use", none).alias("in_use"),
        F.when(F.col("in_use") > 0, "in use").when(F.col("ended") > 0, "ended").when(F.col("postcodes") > 0, "not introduced")
        .otherwise("none").alias("evidence"),
    )


def constituency_evidence(spark: SparkSession, tables: str) -> DataFrame:
    """Constituency relationships with the evidence for them, to find those opened from ended or future postcodes."""
    return evidence_of(*[table(spark, tables, n) for n in ("relationships", "addresses", "postcode_directory", "constituency_areas")])
