"""The CRM's constituents and members beside the members API: who represents whom, and who still sits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.members import whole_number
from civicflow.plans.constituencies import CONSTITUENT_OF
from civicflow.plans.members import latest_response, member_columns, member_records, usable_member_responses
from civicflow.session import run_dir, table
from civicflow.sources.snapshots import SnapshotTable, write_report


def sitting_members(seats: DataFrame, responses: DataFrame) -> DataFrame:
    """``(contact_id_b, member)`` for each constituency with an active member of the lower house: the latest to take the seat."""
    membership = F.col("value.latestHouseMembership")
    members = latest_response(usable_member_responses(responses)).select(
        *member_columns(F.col("value")), membership["membershipFromId"].alias("seat"), membership["membershipStartDate"].alias("since")
    ).where("status = 'active' AND house = 'Commons'")
    numbers = seats.select(F.col("entity_id").alias("contact_id_b"), whole_number(F.col("seat_number_12")).alias("seat"))
    return numbers.join(members, "seat").groupBy("contact_id_b").agg(
        F.max_by(F.struct("member_id", "name_display", "party_name"), F.struct("since", -F.col("member_id"))).alias("member")
    )


def representatives_of(relationships: DataFrame, contacts: DataFrame, seats: DataFrame, responses: DataFrame) -> DataFrame:
    """Every live constituent and constituency, with the member who sits for it; nulls where nobody does."""
    current = relationships.where((F.col("relationship_type_id") == CONSTITUENT_OF) & (F.col("is_active") == 1))
    constituents = contacts.where("is_deleted = 0").groupBy(F.col("id").alias("contact_id_a")).agg(
        F.min("display_name").alias("contact_name")
    )
    places = contacts.groupBy(F.col("id").alias("contact_id_b")).agg(F.min("display_name").alias("constituency_name"))
    return (
        current.select("contact_id_a", "contact_id_b").distinct().join(constituents, "contact_id_a")
        .join(places, "contact_id_b", "left").join(sitting_members(seats, responses), "contact_id_b", "left")
        .select(
            "contact_id_a", "contact_id_b", "contact_name", "constituency_name", "member.member_id",
            F.col("member.name_display").alias("member_name"), "member.party_name",
        )
    )


def contact_representatives(spark: SparkSession, tables: str) -> DataFrame:
    """Every constituent with their member, for mailings that ask contacts to write to their representative."""
    return representatives_of(*(table(spark, tables, n) for n in ("relationships", "contacts", "constituency_seats", "responses")))


def refreshed_member_fields(fields: DataFrame, responses: DataFrame) -> DataFrame:
    """Member fields with the status that the members API gives, and whether it changed; unknown members keep theirs."""
    status = F.col("active_or_former_member__64")
    known = member_records(responses).groupBy(F.col("member_id").alias("_number")).agg(F.initcap(F.min("status")).alias("_status"))
    return fields.withColumn("_number", whole_number(F.col("parliament_api_number_68"))).join(known, "_number", "left").select(
        "id", "entity_id", "parliament_api_number_68", F.coalesce("_status", status).alias("active_or_former_member__64"),
        (~F.coalesce("_status", status).eqNullSafe(status)).alias("changed"),
    )


def member_fields_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Member fields in line with the members API, written as a new snapshot with a report of rows changed and unchanged."""
    root = run_dir(spark, "member_fields_refresh")
    fields = refreshed_member_fields(table(spark, tables, "member_fields"), table(spark, tables, "responses"))
    written = spark.read.parquet(SnapshotTable(spark, f"{root}/member_fields").write(fields))
    counts = written.agg(F.count_if("changed").alias("changed"), F.count_if(~F.col("changed")).alias("unchanged"))
    write_report(spark, root, "refresh", counts.first().asDict())
    return written
