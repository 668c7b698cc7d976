"""Members of the legislature: roster, directory, parties, contacts and job history.

The members API is landed as a table of responses ``(id, endpoint,
member_id, slug, status, fetched_at, body)``; a member may be fetched many
times, some fetches fail, and some bodies are truncated. Every job parses
bodies with a declared schema and takes, per member, the latest usable
response (latest ``fetched_at``, ties to the larger response id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from civicflow.functions.members import (
    house_label, is_member_sub_type, job_title, member_status, membership_status, whole_number,
)
from civicflow.operators.ids import assign_ids
from civicflow.operators.relational import latest_by
from civicflow.operators.series import utc_day, with_previous
from civicflow.session import run_dir, table

DIRECTORY_COLUMNS = [
    "member_id", "name_display", "name_list", "gender", "party_id", "party_name",
    "party_abbreviation", "house", "membership_from", "membership_end_date", "status",
]
JOB_COLUMNS = [
    "entity_id", "job_title_11", "start_date_12", "end_date_13", "employer_govt_dept_committee_etc_14",
]


# --------------------------------------------------------------------------
# Parsing landed responses
# --------------------------------------------------------------------------


def latest_response(parsed: DataFrame, key: str = "member_id") -> DataFrame:
    """Per ``key``, the response with the latest ``fetched_at``, ties to the larger id."""
    return latest_by(parsed.where(F.col(key).isNotNull()), [key], ["fetched_at", "id"])


def flatten_structs(df: DataFrame, sep: str = "") -> DataFrame:
    """Flatten nested objects into top-level columns named by their path joined with ``sep``.

    Arrays stay whole. Raises when two paths flatten to the same name.
    """
    exprs: list[Column] = []
    names: list[str] = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            name = sep.join(p.replace(".", "") for p in path)
            exprs.append(F.col(".".join(f"`{p}`" for p in path)).alias(name))
            names.append(name)

    walk(df.schema, [])
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"flattened column names collide: {sorted(dupes)}")
    return df.select(*exprs)


# --------------------------------------------------------------------------
# Roster
# --------------------------------------------------------------------------

def member_contacts(contacts: DataFrame, suffix_id: int | None = None) -> DataFrame:
    """Undeleted contacts of the member sub-type (and, when given, that name suffix)."""
    cond = (F.col("is_deleted") == 0) & is_member_sub_type(F.col("contact_sub_type"))
    if suffix_id is not None:
        cond = cond & (F.col("suffix_id") == suffix_id)
    return contacts.where(cond)


def active_roster_of(member_fields: DataFrame, contacts: DataFrame) -> DataFrame:
    """Member custom-field rows marked active whose contact is an undeleted member, API number made numeric."""
    members = member_contacts(contacts).select(F.col("id").alias("entity_id"))
    return (
        member_fields.where(member_status(F.col("active_or_former_member__64")) == "active")
        .join(members, "entity_id", "left_semi")
        .select("id", "entity_id", whole_number(F.col("parliament_api_number_68")).alias("api_number"))
    )


def roster_numbers(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("api_number").isNotNull()).select(F.col("api_number").alias("member_id")).distinct()


def link_to_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach the CRM ``entity_id`` of every roster row with the row's member number; unknown members drop."""
    links = roster.where(F.col("api_number").isNotNull()).select(
        F.col("api_number").alias("member_id"), "entity_id"
    )
    return rows.join(links, "member_id")


def active_roster(spark: SparkSession, tables: str) -> DataFrame:
    """Active CRM members with a numeric members-API number."""
    return active_roster_of(table(spark, tables, "member_fields"), table(spark, tables, "contacts"))


# --------------------------------------------------------------------------
# Member directory
# --------------------------------------------------------------------------

def member_columns(v: Column) -> list[Column]:
    """Flat member directory columns from a parsed member ``value``."""
    end = v["latestHouseMembership"]["membershipEndDate"]
    return [
        v["id"].alias("member_id"),
        v["nameDisplayAs"].alias("name_display"),
        v["nameListAs"].alias("name_list"),
        v["gender"].alias("gender"),
        v["latestParty"]["id"].alias("party_id"),
        v["latestParty"]["name"].alias("party_name"),
        v["latestParty"]["abbreviation"].alias("party_abbreviation"),
        house_label(v["latestHouseMembership"]["house"]).alias("house"),
        v["latestHouseMembership"]["membershipFrom"].alias("membership_from"),
        end.alias("membership_end_date"),
        membership_status(end).alias("status"),
    ]


# --------------------------------------------------------------------------
# Contact details
# --------------------------------------------------------------------------


# --------------------------------------------------------------------------
# Posts held and job history
# --------------------------------------------------------------------------


# --------------------------------------------------------------------------
# Validation and audits
# --------------------------------------------------------------------------

def member_field_problems(member_fields: DataFrame) -> DataFrame:
    """Member custom-field rows with an unusable API number or status, or a number held twice."""
    number = whole_number(F.col("parliament_api_number_68"))
    t = member_fields.withColumn("_number", number)
    held = t.where(F.col("_number").isNotNull()).groupBy("_number").agg(F.count(F.lit(1)).alias("_holders"))
    status = member_status(F.col("active_or_former_member__64"))
    problems = F.array_compact(F.array(
        F.when(F.col("_number").isNull(), F.lit("api_number")),
        F.when(status.isNull() | ~status.isin("active", "former"), F.lit("status")),
        F.when(F.col("_holders") > 1, F.lit("duplicate_number")),
    ))
    return t.join(held, "_number", "left").withColumn("_p", problems).where(F.size("_p") > 0).select(
        "id", "entity_id", "parliament_api_number_68", "active_or_former_member__64",
        F.array_join("_p", ",").alias("problems"),
    )


def member_fields_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Member custom-field rows sent to quarantine with their problems, written as a table."""
    path = f"{run_dir(spark, 'member_fields_quarantine')}/quarantine"
    member_field_problems(table(spark, tables, "member_fields")).write.parquet(path)
    return spark.read.parquet(path)


def roster_reconciliation(member_fields: DataFrame, contacts: DataFrame, members: DataFrame) -> DataFrame:
    """Disagreements between CRM member status and the members API."""
    live = contacts.where(F.col("is_deleted") == 0).select(F.col("id").alias("entity_id"))
    crm = member_fields.join(live, "entity_id", "left_semi").select(
        whole_number(F.col("parliament_api_number_68")).alias("member_id"),
        "entity_id",
        member_status(F.col("active_or_former_member__64")).alias("crm_status"),
    ).where(F.col("member_id").isNotNull())
    api = members.select("member_id", F.col("status").alias("api_status"))
    j = crm.join(api, "member_id", "full")
    issue = (
        F.when(F.col("entity_id").isNull() & (F.col("api_status") == "active"), "missing_in_crm")
        .when(F.col("entity_id").isNotNull() & F.col("api_status").isNull(), "not_fetched")
        .when((F.col("crm_status") == "active") & (F.col("api_status") == "former"), "crm_active_api_former")
        .when((F.col("crm_status") == "former") & (F.col("api_status") == "active"), "crm_former_api_active")
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "member_id", "entity_id", "issue", "crm_status", "api_status"
    ).distinct()


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Per endpoint: responses, keys fetched, keys with a success, keys only ever failed, keys retried."""
    key = F.when(F.col("endpoint") == "profile", F.col("slug")).otherwise(F.col("member_id").cast("string"))
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0)
    per_key = responses.where(key.isNotNull()).groupBy("endpoint", key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(ok).alias("_ok")
    ).groupBy("endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count(F.when(F.col("_ok"), F.lit(1))).cast("bigint").alias("ok_keys"),
        F.count(F.when(~F.col("_ok"), F.lit(1))).cast("bigint").alias("failed_keys"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).cast("bigint").alias("retried_keys"),
    )
    per_endpoint = responses.groupBy("endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"), F.max("fetched_at").alias("last_fetched_at")
    )
    zero = F.lit(0).cast("bigint")
    return per_endpoint.join(per_key, "endpoint", "left").select(
        "endpoint", "responses",
        F.coalesce("keys", zero).alias("keys"), F.coalesce("ok_keys", zero).alias("ok_keys"),
        F.coalesce("failed_keys", zero).alias("failed_keys"), F.coalesce("retried_keys", zero).alias("retried_keys"),
        "last_fetched_at",
    )


def response_fetch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit of landed web responses per endpoint."""
    return fetch_audit(table(spark, tables, "responses"))
