"""Constituency assignment from postcodes, kept as dated relationship history.

A contact is a constituent of the constituency its postcode lies in. A run
normalises every eligible postcode, looks it up in the postcode directory,
maps the directory's area code to the constituency contact, and then
reconciles the result with the active "constituent of" relationships: a
superseded constituency is closed (inactive, ended on the run date) and a
missing one is opened from the run date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import WHITE_SPACE, normalize_postcode, strip_ws, trim_ws
from civicflow.operators.ids import assign_ids
from civicflow.operators.relational import unseen_rows
from civicflow.session import run_dir, table
from civicflow.sources.snapshots import KeyState, SnapshotTable, read_report, write_report

RUN_DATE = date(2024, 2, 1)
CONSTITUENT_OF = 16
EXCLUDED_PREFIX = "SW1"
AS_OF = date(2020, 6, 30)

RELATIONSHIP_COLUMNS = [
    "id", "contact_id_a", "contact_id_b", "relationship_type_id", "start_date",
    "end_date", "is_active", "description", "is_permission_a_b",
    "is_permission_b_a", "case_id",
]
CHANGE_COLUMNS = RELATIONSHIP_COLUMNS[1:]

# A postcode is well formed when it is an outward code (one or two letters, a
# digit, an optional digit or letter) followed by an inward code (a digit and
# two letters).
POSTCODE_SHAPE = r"^[A-Z]{1,2}[0-9][0-9A-Z]?[0-9][A-Z]{2}$"


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def eligible_addresses(addresses: DataFrame, exclude_prefix: str = EXCLUDED_PREFIX) -> DataFrame:
    """Addresses whose raw postcode is set and does not start with ``exclude_prefix`` in any case.

    The test is on the raw value, before trimming, so ``' SW1A 1AA'`` stays
    eligible, and ``SW10`` to ``SW19`` are excluded along with ``SW1``.
    """
    pc = F.col("postal_code")
    return addresses.where(pc.isNotNull() & ~F.upper(pc).startswith(exclude_prefix.upper()))


def lookup_rows(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """``(pcd, entity_id)`` for every directory row whose area code belongs to a constituency.

    Area codes match exactly (no trimming, case-sensitive); null codes never
    match. Repeated codes fan out. The postcode is normalised like an address.
    """
    codes = areas.where(F.col("ons_code_7").isNotNull()).select("ons_code_7", "entity_id")
    return (
        directory.where(F.col("pcon").isNotNull())
        .join(codes, F.col("pcon") == F.col("ons_code_7"))
        .select(normalize_postcode("pcd").alias("pcd"), "entity_id")
    )


def build_postcode_lookup(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct postcode to constituency-contact lookup, saved for later runs."""
    return lookup_rows(directory, areas).distinct()


def assign_constituency(eligible: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(contact_id_a, contact_id_b, address_id)`` for each eligible address found in ``lookup``.

    A contact with several matching addresses, or a postcode with several
    constituency contacts, fans out to several rows.
    """
    addr = eligible.select(
        F.col("id").alias("address_id"),
        F.col("contact_id").alias("contact_id_a"),
        normalize_postcode("postal_code").alias("pcd"),
    )
    return addr.join(lookup, "pcd").select(
        "contact_id_a", F.col("entity_id").alias("contact_id_b"), "address_id"
    )


def active_relationships(
    relationships: DataFrame, eligible: DataFrame, type_id: int = CONSTITUENT_OF
) -> DataFrame:
    """Active relationships of ``type_id`` whose contact has an eligible address."""
    return relationships.where(
        (F.col("relationship_type_id") == type_id) & (F.col("is_active") == 1)
    ).join(
        eligible.select(F.col("contact_id").alias("contact_id_a")), "contact_id_a", "left_semi"
    )


def changed_assignments(assignments: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs of a new assignment and a current relationship of one contact with different constituencies."""
    new = assignments.select("contact_id_a", F.col("contact_id_b").alias("new_contact_id_b"))
    return new.join(current, "contact_id_a").where(
        F.col("new_contact_id_b") != F.col("contact_id_b")
    )


def close_and_open(changed: DataFrame, run_date: date = RUN_DATE, type_id: int = CONSTITUENT_OF) -> DataFrame:
    """Two rows per move: the old relationship closed on ``run_date``, the new one opened on it.

    The closed row keeps its start date and description; the opened row
    inherits the old row's description and end date.
    """
    d = F.lit(run_date)
    closed = _change_row(
        F.col("contact_id_b"), F.col("start_date"), d, 0, F.col("description"), type_id
    )
    opened = _change_row(
        F.col("new_contact_id_b"), d, F.col("end_date"), 1, F.col("description"), type_id
    )
    return changed.select("contact_id_a", F.inline(F.array(closed, opened)))


def first_assignments(
    assignments: DataFrame, current: DataFrame, run_date: date = RUN_DATE, type_id: int = CONSTITUENT_OF
) -> DataFrame:
    """A new active relationship from ``run_date`` for each assignment of a contact with none."""
    fresh = assignments.join(current.select("contact_id_a"), "contact_id_a", "left_anti")
    return _first_rows(fresh, run_date, type_id)


def _first_rows(fresh: DataFrame, run_date: date, type_id: int) -> DataFrame:
    row = _change_row(
        F.col("contact_id_b"), F.lit(run_date), F.lit(None).cast("date"), 1,
        F.lit(None).cast("string"), type_id,
    )
    return fresh.select("contact_id_a", F.inline(F.array(row)))


def pair_with_current(assignments: DataFrame, current: DataFrame) -> DataFrame:
    """Each assignment beside each current relationship of its contact, or beside nulls when it has none.

    One left join serves both kinds of change: a row with a current
    relationship to another constituency is a move (as in
    :func:`changed_assignments`), and a row with none is a first assignment
    (as in :func:`first_assignments`).
    """
    cur = current.select(
        "contact_id_a", F.col("contact_id_b").alias("_current_b"), "start_date", "end_date", "description"
    )
    return assignments.select("contact_id_a", "contact_id_b").join(cur, "contact_id_a", "left")


def _change_row(b: Column, start: Column, end: Column, active: int, desc: Column, type_id: int) -> Column:
    return F.struct(
        b.cast("bigint").alias("contact_id_b"),
        F.lit(type_id).cast("int").alias("relationship_type_id"),
        start.cast("date").alias("start_date"),
        end.cast("date").alias("end_date"),
        F.lit(active).cast("int").alias("is_active"),
        desc.cast("string").alias("description"),
        F.lit(0).cast("int").alias("is_permission_a_b"),
        F.lit(0).cast("int").alias("is_permission_b_a"),
        F.lit(None).cast("bigint").alias("case_id"),
    )


def constituency_changes(
    addresses: DataFrame,
    lookup: DataFrame,
    relationships: DataFrame,
    seen: DataFrame | None = None,
    run_date: date = RUN_DATE,
    type_id: int = CONSTITUENT_OF,
    exclude_prefix: str = EXCLUDED_PREFIX,
) -> DataFrame:
    """The relationship rows a run writes: closed and opened rows per move, and first assignments.

    ``lookup`` is :func:`lookup_rows` (or a saved :func:`build_postcode_lookup`).
    Contacts in ``seen`` are skipped. Repeated inputs repeat rows.
    """
    eligible = unseen_rows(
        eligible_addresses(addresses, exclude_prefix),
        None if seen is None else seen.select(F.col("contact_id")),
        "contact_id",
    )
    assignments = assign_constituency(eligible, lookup)
    current = active_relationships(relationships, eligible, type_id)
    paired = pair_with_current(assignments, current)
    changed = paired.where(
        F.col("_current_b").isNotNull() & (F.col("_current_b") != F.col("contact_id_b"))
    ).select(
        "contact_id_a", F.col("contact_id_b").alias("new_contact_id_b"), F.col("_current_b").alias("contact_id_b"),
        "start_date", "end_date", "description",
    )
    fresh = paired.where(F.col("_current_b").isNull()).select("contact_id_a", "contact_id_b")
    moved = close_and_open(changed, run_date, type_id)
    first = _first_rows(fresh, run_date, type_id)
    return moved.unionByName(first).select(*CHANGE_COLUMNS)


def apply_constituency_changes(
    relationships: DataFrame,
    assignments: DataFrame,
    run_date: date = RUN_DATE,
    type_id: int = CONSTITUENT_OF,
) -> DataFrame:
    """The relationship table after a run, with a ``change`` column.

    ``assignments`` holds ``(contact_id_a, contact_id_b)`` from
    :func:`assign_constituency`. An active row of ``type_id`` is closed in
    place when its contact has assignments but none to its constituency; a
    row is opened for each assigned constituency the contact has no active
    row for, with ids continuing densely after the largest existing id in
    ``(contact_id_a, contact_id_b)`` order. Everything else is unchanged.

    A contact's assigned constituencies are gathered into one set per
    contact; the set cannot outgrow the number of constituencies, however
    many addresses the contact has.
    """
    assigned = assignments.groupBy("contact_id_a").agg(
        F.collect_set("contact_id_b").alias("_assigned")
    )
    is_current = (F.col("relationship_type_id") == type_id) & (F.col("is_active") == 1)
    active = relationships.where(is_current).groupBy("contact_id_a").agg(
        F.collect_set("contact_id_b").alias("_active")
    )

    joined = relationships.join(assigned, "contact_id_a", "left")
    closing = is_current & F.col("_assigned").isNotNull() & ~F.array_contains(
        F.col("_assigned"), F.col("contact_id_b")
    )
    updated = joined.select(
        *[
            F.when(closing, F.lit(run_date)).otherwise(F.col(c)).alias(c) if c == "end_date"
            else F.when(closing, F.lit(0)).otherwise(F.col(c)).cast("int").alias(c) if c == "is_active"
            else F.col(c)
            for c in RELATIONSHIP_COLUMNS
        ],
        F.when(closing, "closed").otherwise("unchanged").alias("change"),
    )

    missing = assigned.join(active, "contact_id_a", "left").select(
        "contact_id_a",
        F.explode(
            F.array_except("_assigned", F.coalesce("_active", F.array().cast("array<bigint>")))
        ).alias("contact_id_b"),
    )
    max_id = relationships.agg(F.max("id")).first()[0] or 0
    opened = assign_ids(missing, ["contact_id_a", "contact_id_b"], start=max_id + 1).select(
        "id",
        "contact_id_a",
        "contact_id_b",
        F.lit(type_id).cast("int").alias("relationship_type_id"),
        F.lit(run_date).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(1).cast("int").alias("is_active"),
        F.lit(None).cast("string").alias("description"),
        F.lit(0).cast("int").alias("is_permission_a_b"),
        F.lit(0).cast("int").alias("is_permission_b_a"),
        F.lit(None).cast("bigint").alias("case_id"),
        F.lit("opened").alias("change"),
    )
    return updated.unionByName(opened)


def refresh_run(
    spark: SparkSession,
    addresses: DataFrame,
    relationships: DataFrame,
    lookup: DataFrame,
    root: str,
    run_date: date = RUN_DATE,
    type_id: int = CONSTITUENT_OF,
    batch_id: str = "0",
) -> tuple[str, dict]:
    """One complete, restartable constituency run writing into ``root``.

    Reads the current relationship snapshot under ``root`` (``relationships``
    before the first run), skips contacts recorded as seen, writes a report of
    rows closed, opened and unchanged, then the new table as a new snapshot
    version, and only then records the processed contacts as seen. A run that
    stopped in between is completed with the report it had written.
    Returns the snapshot folder and the report.
    """
    snapshots = SnapshotTable(spark, f"{root}/relationships")
    seen = KeyState(spark, f"{root}/seen_contacts", "contact_id bigint")
    if seen.has_batch(batch_id):
        return snapshots.current_path(), {}
    if snapshots.has_tag(batch_id):
        # An earlier attempt stopped after it had written the table and the report.
        seen.record(unseen_rows(eligible_addresses(addresses), seen.keys(), "contact_id").select("contact_id"), batch_id)
        return snapshots.current_path(), read_report(spark, root, f"refresh-{batch_id}")
    current = snapshots.read()
    base = relationships if current is None else current
    eligible = unseen_rows(eligible_addresses(addresses), seen.keys(), "contact_id")
    assignments = assign_constituency(eligible, lookup)
    refreshed = apply_constituency_changes(base, assignments, run_date, type_id).checkpoint(eager=True)
    counts = {r["change"]: r["count"] for r in refreshed.groupBy("change").count().collect()}
    report = {
        "batch_id": batch_id,
        "closed": counts.get("closed", 0),
        "opened": counts.get("opened", 0),
        "unchanged": counts.get("unchanged", 0),
    }
    write_report(spark, root, f"refresh-{batch_id}", report)
    path = snapshots.write(refreshed.select(*RELATIONSHIP_COLUMNS), tag=batch_id)
    seen.record(eligible.select("contact_id"), batch_id)
    return path, report


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _inputs(spark: SparkSession, tables: str):
    return (
        table(spark, tables, "addresses"),
        table(spark, tables, "relationships"),
        table(spark, tables, "postcode_directory"),
        table(spark, tables, "constituency_areas"),
    )


def postcode_constituency_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Postcode to constituency-contact lookup, saved as a table for later runs."""
    lookup = build_postcode_lookup(
        table(spark, tables, "postcode_directory"), table(spark, tables, "constituency_areas")
    )
    path = f"{run_dir(spark, 'postcode_constituency_lookup')}/lookup"
    lookup.write.parquet(path)
    return spark.read.parquet(path)


def constituency_change_set(spark: SparkSession, tables: str) -> DataFrame:
    """Relationship rows to write for contacts whose constituency changed or is new."""
    addresses, relationships, directory, areas = _inputs(spark, tables)
    return constituency_changes(addresses, lookup_rows(directory, areas), relationships)


def constituency_relationships_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The complete relationship table after one run, written as a new snapshot."""
    addresses, relationships, directory, areas = _inputs(spark, tables)
    root = run_dir(spark, "constituency_relationships_refresh")
    path, _ = refresh_run(spark, addresses, relationships, lookup_rows(directory, areas), root)
    return spark.read.parquet(path)


def refreshed_with_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The refreshed relationship table with its ``change`` column, without writing it."""
    addresses, relationships, directory, areas = _inputs(spark, tables)
    assignments = assign_constituency(eligible_addresses(addresses), lookup_rows(directory, areas))
    return apply_constituency_changes(relationships, assignments)


def constituency_run_audit(spark: SparkSession, tables: str) -> DataFrame:
    """One row of counts for a run: addresses considered and matched, change rows, rows closed, opened and kept."""
    addresses, relationships, directory, areas = _inputs(spark, tables)
    lookup = lookup_rows(directory, areas)
    eligible = eligible_addresses(addresses)
    assignments = assign_constituency(eligible, lookup)
    changes = constituency_changes(addresses, lookup, relationships)
    refreshed = apply_constituency_changes(relationships, assignments)

    tagged = (
        eligible.select(F.lit("eligible").alias("kind"), F.col("id").alias("k"), F.lit(None).alias("row"))
        .unionByName(assignments.select(F.lit("matched").alias("kind"), F.col("address_id").alias("k"), F.lit(None).alias("row")))
        .unionByName(changes.select(F.lit("change").alias("kind"), F.lit(None).cast("bigint").alias("k"),
                                    F.struct(*CHANGE_COLUMNS).alias("row")), allowMissingColumns=True)
        .unionByName(refreshed.select(F.col("change").alias("kind"), F.lit(None).cast("bigint").alias("k"),
                                      F.lit(None).alias("row")), allowMissingColumns=True)
    )

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.lit(1))).cast("bigint")

    return tagged.agg(
        n("eligible").alias("eligible"),
        F.count_distinct(F.when(F.col("kind") == "matched", F.col("k"))).cast("bigint").alias("matched"),
        n("change").alias("change_rows"),
        F.count_distinct(F.when(F.col("kind") == "change", F.col("row"))).cast("bigint").alias("distinct_change_rows"),
        n("closed").alias("closed"),
        n("opened").alias("opened"),
        n("unchanged").alias("unchanged"),
        (n("closed") + n("opened") + n("unchanged")).alias("total"),
    )


def constituency_move_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts moving between each pair of constituencies in a run, with both names."""
    refreshed = refreshed_with_changes(spark, tables)
    contacts = table(spark, tables, "contacts")
    closed = refreshed.where(F.col("change") == "closed").select("contact_id_a", F.col("contact_id_b").alias("from_id"))
    opened = refreshed.where(F.col("change") == "opened").select("contact_id_a", F.col("contact_id_b").alias("to_id"))
    flows = (
        closed.distinct().join(opened.distinct(), "contact_id_a")
        .groupBy("from_id", "to_id").agg(F.count_distinct("contact_id_a").cast("bigint").alias("contacts"))
    )
    names = contacts.select(F.col("id"), F.col("display_name"))
    from_names = names.select(F.col("id").alias("from_id"), F.col("display_name").alias("from_name"))
    to_names = names.select(F.col("id").alias("to_id"), F.col("display_name").alias("to_name"))
    return (
        flows.join(from_names, "from_id", "left").join(to_names, "to_id", "left")
        .select("from_id", "to_id", "from_name", "to_name", "contacts")
    )


def constituencies_as_of(relationships: DataFrame, as_of: date = AS_OF, type_id: int = CONSTITUENT_OF) -> DataFrame:
    """Constituencies in force for each contact on ``as_of``, with the number of rows saying so."""
    d = F.lit(as_of)
    start, end = F.col("start_date"), F.col("end_date")
    in_force = (
        (F.col("relationship_type_id") == type_id)
        & (start.isNull() | (start <= d))
        & ((end.isNull() & (F.col("is_active") == 1)) | (end > d))
    )
    return relationships.where(in_force).groupBy("contact_id_a", "contact_id_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def constituency_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Each contact's constituencies in force on 2020-06-30."""
    return constituencies_as_of(table(spark, tables, "relationships"))


def constituency_membership_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Live constituents and relationship rows per constituency contact."""
    rel = table(spark, tables, "relationships")
    contacts = table(spark, tables, "contacts")
    live = contacts.where(F.col("is_deleted") == 0).select(F.col("id").alias("contact_id_a"))
    members = rel.where(
        (F.col("relationship_type_id") == CONSTITUENT_OF) & (F.col("is_active") == 1)
    ).join(live, "contact_id_a", "left_semi")
    per_pair = members.groupBy("contact_id_b", "contact_id_a").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_pair.groupBy("contact_id_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("constituents"),
        F.sum("_n").cast("bigint").alias("rows"),
    )
    names = contacts.select(F.col("id").alias("contact_id_b"), F.col("display_name").alias("name"))
    return counts.join(names, "contact_id_b", "left").select("contact_id_b", "name", "constituents", "rows")


def postcode_status(directory: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per normalised directory postcode: whether any of its rows reaches a constituency."""
    codes = (
        areas.where(F.col("ons_code_7").isNotNull()).select("ons_code_7").distinct().withColumn("_hit", F.lit(True))
    )
    return (
        directory.join(codes, F.col("pcon") == F.col("ons_code_7"), "left")
        .groupBy(normalize_postcode("pcd").alias("pcd"))
        .agg(F.max(F.coalesce("_hit", F.lit(False))).alias("has_constituency"))
    )


def unassigned_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Live contacts with eligible addresses none of which matches a constituency, with the reason."""
    addresses, _, directory, areas = _inputs(spark, tables)
    live = table(spark, tables, "contacts").where(F.col("is_deleted") == 0).select(F.col("id").alias("contact_id"))
    eligible = eligible_addresses(addresses).join(live, "contact_id", "left_semi")
    status = postcode_status(directory, areas)
    rows = eligible.select("contact_id", normalize_postcode("postal_code").alias("pcd")).join(status, "pcd", "left")
    per_contact = rows.groupBy("contact_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_addresses"),
        F.max(F.coalesce("has_constituency", F.lit(False))).alias("_matched"),
        F.max(F.col("has_constituency").isNotNull()).alias("_known"),
        F.min(F.col("pcd") == "").alias("_all_empty"),
    )
    return per_contact.where(~F.col("_matched")).select(
        "contact_id",
        F.when(F.col("_all_empty"), "empty").when(~F.col("_known"), "unknown_postcode")
        .otherwise("no_constituency").alias("reason"),
        "n_addresses",
    )


def postcode_problem(postal_code: Column) -> Column:
    """Why a postcode is malformed (``'null'``, ``'blank'``, ``'pattern'``), or null when well formed."""
    norm = F.upper(strip_ws(trim_ws(postal_code)))
    return (
        F.when(postal_code.isNull(), "null")
        .when(norm == "", "blank")
        .when(~norm.rlike(POSTCODE_SHAPE), "pattern")
    )


def split_postcodes(addresses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(well_formed, quarantine)``: addresses passed on unchanged, and malformed ones with a reason."""
    tagged = addresses.withColumn("reason", postcode_problem(F.col("postal_code")))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("id", "contact_id", "postal_code", "reason")
    return good, bad


def address_postcode_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of malformed postcodes; well-formed addresses are written on for the next step."""
    good, bad = split_postcodes(table(spark, tables, "addresses"))
    root = run_dir(spark, "address_postcode_quarantine")
    bad.write.parquet(f"{root}/quarantine")
    good.write.parquet(f"{root}/addresses")
    return spark.read.parquet(f"{root}/quarantine")


def relationship_problems(relationships: DataFrame, contacts: DataFrame, type_id: int = CONSTITUENT_OF) -> DataFrame:
    """One row per (relationship id, problem) for constituent rows that break the history's invariants.

    Contacts are joined by sorting. Their ids take so little room in files that
    Spark would send all of them to every task, where they need far more memory.
    """
    rel = relationships.where(F.col("relationship_type_id") == type_id)
    active = F.col("is_active") == 1
    active_per_contact = rel.where(active).groupBy("contact_id_a").agg(F.count(F.lit(1)).alias("_n_active"))
    known_a = contacts.select(F.col("id").alias("contact_id_a"), F.lit(True).alias("_a_known"))
    known_b = contacts.select(
        F.col("id").alias("contact_id_b"), F.lit(True).alias("_b_known"), F.col("is_deleted").alias("_b_deleted")
    )
    joined = (
        rel.join(active_per_contact.hint("merge"), "contact_id_a", "left")
        .join(known_a.hint("merge"), "contact_id_a", "left")
        .join(known_b.hint("merge"), "contact_id_b", "left")
    )
    problems = F.array_compact(F.array(
        F.when(active & F.col("end_date").isNotNull(), F.lit("active_with_end")),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
        F.when(active & (F.col("_n_active") > 1), F.lit("duplicate_active")),
        F.when(F.col("_a_known").isNull() | F.col("_b_known").isNull(), F.lit("unknown_contact")),
        F.when(F.col("_b_deleted") == 1, F.lit("deleted_constituency")),
    ))
    return joined.select("id", F.explode(problems).alias("problem"), "contact_id_a")


def relationship_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Constituent relationship rows that break the history's invariants, one row per problem."""
    return relationship_problems(table(spark, tables, "relationships"), table(spark, tables, "contacts"))


def postcode_area(postal_code: Column) -> Column:
    """Leading ASCII letters of the trimmed, upper-cased postcode (empty when it starts otherwise)."""
    return F.regexp_extract(F.upper(trim_ws(postal_code)), r"^[A-Z]*", 0)


def postcode_coverage_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """Per postcode area: addresses, those in the directory, those reaching a constituency, contacts."""
    addresses, _, directory, areas = _inputs(spark, tables)
    status = postcode_status(directory, areas)
    rows = addresses.where(F.col("postal_code").isNotNull()).select(
        "contact_id",
        postcode_area(F.col("postal_code")).alias("area"),
        normalize_postcode("postal_code").alias("pcd"),
    ).join(status, "pcd", "left")
    return rows.groupBy("area").agg(
        F.count(F.lit(1)).cast("bigint").alias("addresses"),
        F.count(F.col("has_constituency")).cast("bigint").alias("known"),
        F.count(F.when(F.col("has_constituency"), F.lit(1))).cast("bigint").alias("matched"),
        F.count_distinct("contact_id").cast("bigint").alias("contacts"),
    )


__all__ = [n for n in dir() if not n.startswith("_")] + ["WHITE_SPACE"]
