"""Column rules for member records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import trim_ws

MEMBER_SUB_TYPE = "Member_of_UK_Parliament"
MEMBER_SUFFIX_ID = 9


def whole_number(c: Column) -> Column:
    """The integer a text holds once trimmed (``'1234.0'`` gives 1234), else null.

    Empty, ``'n/a'``, fractional and out-of-range values give null rather
    than failing the job.
    """
    d = trim_ws(c).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def member_status(c: Column) -> Column:
    """``active`` / ``former`` / other text, from a status trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def is_member_sub_type(c: Column, sub_type: str = MEMBER_SUB_TYPE) -> Column:
    """Sub-type equal to ``sub_type`` ignoring case and trailing blanks."""
    return F.lower(F.rtrim(c)) == sub_type.lower()


def house_label(c: Column) -> Column:
    """1 is the Commons; anything else, null included, is the Lords."""
    return F.when(c == 1, F.lit("Commons")).otherwise(F.lit("Lords"))


def membership_status(end_date: Column) -> Column:
    """``active`` while a membership has no end date, otherwise ``former``."""
    return F.when(end_date.isNull(), F.lit("active")).otherwise(F.lit("former"))


def job_title(name: Column, info: Column) -> Column:
    """Title of a post held.

    A name containing ``Committee`` (case-sensitive) is prefixed ``Member of``;
    then, for a chaired post, every ``Member of `` becomes ``Chair of ``.
    """
    titled = F.when(name.contains("Committee"), F.concat(F.lit("Member of "), name)).otherwise(name)
    return F.when(info == "Chaired", F.replace(titled, F.lit("Member of "), F.lit("Chair of "))).otherwise(titled)


def profile_slug(first: Column, last: Column) -> Column:
    """Key of a member's profile page: first and last name joined by a hyphen, as stored.

    ``concat`` keeps a null name null, where ``concat_ws`` would hide it.
    """
    return F.concat(first, F.lit("-"), last)
