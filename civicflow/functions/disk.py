"""Parsing of whitespace-aligned disk usage reports.

A report is a disk table: a header line, then one line per file system with
device, size, used, available, use% and mount point. The root file system is
normally on the fourth line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import WHITE_SPACE, trim_ws

ROOT_LINE = 4
WARN_PERCENT = 60
CRITICAL_PERCENT = 80
BAND_RANK = {"ok": 0, "warn": 1, "critical": 2}


def report_fields(report: Column, line: int = ROOT_LINE) -> Column:
    """Fields of line ``line`` (1-based) split on runs of white space; null when the line is missing."""
    text = F.try_element_at(F.split(report, "\n"), F.lit(line))
    trimmed = trim_ws(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{WHITE_SPACE}]+")
    )


def field(fields: Column, n: int) -> Column:
    return F.try_element_at(fields, F.lit(n))


def use_percent(text: Column) -> Column:
    """The integer of a ``digits%`` field (``'5%'`` is 5, ``'100%'`` is 100), else null."""
    return F.when(text.rlike(r"^[0-9]+%$"), F.regexp_extract(text, r"^([0-9]+)%$", 1).try_cast("int"))


def band(percent: Column, warn: int = WARN_PERCENT, critical: int = CRITICAL_PERCENT) -> Column:
    """Alert band of a use percentage: ok below ``warn``, warn below ``critical``, else critical."""
    return (
        F.when(percent >= critical, F.lit("critical"))
        .when(percent >= warn, F.lit("warn"))
        .when(percent.isNotNull(), F.lit("ok"))
    )


def band_rank(b: Column) -> Column:
    return F.when(b == "ok", 0).when(b == "warn", 1).when(b == "critical", 2)
