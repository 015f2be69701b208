"""Rule profiles and the built-in rules (ADA001-ADA011).

``effective_rules`` resolves which catalog rules apply to each project and the
limit each one uses.  Each rule is stated once, as what it finds in one row: a
line, a token, a construct or a file.  ``violations`` tries any number of rules
on the same rows in one pass and returns project_id, path, rule_id, line,
start_offset, end_offset (UTF-16 units).
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.functions.numbers import checked_int
from codegauge.functions.text import utf16_length
from codegauge.joins import bounded_broadcast
from codegauge.operators.lines import measured_lines

LONG_LINE = "ADA001"
TAB = "ADA002"
TRAILING_WHITESPACE = "ADA003"
TODO_COMMENT = "ADA004"
GOTO = "ADA005"
SUPPRESS_PRAGMA = "ADA006"
SWALLOWED_EXCEPTION = "ADA007"
PACKAGE_USE = "ADA008"
LONG_FILE = "ADA009"
COMPLEX_FILE = "ADA010"
ADDRESS_ATTRIBUTE = "ADA011"


def effective_rules(projects: DataFrame, catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """project_id, rule_id, maximum: the rules in force for every project.

    A project without override rows uses every default-active catalog rule.  A
    project with override rows activates exactly the listed rules that exist in
    the catalog.  ``maximum`` applies to rules whose catalog parameters define
    one: a valid 32-bit override value wins, anything else falls back to the
    catalog default.
    """
    # The catalog is a fixed table of built-in rules; broadcasting it is safe.
    rules = F.broadcast(catalog.select(
        "rule_id", "default_active",
        F.map_contains_key("default_params", F.lit("maximum")).alias("has_maximum"),
        F.col("default_params")["maximum"].try_cast("int").alias("default_maximum")))
    project_ids = projects.select("project_id")
    profile = (overrides
               .groupBy("project_id", "rule_id")
               .agg(F.any_value("params").alias("params"))
               .join(bounded_broadcast(project_ids), "project_id", "left_semi"))
    listed = profile.join(rules, "rule_id").select(
        "project_id", "rule_id",
        F.when(F.col("has_maximum"),
               F.coalesce(checked_int(F.col("params")["maximum"]), F.col("default_maximum")))
        .alias("maximum"))
    default_ids = catalog.where("default_active").select(F.collect_list("rule_id")).scalar()
    without_profile = project_ids.join(profile.select("project_id").distinct(), "project_id", "left_anti")
    defaults = (without_profile
                .select("project_id", F.explode(default_ids).alias("rule_id"))
                .join(rules, "rule_id")
                .select("project_id", "rule_id",
                        F.when(F.col("has_maximum"), F.col("default_maximum")).alias("maximum")))
    return listed.unionByName(defaults)


CATALOG_VALUES = ["rule_type", "severity", "quality", "impact", "attribute", "effort_min", "default_active"]


def edited_catalog(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """The catalog with each value's newest edit, and ``catalog_version``, the newest version per rule.

    An edit leaves a value alone where it holds NULL.  A new default limit
    counts only for rules that have one; edits of unknown rules are ignored.
    """
    def newest(name):
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("version"))).alias(f"new_{name}")

    changes = edits.groupBy("rule_id").agg(*[newest(c) for c in [*CATALOG_VALUES, "maximum"]],
                                           F.max("version").alias("catalog_version"))
    params = F.transform_values("default_params", lambda key, value: F.when(
        (key == "maximum") & F.col("new_maximum").isNotNull(), F.col("new_maximum").cast("string")).otherwise(value))
    return (catalog.join(changes, "rule_id", "left")
            .withColumns({c: F.coalesce(f"new_{c}", c) for c in CATALOG_VALUES})
            .withColumns({"default_params": params, "catalog_version": F.coalesce("catalog_version", F.lit(0))})
            .select(*catalog.columns, "catalog_version"))


class Rule(NamedTuple):
    when: Column   # whether a row has what the rule looks for
    found: Column  # what and where


def _found(rule_id: str, when: Column, line="line", start="start_offset", end="end_offset", measured=None) -> Rule:
    """``rule_id`` finds something in the rows in which ``when`` holds.

    A rule with a limit also gives what it ``measured``.  A NULL line then
    stands for the line after the limit, a NULL start for the limit.
    """
    number = lambda x: (F.col(x) if isinstance(x, str) else F.lit(x)).cast("int")
    return Rule(when, F.struct(F.lit(rule_id).alias("rule_id"), number(line).alias("line"), number(start).alias("start_offset"),
                               number(end).alias("end_offset"), number(measured).alias("measured")))


def line_rules() -> dict[str, Rule]:
    """Rules on a line's width, first tab and trailing blanks."""
    return {
        # Lines within the smallest limit in force are out before any project's own limit is looked up.
        LONG_LINE: _found(LONG_LINE, F.col("width") > F.col("least_limit"), start=None, end="width", measured="width"),
        TAB: _found(TAB, F.col("tab_at").isNotNull(), start="tab_at", end=F.col("tab_at") + 1),
        TRAILING_WHITESPACE: _found(TRAILING_WHITESPACE, F.col("tail_at").isNotNull(), start="tail_at", end="width"),
    }


def comment_rules() -> dict[str, Rule]:
    """The first whole-word TODO or FIXME (any case) of a comment."""
    marker = r"(?is)^(.*?)(?<![A-Za-z0-9_])(todo|fixme)(?![A-Za-z0-9_])"
    start = F.col("start_offset") + utf16_length(F.regexp_extract("text", marker, 1))
    end = start + F.length(F.regexp_extract("text", marker, 2))
    return {TODO_COMMENT: _found(TODO_COMMENT, (F.col("kind") == "comment") & F.col("text").rlike(marker), start=start, end=end)}


def construct_rules(construct: str = "") -> dict[str, Rule]:
    """Rules on constructs, whose fields are columns or those of the struct named ``construct``."""
    at = f"{construct}." if construct else ""
    kind, name = F.col(f"{at}kind"), F.col(f"{at}name")
    found = lambda rule_id, when: _found(rule_id, when, f"{at}line", f"{at}start_offset", f"{at}end_offset")
    return {
        GOTO: found(GOTO, kind == "goto"),
        SUPPRESS_PRAGMA: found(SUPPRESS_PRAGMA, (kind == "pragma") & (name == "suppress")),
        PACKAGE_USE: found(PACKAGE_USE, kind == "use_package"),
        ADDRESS_ATTRIBUTE: found(ADDRESS_ATTRIBUTE, (kind == "attribute") & (name == "address")),
    }


def handler_rules() -> dict[str, Rule]:
    """Handlers choosing ``others`` whose own statements hold a null statement."""
    return {SWALLOWED_EXCEPTION: _found(SWALLOWED_EXCEPTION, (F.col("kind") == "handler") & F.col("has_others") & F.col("has_null"))}


def file_rules() -> dict[str, Rule]:
    """Files whose last code or comment line, or whose complexity, lies beyond the limit; the latter at the first line of code."""
    return {LONG_FILE: _found(LONG_FILE, F.lit(True), line=None, start=0, end=1, measured="lines"),
            COMPLEX_FILE: _found(COMPLEX_FILE, F.lit(True), line="first_code_line", start=0, end=1, measured="complexity")}


def violations(rows: DataFrame, active: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """What ``rules`` find in ``rows``, in one pass, where a rule is active and beyond its limit."""
    if LONG_LINE in rules:
        least = active.where(F.col("rule_id") == LONG_LINE).select(F.min("maximum")).scalar()
        rows = rows.withColumn("least_limit", least)
    # Few rows have anything to find, and only these are worth an array.
    some = rows.where(reduce(or_, [F.coalesce(r.when, F.lit(False)) for r in rules.values()]))
    found = some.select("project_id", "path", F.explode(F.array_compact(F.array(*[F.when(r.when, r.found) for r in rules.values()]))).alias("v"))
    limit = F.col("maximum")
    return (found.select("project_id", "path", "v.*")
            .join(bounded_broadcast(active.select("project_id", "rule_id", "maximum")), ["project_id", "rule_id"])
            .where(F.col("measured").isNull() | (F.col("measured") > limit))
            .select("project_id", "path", "rule_id", F.coalesce("line", limit + 1).alias("line"),
                    F.coalesce("start_offset", limit).alias("start_offset"), "end_offset"))


def line_violations(lines: DataFrame, active: DataFrame, *rule_ids: str) -> DataFrame:
    """ADA001 to ADA003, or those of ``rule_ids``, on lines with their text."""
    rules = line_rules()
    return violations(measured_lines(lines), active, {r: rules[r] for r in rule_ids or rules})
