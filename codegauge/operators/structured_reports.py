"""JSON and SARIF analyzer reports: findings, proof obligations, rule catalogs, totals.

A report is one row; its arrays are exploded with their 0-based index as
``ordinal``, so results keep report order without any global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.functions.jsonv import vget, vitems, vnumber, vnumber_overflows, vtext, vtrue, vtype
from codegauge.operators.report_lines import REPORT


def _fields(names: str) -> str:
    return f"struct<{', '.join(f'{n} variant' for n in names.split())}>"


JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
JSON_ROOT = "struct<filesScanned variant, newViolations variant, proofSummary variant, analysisConfiguration variant>"
# A string at the start of a list or after a comma that may itself read as an object.
QUOTED_OBJECT = r'[\[,]\s*"\s*[{\\]'
# Lists are read as the text of each element: one odd element then costs no other, and no size limit holds for a list.
FINDING = _fields("file line column ruleId message explanation evidence quality severity baseline")
OBLIGATION = _fields("file line column kind status method explanation imprecisionSource abstractState reasonCode "
                     "blockingExpression inlinePath")
RESULT = _fields("baselineState locations level ruleId message properties")
RULE = _fields("id shortDescription help")

JSON_FINDING_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "rule_id",
                        "message", "explanation", "evidence", "quality", "quality_severity", "baseline"]
OBLIGATION_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "kind", "outcome",
                      "method", "why", "imprecision", "evidence", "reason_code", "blocking_expression",
                      "inline_path"]
SARIF_FINDING_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "rule_id",
                         "message", "explanation", "evidence", "quality_severity", "rule_description",
                         "rule_help"]
SARIF_OBLIGATION_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "kind",
                            "outcome", "reason_code", "blocking_expression", "inline_path"]
DECLARED_COLUMNS = ["project_id", "report_id", "files", "violations", "obligations", "skipped_checks",
                    "error"]


def json_object_keys(content: Column) -> Column:
    """Top-level keys when ``content`` (after leading whitespace) is a JSON object, else NULL."""
    parsed = F.from_json(content, "map<string,string>", JSON_OPTIONS)
    starts = F.regexp_replace(content, r"^[\s\x00-\x20]+", "").startswith("{")
    return F.when(starts & parsed.isNotNull(), F.map_keys(parsed))


def _elements(text: Column, path: str) -> Column:
    """The texts of the elements of the list at ``path`` ('a.b'); NULL for an element that is a string.

    The text of a string element has lost its quotes, so ``"{}"`` would read as
    an object.  Where such a string may occur, the list is read once more with
    the type of each element.
    """
    def read(element: str) -> Column:
        schema = f"array<{element}>"
        for name in reversed(path.split(".")):
            schema = f"struct<{name} {schema}>"
        out = F.from_json(text, schema, JSON_OPTIONS)
        for name in path.split("."):
            out = out[name]
        return out

    texts = read("string")
    typed = F.when(text.rlike(QUOTED_OBJECT), read("variant"))
    return F.when(typed.isNull(), texts).otherwise(
        F.zip_with(texts, typed, lambda element, value: F.when(vtype(value) != "STRING", element)))


def _exploded(rows: DataFrame, items: Column, fields: str) -> DataFrame:
    """One row per element, with its 0-based ``ordinal``; of a repeated key the last value counts."""
    texts = rows.select(*REPORT, F.posexplode(items).alias("ordinal", "text"))
    return texts.select(*REPORT, "ordinal", F.to_variant_object(F.from_json("text", fields, JSON_OPTIONS)).alias("e"))


def _json_root(reports: DataFrame) -> DataFrame:
    return reports.select(*REPORT, F.from_json("content", JSON_ROOT, JSON_OPTIONS).alias("root"))


def json_report_findings(reports: DataFrame) -> DataFrame:
    """One row per element of ``findings`` of JSON reports (baselined rows kept)."""
    rows = _exploded(reports, _elements(F.col("content"), "findings"), FINDING)
    e = F.col("e")
    return rows.select(
        *REPORT, F.col("ordinal").cast("int").alias("ordinal"), vtext(e, "file").alias("file"),
        vnumber(e, "line").alias("line"), vnumber(e, "column").alias("column"),
        vtext(e, "ruleId").alias("rule_id"), vtext(e, "message").alias("message"),
        vtext(e, "explanation").alias("explanation"), vtext(e, "evidence").alias("evidence"),
        vtext(e, "quality").alias("quality"), vtext(e, "severity").alias("quality_severity"),
        vtrue(e, "baseline").alias("baseline"))


def json_report_obligations(reports: DataFrame) -> DataFrame:
    """One row per element of ``proofObligations`` of JSON reports (every outcome)."""
    rows = _exploded(reports, _elements(F.col("content"), "proofObligations"), OBLIGATION)
    e = F.col("e")
    return rows.select(
        *REPORT, F.col("ordinal").cast("int").alias("ordinal"), vtext(e, "file").alias("file"),
        vnumber(e, "line").alias("line"), vnumber(e, "column").alias("column"),
        vtext(e, "kind").alias("kind"), vtext(e, "status").alias("outcome"),
        vtext(e, "method").alias("method"), vtext(e, "explanation").alias("why"),
        vtext(e, "imprecisionSource").alias("imprecision"), vtext(e, "abstractState").alias("evidence"),
        vtext(e, "reasonCode").alias("reason_code"),
        vtext(e, "blockingExpression").alias("blocking_expression"),
        vtext(e, "inlinePath").alias("inline_path"))


def json_declared_counts(reports: DataFrame) -> DataFrame:
    r = F.col("root")
    leaves = {
        "files": vget(r.filesScanned, "$"),
        "violations": vget(r.newViolations, "$"),
        "obligations": vget(r.proofSummary, "$.total"),
        "skipped_checks": vget(r.analysisConfiguration, "$.skippedChecks"),
    }
    root = _json_root(reports)
    overflow = F.lit(False)
    for leaf in leaves.values():
        overflow = overflow | vnumber_overflows(leaf)
    return root.select(*REPORT, *[vnumber(v).alias(k) for k, v in leaves.items()],
                       F.when(overflow, F.lit("count out of range")).alias("error"))


def _first_run(reports: DataFrame) -> DataFrame:
    """The text of each report's first run, and whether it has one."""
    runs = _elements(F.col("content"), "runs")
    return reports.select(*REPORT, F.get(runs, F.lit(0)).alias("run"), F.coalesce(F.size(runs) > 0, F.lit(False)).alias("has_run"))


def sarif_rule_descriptions(reports: DataFrame) -> DataFrame:
    """One row per distinct rule id of the first run's catalog; the last duplicate wins."""
    rules = _exploded(_first_run(reports), _elements(F.col("run"), "tool.driver.rules"), RULE)
    r = F.col("e")
    entries = rules.select(*REPORT, F.col("ordinal").alias("i"), vtext(r, "id").alias("rule_id"),
                           vtext(vget(r, "$.shortDescription"), "text").alias("description"),
                           vtext(vget(r, "$.help"), "text").alias("help"))
    last = F.max_by(F.struct("description", "help"), "i")
    return (entries.groupBy(*REPORT, "rule_id").agg(last.alias("m"))
            .select(*REPORT, "rule_id", "m.description", "m.help"))


def percent_decode(uri: Column) -> Column:
    """URL-decode with '+' as a space; a malformed escape leaves the text as it was."""
    return F.coalesce(F.try_url_decode(uri), uri)


def sarif_report_findings(reports: DataFrame) -> DataFrame:
    """Results of the first run, without 'unchanged' (baselined) and location-less results."""
    results = _exploded(_first_run(reports), _elements(F.col("run"), "results"), RESULT)
    e = F.col("e")
    locations = vitems(vget(e, "$.locations"))
    kept = results.where((F.lower(vtext(e, "baselineState")) != "unchanged") & (F.size(locations) > 0))
    physical = vget(F.get(locations, F.lit(0)), "$.physicalLocation")
    region = vget(physical, "$.region")
    level = F.lower(vtext(e, "level"))
    severity = (F.when(level == "error", F.lit("High")).when(level == "warning", F.lit("Medium"))
                .when(level == "note", F.lit("Low")).otherwise(F.lit("")))
    findings = kept.select(
        *REPORT, F.col("ordinal").cast("int").alias("ordinal"),
        percent_decode(vtext(vget(physical, "$.artifactLocation"), "uri")).alias("file"),
        vnumber(region, "startLine").alias("line"), vnumber(region, "startColumn").alias("column"),
        vtext(e, "ruleId").alias("rule_id"), vtext(vget(e, "$.message"), "text").alias("message"),
        vtext(vget(e, "$.properties"), "explanation").alias("explanation"),
        vtext(vget(e, "$.properties"), "evidence").alias("evidence"),
        severity.alias("quality_severity"))
    catalog = sarif_rule_descriptions(reports)
    return (findings.join(catalog, [*REPORT, "rule_id"], "left")
            .select(*[c for c in SARIF_FINDING_COLUMNS if c not in ("rule_description", "rule_help")],
                    F.coalesce("description", F.lit("")).alias("rule_description"),
                    F.coalesce("help", F.lit("")).alias("rule_help")))


def sarif_baselined_counts(reports: DataFrame) -> DataFrame:
    """Per report: results of the first run marked 'unchanged' (with or without location)."""
    state = F.from_json("text", _fields("baselineState"), JSON_OPTIONS)
    results = _first_run(reports).select(*REPORT, F.explode_outer(_elements(F.col("run"), "results")).alias("text")).select(
        *REPORT, F.to_variant_object(state).alias("e"))
    return results.groupBy(*REPORT).agg(
        F.count_if(F.lower(vtext(F.col("e"), "baselineState")) == "unchanged").alias("baselined"))


def sarif_report_obligations(reports: DataFrame) -> DataFrame:
    """Proof obligations of the first run's properties; they carry no location."""
    rows = _exploded(_first_run(reports), _elements(F.col("run"), "properties.proofObligations"), OBLIGATION)
    e = F.col("e")
    return rows.select(
        *REPORT, F.col("ordinal").cast("int").alias("ordinal"), F.lit("").alias("file"),
        F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("column"),
        vtext(e, "kind").alias("kind"), vtext(e, "status").alias("outcome"),
        vtext(e, "reasonCode").alias("reason_code"),
        vtext(e, "blockingExpression").alias("blocking_expression"),
        vtext(e, "inlinePath").alias("inline_path"))


def sarif_declared_counts(reports: DataFrame) -> DataFrame:
    """SARIF declares only the obligation total: the size of the first run's array."""
    runs = _first_run(reports)
    obligations = _elements(F.col("run"), "properties.proofObligations")
    count = F.when(F.col("has_run"), F.when(obligations.isNotNull(), F.size(obligations)).otherwise(0))
    null_int = F.lit(None).cast("int")
    return runs.select(*REPORT, null_int.alias("files"), null_int.alias("violations"),
                       count.cast("int").alias("obligations"), null_int.alias("skipped_checks"),
                       F.lit(None).cast("string").alias("error"))
