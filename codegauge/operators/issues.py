"""Mapping of imported findings, proof obligations and CSV rows to issues.

Every imported issue carries attribute CONVENTIONAL and ten minutes of effort.
Impact HIGH, MEDIUM and LOW give severity CRITICAL, MAJOR and MINOR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codegauge.functions.text import is_blank, join_nonblank, not_blank

ISSUE_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "span", "rule_id",
                 "type", "severity", "quality", "impact", "attribute", "effort_min", "message"]
IMPORTED_EFFORT = 10
TOOL_LABELS = {"adacontrol": "AdaControl", "adalang": "AdaLang_Analyzer"}
TOOL_FALLBACK_RULES = {"adacontrol": "adacontrol", "adalang": "adalang_analyzer"}


def severity_of(impact: Column) -> Column:
    return (F.when(impact == "HIGH", F.lit("CRITICAL")).when(impact == "MEDIUM", F.lit("MAJOR"))
            .otherwise(F.lit("MINOR")))


def _slug(text: Column, allowed: str) -> Column:
    return F.regexp_replace(F.lower(text), f"[^{allowed}]+", "_")


def _issue(df: DataFrame, rule_id: Column, quality: Column, rule_type: Column, impact: Column,
           message: Column, span: Column) -> DataFrame:
    return df.select(
        "project_id", "report_id", "ordinal", "file", "line", "column", span.cast("int").alias("span"),
        rule_id.alias("rule_id"), rule_type.alias("type"), severity_of(impact).alias("severity"),
        quality.alias("quality"), impact.alias("impact"), F.lit("CONVENTIONAL").alias("attribute"),
        F.lit(IMPORTED_EFFORT).alias("effort_min"), message.alias("message"))


def finding_issues(findings: DataFrame) -> DataFrame:
    """Issues of accepted, unbaselined findings (console, JSON and SARIF)."""
    q = F.lower("quality")
    quality = (F.when(q == "security", F.lit("SECURITY")).when(q == "reliability", F.lit("RELIABILITY"))
               .otherwise(F.lit("MAINTAINABILITY")))
    rule_type = (F.when(q == "security", F.lit("VULNERABILITY")).when(q == "reliability", F.lit("BUG"))
                 .otherwise(F.lit("CODE_SMELL")))
    sev = F.lower("quality_severity")
    impact = (F.when(sev == "high", F.lit("HIGH"))
              .when((sev == "medium") | (F.lower("level") == "error"), F.lit("MEDIUM"))
              .otherwise(F.lit("LOW")))
    message = F.concat(F.col("message"), join_nonblank([
        (" — ", F.col("rule_description")), (" Advice: ", F.col("advice")),
        (" Why: ", F.col("explanation")), (" Evidence: ", F.col("evidence"))]))
    return _issue(findings, F.col("rule_id"), quality, rule_type, impact, message, F.col("span"))


def obligation_issues(obligations: DataFrame) -> DataFrame:
    """Reliability bugs of actionable proof obligations."""
    kind = _slug(F.col("kind"), "a-z0-9_.-")
    rule_id = F.concat(F.lit("proof-obligation:"), F.when(is_blank(kind), F.lit("unknown")).otherwise(kind))
    impact = F.when(F.lower("outcome") == "definite-error", F.lit("HIGH")).otherwise(F.lit("MEDIUM"))
    message = F.concat(
        F.lit("Proof obligation ["), F.col("kind"), F.lit("] "), F.col("outcome"),
        join_nonblank([(". Method: ", F.col("method")), (". Why: ", F.col("why")),
                       (". Evidence: ", F.col("evidence")), (". Imprecision: ", F.col("imprecision")),
                       (". Reason: ", F.col("reason_code")), (". Blocked at: ", F.col("blocking_expression")),
                       (". Inline path: ", F.col("inline_path"))]))
    return _issue(obligations, rule_id, F.lit("RELIABILITY"), F.lit("BUG"), impact, message, F.lit(1))


def csv_row_issues(rows: DataFrame) -> DataFrame:
    """Code smells of CSV report rows of either analyzer."""
    source = F.when(is_blank(F.col("rule")), F.col("key")).otherwise(
        F.concat(F.col("rule"), F.lit(":"), F.col("label")))
    slug = _slug(source, "a-z0-9_.:-")
    fallback = F.when(F.col("tool") == "adacontrol", F.lit(TOOL_FALLBACK_RULES["adacontrol"])).otherwise(
        F.lit(TOOL_FALLBACK_RULES["adalang"]))
    rule_id = F.when(is_blank(slug), fallback).otherwise(slug)
    impact = F.when(F.lower("key") == "error", F.lit("MEDIUM")).otherwise(F.lit("LOW"))
    label = F.when(F.col("tool") == "adacontrol", F.lit(TOOL_LABELS["adacontrol"])).otherwise(
        F.lit(TOOL_LABELS["adalang"]))
    message = F.concat(label, join_nonblank([(" ", F.col("key"))]),
                       F.when(not_blank(F.col("label")), F.concat(F.lit(" ["), F.col("label"), F.lit("]")))
                       .otherwise(F.lit("")),
                       join_nonblank([(" ", F.col("rule")), (": ", F.col("message"))]))
    keyed = rows.withColumn("ordinal", F.col("line_no"))
    return _issue(keyed, rule_id, F.lit("MAINTAINABILITY"), F.lit("CODE_SMELL"), impact, message, F.lit(1))
