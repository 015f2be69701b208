"""Console-text analyzer logs: multi-line findings, proof obligations, declared totals.

A log is exploded into numbered lines.  A running count of header lines over
each report gives every line its block; details are then aggregated per block
with "last value wins" (``max_by`` on the line number).  The source excerpt
and caret width follow the log's reading order and are found with windows
inside the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codegauge.functions.numbers import checked_int
from codegauge.functions.text import ctl_trim
from codegauge.operators.report_lines import LINE_BREAK, REPORT, indent, is_number, once, report_lines, without_end_blanks

# Labels of an obligation's details, by the column each one fills.
OBLIGATION_DETAILS = {"method": "method", "why": "why", "evidence": "evidence", "imprecision": "imprecision",
                      "reason_code": "reason", "blocking_expression": "blocked at", "inline_path": "inline path"}


def _place(parts: Column, at: Column) -> list[Column]:
    """file, line and column, when part ``at`` (from 0) of a text split at its colons is the line number."""
    return [F.array_join(F.slice(parts, 1, at), ":").alias("file"), checked_int(F.get(parts, at)).alias("line"),
            checked_int(F.get(parts, at + 1)).alias("column")]


def _bracketed(text: Column) -> Column:
    """What stands between '[' and ']' around the whole of ``text``; NULL if that is empty or holds blanks or a ']'."""
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.when(text.startswith("[") & text.endswith("]") & inner.rlike(r"^[^\]\s]+\z"), inner)


def finding_header(text: Column) -> Column:
    """file, line, column, level, message and rule_id of a line that opens a finding; NULL for other lines.

    The rule in brackets comes off the end.  In the rest, cut at its colons,
    the last two numbers before a level name the place.
    """
    def header(cut: Column) -> Column:
        parts = cut.parts
        level = lambda i: F.lower(F.regexp_replace(F.get(parts, i + 2), r"^\s+", ""))
        opens = lambda i: is_number(F.get(parts, i)) & is_number(F.get(parts, i + 1)) & level(i).isin("warning", "error")
        # A place has a file before it, a level and a message after it.
        last = F.when(F.size(parts) > 4, F.array_max(F.filter(F.sequence(F.lit(1), F.size(parts) - 4), opens)))
        return once(last, lambda at: F.when(cut.rule.isNotNull() & at.isNotNull(), F.struct(
            *_place(parts, at), level(at).alias("level"),
            ctl_trim(F.array_join(F.slice(parts, at + 4, F.size(parts)), ":")).alias("message"), cut.rule.alias("rule_id"))))

    body = without_end_blanks(text)
    end = F.substring_index(body, "[", -1)
    cut = F.struct(_bracketed(F.concat(F.lit("["), end)).alias("rule"),
                   F.split(F.substring(body, F.lit(1), F.length(body) - F.length(end) - 1), ":", -1).alias("parts"))
    return F.when(text.contains("[") & body.endswith("]"), once(cut, header))


def obligation_header(text: Column) -> Column:
    """file, line, column, kind and outcome of a line that opens a proof obligation; NULL for other lines.

    Such a line is indented by four; its last word is the outcome, the word
    before it the kind in brackets, and the rest ends in the place.
    """
    words = F.split(without_end_blanks(text), r"\s+", -1)
    kind = _bracketed(F.try_element_at(words, F.lit(-2)))
    parts = F.split(F.regexp_replace(F.substring(text, 5, 1 << 30), r"(?<!\s)\s++\S++\s++\S++\s*+\z", ""), ":", -1)
    at = F.size(parts) - 2
    header = F.struct(*_place(parts, at), kind.alias("kind"), F.element_at(words, -1).alias("outcome"))
    return F.when((indent(text) == 4) & (F.size(words) > 3) & kind.isNotNull() & (at > 0)
                  & is_number(F.get(parts, at)) & is_number(F.get(parts, at + 1)), header)


def obligation_detail(text: Column) -> Column:
    """label (lower case) and value of a line indented by six that starts with one of the known labels, else NULL."""
    label = F.lower(F.substring(F.substring_index(text, ":", 1), 7, 1 << 30))
    value = F.substring(text, F.length(label) + 8, F.length(text))
    return F.when((indent(text) == 6) & text.contains(":") & label.isin(*OBLIGATION_DETAILS.values()),
                  F.struct(label.alias("label"), F.regexp_replace(without_end_blanks(value), r"^\s+", "").alias("value")))


def quality_of(text: Column) -> Column:
    """name and severity of a line 'quality: name (severity)' in any case and at any indent, else NULL."""
    label, rest = F.substring_index(text, ":", 1), F.substring(text, F.length(F.substring_index(text, ":", 1)) + 2, F.length(text))
    parts = F.split(F.regexp_replace(rest, r"\)\s*\z", ""), r"\(", -1)
    whole = (F.lower(F.regexp_replace(label, r"^\s+", "")) == "quality") & rest.rlike(r"\)\s*\z")
    return F.when(whole & (F.size(parts) == 2) & ~F.exists(parts, lambda p: p.contains(")") | (p == "")),
                  F.struct(ctl_trim(parts[0]).alias("name"), ctl_trim(F.get(parts, F.lit(1))).alias("severity")))


def _declared(name: str, after: str = "") -> str:
    """A line ``name : number``; blanks never reach into the next line."""
    return rf"(?im)^{name}[ \t]*:[ \t]*([0-9]+){after}[ \t]*$"


FILES_SCANNED = _declared("files scanned")
VIOLATIONS = _declared("violations")
SKIPPED_CHECKS = _declared("skipped checks", r"[ \t]+location\(s\).*")
OBLIGATION_TOTAL = _declared(r"proof obligations.*\R[ \t]*total")

_DETAILS = {"rule_description": "  rule:", "advice": "  advice:", "explanation": "  why:",
            "evidence": "  evidence:"}
_SOURCE_MARK = "  source:"

FINDING_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "level", "message",
                   "rule_id", "rule_description", "advice", "explanation", "evidence", "quality",
                   "quality_severity", "source", "span"]
OBLIGATION_COLUMNS = ["project_id", "report_id", "ordinal", "file", "line", "column", "kind", "outcome",
                      "method", "why", "evidence", "imprecision", "reason_code", "blocking_expression",
                      "inline_path"]


def has_console_entries(content: Column) -> Column:
    """True when some line of ``content`` opens a finding or an obligation."""
    # Only lines with a bracket are taken apart.
    lines = F.filter(F.split(content, LINE_BREAK, -1), lambda line: line.contains("[") & line.contains("]"))
    return F.exists(lines, lambda line: finding_header(line).isNotNull() | obligation_header(line).isNotNull())


def _last(cond: Column, value: Column) -> Column:
    return F.max_by(F.when(cond, value), F.when(cond, F.col("line_no")))


def _blank(c: Column) -> Column:
    return c.rlike(r"^[\s\x1c-\x1f]*$")


def console_findings(reports: DataFrame) -> DataFrame:
    """One row per finding header of console reports, with the details of its block."""
    by_report = Window.partitionBy(*REPORT).orderBy("line_no")
    text = F.col("text")
    lines = (report_lines(reports)
             .withColumn("h", finding_header(text))
             .withColumn("is_header", F.col("h").isNotNull())
             .withColumn("block", F.sum(F.col("is_header").cast("int")).over(by_report))
             .where(F.col("block") > 0)
             .withColumn("quality", quality_of(text)))
    detail = None
    for prefix in [*_DETAILS.values(), _SOURCE_MARK]:
        hit = text.startswith(prefix)
        detail = hit if detail is None else detail | hit
    is_marker = text.startswith(_SOURCE_MARK) & ~F.col("is_header")
    is_quality = ~F.col("is_header") & ~detail & F.col("quality").isNotNull()
    is_other = ~F.col("is_header") & ~detail & ~is_quality
    block = Window.partitionBy(*REPORT, "block").orderBy("line_no")
    before = block.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*REPORT, "block")
    marked = (lines
              .withColumns({"is_marker": is_marker, "is_quality": is_quality, "is_other": is_other})
              .withColumn("marks_seen", F.sum(F.col("is_marker").cast("int")).over(
                  block.rowsBetween(Window.unboundedPreceding, 0))))
    with_source = marked.withColumn("source_at", F.min(F.when(
        F.col("is_other") & (F.col("marks_seen") > 0) & ~_blank(text), F.col("line_no"))).over(whole))
    anchor = ((F.col("line_no") == F.col("source_at"))
              | (F.col("is_marker") & (F.col("line_no") > F.col("source_at"))))
    tested = (with_source
              .withColumn("anchor_before", F.last(F.when(anchor, F.col("line_no")), True).over(before))
              .withColumn("other_before", F.last(F.when(F.col("is_other"), F.col("line_no")), True).over(before))
              .withColumn("tested", F.col("is_other") & F.col("anchor_before").isNotNull()
                          & (F.col("other_before").isNull() | (F.col("other_before") <= F.col("anchor_before")))))
    carets = F.length(ctl_trim(text))
    caret_line = F.col("tested") & ctl_trim(text).rlike(r"\A\^+\z")
    aggs = [_last(F.col("is_header"), F.col("h")).alias("h")]
    for name, prefix in _DETAILS.items():
        aggs.append(_last(text.startswith(prefix) & ~F.col("is_header"),
                          ctl_trim(F.substring(text, len(prefix) + 1, 1 << 30))).alias(name))
    aggs += [
        _last(F.col("is_quality"), F.col("quality.name")).alias("quality"),
        _last(F.col("is_quality"), F.col("quality.severity")).alias("quality_severity"),
        _last(F.col("line_no") == F.col("source_at"),
              F.regexp_replace(text, r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")).alias("source"),
        _last(caret_line, carets).alias("span"),
    ]
    per_block = tested.groupBy(*REPORT, "block").agg(*aggs)
    empty = F.lit("")
    return per_block.select(
        *REPORT, (F.col("block") - 1).cast("int").alias("ordinal"), "h.file", "h.line", "h.column",
        "h.level", "h.message", "h.rule_id",
        *[F.coalesce(F.col(c), empty).alias(c) for c in
          ["rule_description", "advice", "explanation", "evidence", "quality", "quality_severity",
           "source"]],
        F.coalesce(F.col("span"), F.lit(1)).cast("int").alias("span"))


def console_obligations(reports: DataFrame) -> DataFrame:
    """One row per proof-obligation header of console reports, with its detail lines."""
    by_report = Window.partitionBy(*REPORT).orderBy("line_no")
    text = F.col("text")
    lines = (report_lines(reports)
             .withColumn("h", obligation_header(text))
             .withColumn("is_header", F.col("h").isNotNull())
             .withColumn("block", F.sum(F.col("is_header").cast("int")).over(by_report))
             .where(F.col("block") > 0)
             .withColumn("detail", obligation_detail(text)))
    aggs = [_last(F.col("is_header"), F.col("h")).alias("h")]
    aggs += [_last(~F.col("is_header") & (F.col("detail.label") == key), F.col("detail.value")).alias(col)
             for col, key in OBLIGATION_DETAILS.items()]
    per_block = lines.groupBy(*REPORT, "block").agg(*aggs)
    return per_block.select(
        *REPORT, (F.col("block") - 1).cast("int").alias("ordinal"), "h.file", "h.line", "h.column",
        "h.kind", "h.outcome", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in OBLIGATION_DETAILS])


def _count(content: Column, pattern: str) -> tuple[Column, Column]:
    digits = F.regexp_extract(content, pattern, 1)
    value = F.when(digits != "", digits.try_cast("int"))
    return value, (digits != "") & value.isNull()


def declared_values(content: Column) -> dict:
    return {"files": _count(content, FILES_SCANNED), "violations": _count(content, VIOLATIONS),
            "obligations": _count(content, OBLIGATION_TOTAL),
            "skipped_checks": _count(content, SKIPPED_CHECKS)}


def console_declared_counts(reports: DataFrame) -> DataFrame:
    """Totals a console log declares about itself (NULL when undeclared)."""
    values = declared_values(F.col("content"))
    overflow = F.lit(False)
    for _, bad in values.values():
        overflow = overflow | bad
    return reports.select(*REPORT, *[v.alias(k) for k, (v, _) in values.items()],
                          F.when(overflow, F.lit("count out of range")).alias("error"))


def declares_findings_or_obligations(content: Column) -> Column:
    values = declared_values(content)
    v, vb = values["violations"]
    o, ob = values["obligations"]
    return v.isNotNull() | vb | o.isNotNull() | ob
