"""Source analysis: main Ada files in, built-in rule issues out.

``SourceAnalysis`` wires the operators of the source pipeline together over one
set of input tables.  What several results need (the elements of all files, the
metrics, the active rules) is stored once, when it is
first asked for; everything else is a lazy DataFrame over these tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegauge.operators import rules as R
from codegauge.operators.anchor import anchor_ranges, builtin_range
from codegauge.operators.constructs import constructs_of, handlers_of, mark_constructs
from codegauge.operators.highlights import copy_detection_tokens, syntax_highlights
from codegauge.operators.metrics import file_metrics
from codegauge.operators.tokens import source_tokens, telling_elements, tokens_of
from codegauge.sources.files import main_source_files, source_quarantine
from codegauge.session import store_rows
from codegauge.sources.tables import CodeTables

ISSUE_COLUMNS = ["project_id", "path", "engine", "rule_id", "type", "severity", "quality", "impact",
                 "attribute", "effort_min", "line", "start_offset", "end_offset"]


def attach_rule_metadata(violations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's type, severity, quality, impact, attribute and effort; engine 'ada'."""
    meta = F.broadcast(catalog.select("rule_id", F.col("rule_type").alias("type"), "severity",
                                      "quality", "impact", "attribute", "effort_min"))
    return violations.join(meta, "rule_id").withColumn("engine", F.lit("ada"))


class SourceAnalysis:
    """The source pipeline over one set of tables (or over given sources).

    ``keep_tokens`` stores all tokens with the elements, for analyses that also
    give highlights or copy-detection tokens; without it these lex the sources again.
    """

    def __init__(self, tables: CodeTables, sources: DataFrame | None = None, keep_tokens: bool = False):
        self.tables = tables
        self.keep_tokens = keep_tokens
        self._sources = sources

    @cached_property
    def sources(self) -> DataFrame:
        if self._sources is not None:
            return self._sources
        return main_source_files(self.tables.projects, self.tables.source_files)

    @cached_property
    def quarantine(self) -> DataFrame:
        return source_quarantine(self.tables.projects, self.tables.source_files)

    @cached_property
    def elements(self) -> DataFrame:
        """Lines, comments and constructs of all files: the sources are read, shuffled and lexed once, for this table."""
        return store_rows(mark_constructs(telling_elements(self.sources, self.keep_tokens)))

    @cached_property
    def handlers(self) -> DataFrame:
        return handlers_of(self.elements)

    @cached_property
    def lines(self) -> DataFrame:
        """project_id, path, line and width of every line; the first of each file has the widths of all."""
        return self.elements.where(F.col("kind") == "line").select("project_id", "path", "line", "width", "widths")

    @cached_property
    def tokens(self) -> DataFrame:
        return tokens_of(self.elements) if self.keep_tokens else source_tokens(self.sources)

    @cached_property
    def constructs(self) -> DataFrame:
        return constructs_of(self.elements, self.handlers)

    @cached_property
    def active(self) -> DataFrame:
        t = self.tables
        return store_rows(R.effective_rules(t.projects, t.rule_catalog, t.rule_overrides))

    @cached_property
    def metrics(self) -> DataFrame:
        """The published metrics of every file, and its first line of code."""
        return store_rows(file_metrics(self.elements, self.handlers))

    @cached_property
    def highlights(self) -> DataFrame:
        return syntax_highlights(self.tokens)

    @cached_property
    def cpd_tokens(self) -> DataFrame:
        return copy_detection_tokens(self.tokens)

    def violations(self) -> DataFrame:
        """All built-in rule violations as one bag (nothing de-duplicated)."""
        in_elements = R.line_rules() | R.comment_rules() | R.construct_rules("construct")
        return (R.violations(self.elements, self.active, in_elements)
                .unionByName(R.violations(self.handlers, self.active, R.handler_rules()))
                .unionByName(R.violations(self.metrics, self.active, R.file_rules())))

    def anchored(self, violations: DataFrame | None = None) -> DataFrame:
        """Violations with their range fitted onto a real line."""
        v = violations if violations is not None else self.violations()
        start, end = builtin_range(F.col("start_offset"), F.col("end_offset"))
        rows = v.select("project_id", "path", "rule_id", "line",
                        start.alias("rng_start"), end.alias("rng_end"))
        return anchor_ranges(rows, self.lines)

    def issues(self) -> DataFrame:
        """Anchored built-in issues with their rule metadata."""
        return attach_rule_metadata(self.anchored(), self.tables.rule_catalog).select(*ISSUE_COLUMNS)
