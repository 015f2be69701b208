"""Source-side result tables, each a function of (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codegauge.operators import metrics as M
from codegauge.operators import rules as R
from codegauge.operators.duplicates import duplicate_blocks as blocks
from codegauge.operators.highlights import copy_detection_tokens as images
from codegauge.operators.highlights import syntax_highlights as highlights
from codegauge.operators.lines import source_lines as lines_of
from codegauge.operators.tokens import TOKEN_COLUMNS, source_elements
from codegauge.operators.tokens import source_tokens as lex
from codegauge.plans.analyze import SourceAnalysis
from codegauge.sources.tables import read_tables


def analysis(spark: SparkSession, data_dir: str) -> SourceAnalysis:
    return SourceAnalysis(read_tables(spark, data_dir))


def main_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's main Ada files, decoded."""
    return analysis(spark, data_dir).sources


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-looking files that cannot be analysed, with the reason."""
    return analysis(spark, data_dir).quarantine


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical line of every main Ada file."""
    return lines_of(analysis(spark, data_dir).sources)


def source_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Ada lexical element, with its place."""
    return lex(main_source_files(spark, data_dir)).select(*TOKEN_COLUMNS)


def source_constructs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).constructs


def effective_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).active


def copy_detection_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return images(source_tokens(spark, data_dir))


def syntax_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return highlights(lex(main_source_files(spark, data_dir)))


def file_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.file_line_metrics(source_elements(main_source_files(spark, data_dir)))


def file_metrics(spark: SparkSession, data_dir: str, columns: list[str] = M.FILE_METRICS) -> DataFrame:
    """Size, comments, statements, subprograms and complexity of every main Ada file."""
    return analysis(spark, data_dir).metrics.select("project_id", "path", *columns)


def file_structure_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_metrics(spark, data_dir, M.STRUCTURE_METRICS)


def file_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_metrics(spark, data_dir, ["complexity"])


def _line_rule(rule_id: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        a = analysis(spark, data_dir)
        return R.line_violations(lines_of(a.sources), a.active, rule_id)
    return query


def _construct_rule(rule_id: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        a = analysis(spark, data_dir)
        return R.violations(a.elements, a.active, {rule_id: R.construct_rules("construct")[rule_id]})
    return query


def _file_rule(rule_id: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        a = analysis(spark, data_dir)
        return R.violations(a.metrics, a.active, {rule_id: R.file_rules()[rule_id]})
    return query


long_line_violations = _line_rule(R.LONG_LINE)
tab_violations = _line_rule(R.TAB)
trailing_whitespace_violations = _line_rule(R.TRAILING_WHITESPACE)
goto_violations = _construct_rule(R.GOTO)
suppress_pragma_violations = _construct_rule(R.SUPPRESS_PRAGMA)
package_use_violations = _construct_rule(R.PACKAGE_USE)
address_attribute_violations = _construct_rule(R.ADDRESS_ATTRIBUTE)
long_file_violations = _file_rule(R.LONG_FILE)
complex_file_violations = _file_rule(R.COMPLEX_FILE)


def todo_comment_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return R.violations(lex(a.sources), a.active, R.comment_rules())


def swallowed_exception_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    a = analysis(spark, data_dir)
    return R.violations(a.handlers, a.active, R.handler_rules())


def long_line_effort_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long lines per project: how many, in how many files, and the fixing effort."""
    a = analysis(spark, data_dir)
    long_lines = R.line_violations(lines_of(a.sources), a.active, R.LONG_LINE)
    effort = a.tables.rule_catalog.where(F.col("rule_id") == "ADA001").select("effort_min").scalar()
    return (long_lines.groupBy("project_id")
            .agg(F.count("*").alias("issues"), F.count_distinct("path").alias("files"))
            .select("project_id", "issues", "files",
                    (F.col("issues") * effort).cast("long").alias("effort_min")))


def duplicate_blocks(spark: SparkSession, data_dir: str, min_tokens: int = 100) -> DataFrame:
    """Line ranges of code repeated elsewhere in the same project."""
    return blocks(copy_detection_tokens(spark, data_dir), min_tokens)


def duplicate_blocks_small_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short copied passages: line ranges repeated in runs of 20 tokens."""
    return duplicate_blocks(spark, data_dir, min_tokens=20)


# Reference statements in DuckDB SQL over the input tables (registered as views
# under their names); tests compare the Spark results with them.

EFFECTIVE_RULES_SQL = """
WITH ov AS (
  SELECT DISTINCT o.project_id, o.rule_id, o.params['maximum'] AS raw
  FROM rule_overrides o JOIN code_projects p USING (project_id)
), listed AS (
  SELECT ov.project_id, c.rule_id,
         CASE WHEN c.default_params['maximum'] IS NOT NULL THEN
           COALESCE(CASE WHEN regexp_matches(trim(ov.raw), '^[+-]?[0-9]+$')
                         THEN TRY_CAST(trim(ov.raw) AS INTEGER) END,
                    CAST(c.default_params['maximum'] AS INTEGER)) END AS maximum
  FROM ov JOIN rule_catalog c ON c.rule_id = ov.rule_id
), defaults AS (
  SELECT p.project_id, c.rule_id, CAST(c.default_params['maximum'] AS INTEGER) AS maximum
  FROM code_projects p, rule_catalog c
  WHERE c.default_active
    AND p.project_id NOT IN (SELECT project_id FROM ov)
)
SELECT project_id, rule_id, maximum FROM listed
UNION ALL
SELECT project_id, rule_id, maximum FROM defaults
"""

# Files that pass every selection test (project, source dir, test dir, suffix),
# one row per (project_id, rel_path).  Shared by the statements below.
_SELECTED_FILES = """
p AS (
  SELECT project_id, source_dirs, test_dirs,
         list_distinct(list_transform(
           list_filter(list_transform(string_split(COALESCE(file_suffixes, ''), ','), lambda x: lower(trim(x))),
                       lambda x: x <> ''),
           lambda x: CASE WHEN starts_with(x, '.') THEN x ELSE '.' || x END)) AS sfx
  FROM code_projects
), f AS (
  SELECT DISTINCT s.project_id, s.rel_path, s.abs_path, s.content IS NULL AS unreadable, s.size_bytes, s.content
  FROM source_files s JOIN p USING (project_id)
  WHERE list_bool_or(list_transform(p.source_dirs, lambda d: d = '.' OR starts_with(s.rel_path, d || '/')))
    AND NOT COALESCE(list_bool_or(list_transform(p.test_dirs, lambda d: d = '.' OR starts_with(s.rel_path, d || '/'))), false)
    AND list_bool_or(list_transform(CASE WHEN len(p.sfx) = 0 THEN ['.adb', '.ads', '.ada'] ELSE p.sfx END,
                                    lambda x: ends_with(lower(s.rel_path), x)))
)"""

SOURCE_QUARANTINE_SQL = f"""
WITH {_SELECTED_FILES}
SELECT project_id, rel_path AS path,
       CASE WHEN unreadable THEN 'unreadable' ELSE 'not_utf8' END AS reason, size_bytes
FROM f
WHERE unreadable OR TRY(decode(content)) IS NULL
"""

# Decoded main files without a leading byte-order mark (U+FEFF).
_MAIN_FILES = f"""{_SELECTED_FILES}, main AS (
  SELECT project_id, rel_path AS path, abs_path,
         regexp_replace(TRY(decode(content)), '^' || chr(65279), '') AS content
  FROM f
  WHERE NOT unreadable AND TRY(decode(content)) IS NOT NULL
)"""

MAIN_SOURCE_FILES_SQL = f"""
WITH {_MAIN_FILES}
SELECT project_id, path, abs_path, content FROM main
"""

_LINES = f"""{_MAIN_FILES}, lines AS (
  SELECT project_id, path, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line, unnest(parts) AS text
  FROM (SELECT project_id, path, string_split_regex(content, '\\r\\n|\\r|\\n') AS parts FROM main)
)"""

SOURCE_LINES_SQL = f"""
WITH {_LINES}
SELECT project_id, path, line, text FROM lines
"""


def _utf16_length(expr: str) -> str:
    """SQL for the UTF-16 length of ``expr``: code points beyond U+FFFF count twice."""
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


_LINE_RULE_INPUTS = f"""{_LINES}, active AS ({EFFECTIVE_RULES_SQL})"""

LONG_LINE_VIOLATIONS_SQL = f"""
WITH {_LINE_RULE_INPUTS}
SELECT l.project_id, l.path, 'ADA001' AS rule_id, l.line, a.maximum AS start_offset,
       {_utf16_length("l.text")} AS end_offset
FROM lines l JOIN active a ON a.project_id = l.project_id AND a.rule_id = 'ADA001'
WHERE {_utf16_length("l.text")} > a.maximum
"""

TAB_VIOLATIONS_SQL = f"""
WITH {_LINE_RULE_INPUTS}
SELECT l.project_id, l.path, 'ADA002' AS rule_id, l.line,
       {_utf16_length("substr(l.text, 1, strpos(l.text, chr(9)) - 1)")} AS start_offset,
       {_utf16_length("substr(l.text, 1, strpos(l.text, chr(9)) - 1)")} + 1 AS end_offset
FROM lines l JOIN active a ON a.project_id = l.project_id AND a.rule_id = 'ADA002'
WHERE strpos(l.text, chr(9)) > 0
"""

TRAILING_WHITESPACE_VIOLATIONS_SQL = f"""
WITH {_LINE_RULE_INPUTS}
SELECT l.project_id, l.path, 'ADA003' AS rule_id, l.line,
       {_utf16_length("l.text")} - length(regexp_extract(l.text, '[ \\t]+$')) AS start_offset,
       {_utf16_length("l.text")} AS end_offset
FROM lines l JOIN active a ON a.project_id = l.project_id AND a.rule_id = 'ADA003'
WHERE regexp_matches(l.text, '[ \\t]$')
"""

LONG_LINE_EFFORT_BY_PROJECT_SQL = f"""
WITH long_lines AS ({LONG_LINE_VIOLATIONS_SQL})
SELECT project_id, count(*) AS issues, count(DISTINCT path) AS files,
       count(*) * (SELECT effort_min FROM rule_catalog WHERE rule_id = 'ADA001') AS effort_min
FROM long_lines GROUP BY project_id
"""
