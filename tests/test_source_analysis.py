from pyspark.sql import functions as F

from codegauge.operators import rules as R
from codegauge.operators.anchor import line_lengths
from codegauge.operators.constructs import constructs_of, handlers_of, mark_constructs, source_constructs
from codegauge.operators.duplicates import duplicate_blocks
from codegauge.operators.highlights import copy_detection_tokens, syntax_highlights
from codegauge.operators.lines import source_lines
from codegauge.operators import metrics
from codegauge.operators.tokens import source_elements, source_tokens, telling_elements, tokens_of
from tests.conftest import rows
from tests.sample_ada import DRAIN, EXCLUSIONS

SRC_SCHEMA = "project_id long, path string, content string"


def sources(spark, *texts):
    return spark.createDataFrame([(1, f"f{i}.adb", t) for i, t in enumerate(texts)], SRC_SCHEMA)


def all_rules_active(spark, maximum_line=120, maximum_file=300, maximum_complexity=20):
    limits = {"ADA001": maximum_line, "ADA009": maximum_file, "ADA010": maximum_complexity}
    data = [(1, f"ADA{i:03d}", limits.get(f"ADA{i:03d}")) for i in range(1, 12)]
    return spark.createDataFrame(data, "project_id long, rule_id string, maximum int")


def marked(spark, *texts):
    """The marked elements of files, and their exception handlers."""
    elements = mark_constructs(source_elements(source_lines(sources(spark, *texts))))
    return elements, handlers_of(elements)


def places(found, *more):
    return rows(found, *more, "line", "start_offset", "end_offset")


def test_lines_keep_terminators_apart(spark):
    src = sources(spark, "a\r\nb\rc\nd\n", "")
    got = rows(source_lines(src), "path", "line", "text")
    assert got == [("f0.adb", 1, "a"), ("f0.adb", 2, "b"), ("f0.adb", 3, "c"), ("f0.adb", 4, "d"),
                   ("f0.adb", 5, ""), ("f1.adb", 1, "")]


def test_tokens_kinds_and_utf16_offsets(spark):
    line = "X := \"😀\" & 'a' & Character'('\"') & 16#FF# & 1..10; -- note"
    tok = source_tokens(source_lines(sources(spark, line)))
    got = [(r.text, r.kind, r.start_offset, r.end_offset)
           for r in tok.orderBy("start_offset").collect()]
    assert got[:4] == [("X", "word", 0, 1), (":=", "delimiter", 2, 4), ('"😀"', "string", 5, 9),
                       ("&", "delimiter", 10, 11)]
    texts = [g[0] for g in got]
    assert "'a'" in texts and "'\"'" in texts and "16#FF#" in texts
    # The tick after the word Character is an attribute tick, not a literal.
    i = texts.index("Character")
    assert texts[i + 1] == "'" and texts[i + 2] == "("
    assert ("1", "number") in [(g[0], g[1]) for g in got] and ".." in texts
    assert got[-1][:2] == ("-- note", "comment")


def test_tokens_cover_the_line_without_blanks(spark):
    line = "\tif A  and then B\tthen  -- x"
    tok = source_tokens(source_lines(sources(spark, line))).orderBy("start_offset").collect()
    rebuilt = [" "] * len(line)
    for t in tok:
        rebuilt[t.start_offset:t.end_offset] = list(t.text)
    assert "".join(rebuilt).replace("\t", " ") == line.replace("\t", " ")


def test_sample_violations_and_metrics(spark):
    elements, handlers = marked(spark, DRAIN)
    active = all_rules_active(spark)
    found = places(R.violations(elements, active, R.line_rules() | R.comment_rules() | R.construct_rules("construct")), "rule_id")
    found += places(R.violations(handlers, active, R.handler_rules()), "rule_id")
    assert sorted(found) == sorted([("ADA008", 1, 12, 22), ("ADA006", 3, 3, 33), ("ADA011", 4, 28, 41),
                                    ("ADA004", 6, 6, 11), ("ADA005", 9, 9, 19), ("ADA007", 16, 3, 34)])
    # The same rules on the table of constructs.
    constructs = constructs_of(elements, handlers)
    assert len(places(R.violations(constructs, active, R.construct_rules()))) == 4
    m = metrics.file_metrics(elements, handlers).first()
    assert (m.lines, m.ncloc, m.comment_lines, m.statements, m.functions, m.complexity) == (17, 16, 2, 2, 1, 6)


def test_constructs_need_no_sorted_tokens(spark):
    plan = mark_constructs(source_elements(source_lines(sources(spark, DRAIN))))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan and "Exchange" not in plan


def test_handlers_need_no_shuffle(spark):
    nested = ("begin null; exception when A => begin null; exception when others => null; end; when B => X; when others => if C then null; end if; end;\n"
              "begin X; exception when others => null; end;")
    found = marked(spark, nested, "exception when others => null; end;")[1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan and "Exchange" not in plan
    assert rows(found, "path", "line", "has_others", "has_null") == sorted([
        ("f0.adb", 1, False, False), ("f0.adb", 1, True, True), ("f0.adb", 1, False, False), ("f0.adb", 1, True, False), ("f0.adb", 2, True, True)])


def test_files_may_come_in_several_batches(spark):
    texts = [DRAIN, "", "-- é\n" + DRAIN, "X", DRAIN]
    whole = rows(constructs_of(*marked(spark, *texts)))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, 5)
        assert rows(constructs_of(*marked(spark, *texts))) == whole
    finally:
        spark.conf.set(size, before)
    assert len([c for c in whole if c[2] == "handler"]) == 3


def test_exclusions_are_not_counted(spark):
    src = sources(spark, EXCLUSIONS)
    tokens = source_tokens(source_lines(src))
    constructs = source_constructs(tokens)
    kinds = rows(constructs.groupBy("kind").count())
    counts = dict(kinds)
    # One handler, one null statement inside the nested case only; no bool_op,
    # no for loop, no case for the record variant; bodies: Shapes? no -- Get and Run.
    assert counts.get("handler") == 1
    assert counts.get("case") == 1
    assert counts.get("bool_op") is None
    assert counts.get("for") is None
    assert counts.get("subp_body") == 2
    assert counts.get("use_package") is None
    assert counts.get("null_stmt") == 1
    handler = constructs.where("kind = 'handler'").first()
    assert handler.has_others is False and handler.has_null is False
    assert rows(constructs.where("kind = 'attribute'")) == []


def test_line_rules(spark):
    long_line = "x" * 119 + "😀"  # 121 UTF-16 units
    text = "\n".join([long_line, "a\tb\tc", "ok  ", "   ", "", "x" * 120])
    lines = source_lines(sources(spark, text))
    active = all_rules_active(spark)
    assert places(R.line_violations(lines, active, R.LONG_LINE)) == [(1, 120, 121)]
    assert places(R.line_violations(lines, active, R.TAB)) == [(2, 1, 2)]
    assert places(R.line_violations(lines, active, R.TRAILING_WHITESPACE)) == [(3, 2, 4), (4, 0, 3)]
    want = [("ADA001", 1, 120, 121), ("ADA002", 2, 1, 2), ("ADA003", 3, 2, 4), ("ADA003", 4, 0, 3)]
    assert places(R.line_violations(lines, active), "rule_id") == want
    assert places(R.violations(marked(spark, text)[0], active, R.line_rules()), "rule_id") == want
    assert places(R.line_violations(lines, active.where("rule_id = 'ADA002'")), "rule_id") == want[1:2]


def test_file_rules_ignore_trailing_blank_lines(spark):
    text = "\n".join(["-- c"] * 301) + "\n\n\n"
    measured = metrics.file_metrics(*marked(spark, text, "\n".join(["-- c"] * 300)))
    assert places(R.violations(measured, all_rules_active(spark), R.file_rules()), "path", "rule_id") == [("f0.adb", "ADA009", 301, 0, 1)]
    cplx = rows(measured, "path", "complexity")
    assert cplx == [("f0.adb", 1), ("f1.adb", 1)]


def test_complexity_keeps_under_case_changes_and_comments(spark):
    lower = DRAIN
    upper = DRAIN.upper().replace('"X"', '"x"')
    commented = DRAIN.replace("begin\n", "begin -- if while for and or\n")
    measured = metrics.file_metrics(*marked(spark, lower, upper, commented))
    assert [r.complexity for r in measured.collect()] == [6, 6, 6]


def test_complex_file_rule_reports_first_code_line(spark):
    body = "-- header\n" + "procedure P is begin\n" + "if A then null; end if;\n" * 21 + "end P;\n"
    measured = metrics.file_metrics(*marked(spark, body))
    assert places(R.violations(measured, all_rules_active(spark), R.file_rules()), "rule_id") == [("ADA010", 2, 0, 1)]


def test_every_file_has_metrics(spark):
    # an empty file, blanks, a comment on a line of code, a comment alone
    texts = ["", "\n  \n", "null; -- c\n-- d\n\n", "-- x"]
    measured = metrics.file_metrics(*marked(spark, *texts))
    assert rows(measured, *metrics.FILE_METRICS, "first_code_line") == sorted([
        (0, 0, 0, 0, 0, 1, 1), (0, 0, 0, 0, 0, 1, 1), (2, 1, 2, 0, 0, 1, 1), (1, 0, 1, 0, 0, 1, 1)])
    plain = metrics.file_line_metrics(source_elements(source_lines(sources(spark, *texts))))
    assert rows(plain, "path", *metrics.LINE_METRICS) == rows(measured, "path", *metrics.LINE_METRICS)


def test_highlights_and_cpd_images(spark):
    src = sources(spark, 'pragma Inline (F); X := "s" & 1 & True; -- c')
    tokens = source_tokens(source_lines(src))
    kinds = [r.kind for r in syntax_highlights(tokens).orderBy("start_offset").collect()]
    assert kinds == ["ANNOTATION", "ANNOTATION", "STRING", "CONSTANT", "CONSTANT", "COMMENT"]
    images = [r.image for r in copy_detection_tokens(tokens).orderBy("start_offset").collect()]
    assert images[:3] == ["pragma", "inline", "("] and "$NUMBER" in images and '"s"' in images
    assert "-- c" not in images


def test_highlights_need_no_sorted_tokens(spark):
    lines = source_lines(sources(spark, "pragma -- c\n\n Inline (F); -- PRAGMA", "X; pragma", "Y", ""))
    found = syntax_highlights(source_tokens(lines))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan and "Exchange" not in plan
    want = [("f0.adb", 1, 0, "ANNOTATION"), ("f0.adb", 1, 7, "COMMENT"), ("f0.adb", 3, 1, "ANNOTATION"), ("f0.adb", 3, 13, "COMMENT"),
            ("f1.adb", 1, 3, "ANNOTATION")]
    assert rows(found, "path", "line", "start_offset", "kind") == want
    assert rows(syntax_highlights(tokens_of(telling_elements(lines, keep_tokens=True))), "path", "line", "start_offset", "kind") == want


def test_few_elements_tell_as_much_as_all(spark):
    lines = source_lines(sources(spark, DRAIN, "", "-- 😀 todo\n\tX := \"é😀\"; goto L; \n", EXCLUSIONS))
    every, few = mark_constructs(source_elements(lines)), mark_constructs(telling_elements(lines, keep_tokens=True))
    assert few.count() < every.count()
    active, rules = all_rules_active(spark), R.line_rules() | R.comment_rules() | R.construct_rules("construct")
    for found in (lambda e: R.violations(e, active, rules), lambda e: constructs_of(e, handlers_of(e)), lambda e: metrics.file_metrics(e, handlers_of(e))):
        assert rows(found(few)) == rows(found(every))
    columns = ["path", "line", "start_offset", "end_offset", "kind", "text", "after_pragma"]
    assert rows(tokens_of(few), *columns) == rows(every.where("kind != 'line'"), *columns)


def test_whole_sources_tell_as_much_as_their_lines(spark):
    # made up: each kind of line break, odd numbers, quotes and delimiters, characters beyond ASCII
    src = sources(spark, DRAIN.replace("\n", "\r\n"), "", "\r\rX : Y := 16#FF#E1 + 1.5;\t \r\n1__2abc _x ...=>>= 1..5 \"a\"\"b\" 'c' T'('d')\n", "é😀\t-- \"😀 \n\"x", EXCLUSIONS)
    whole, lines = (source_elements(df) for df in (src, source_lines(src)))
    assert rows(whole) == rows(lines)
    tokens = whole.where("path = 'f2.adb' and line = 4").orderBy("start_offset").where("kind != 'line'").select("text").collect()
    assert [r.text for r in tokens] == ["1", "_", "_", "2", "abc", "_", "x", "..", ".", "=>", ">=", "1", "..", "5", '"a""b"', "'c'", "T", "'", "(", "'d'", ")"]
    assert rows(source_tokens(src.withColumn("content", F.lit(None).cast("string")))) == []


def test_line_widths_need_no_shuffle(spark):
    src = sources(spark, "é😀\n\nabc", "", "x")
    found = line_lengths(source_elements(src))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == rows(line_lengths(source_lines(src))) == [(1, "f0.adb", 3, [3, 0, 3]), (1, "f1.adb", 1, [0]), (1, "f2.adb", 1, [1])]


def test_plain_code_takes_one_element_a_line(spark):
    few = mark_constructs(telling_elements(sources(spark, "X := 1;\n\nY := 2; -- c\n")))
    assert rows(few, "line", "kind", "has_code") == [(1, "line", True), (2, "line", False), (3, "comment", None), (3, "line", True), (4, "line", False)]
    assert rows(metrics.file_metrics(few, handlers_of(few)), *metrics.LINE_METRICS, "first_code_line") == [(3, 2, 1, 1)]


def test_windows_meet_without_a_join(spark):
    copied = "A := B;\nC := D;\n"
    tokens = copy_detection_tokens(source_tokens(source_lines(sources(spark, copied + "X;", "Y;\n" + copied, "Z;"))))
    found = duplicate_blocks(tokens, 8)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found, "path", "start_line", "end_line") == [("f0.adb", 1, 2), ("f1.adb", 2, 3)]


def test_todo_marker_whole_words(spark):
    text = "-- TODOS xTODO TODO_1\n-- later: todo: fix\nX := \"TODO\"; -- FIXME"
    tokens = source_tokens(source_lines(sources(spark, text)))
    got = places(R.violations(tokens, all_rules_active(spark), R.comment_rules()))
    assert got == [(2, 10, 14), (3, 16, 21)]


def test_very_long_string_and_blank_runs_do_not_fail(spark):
    text = 'X : constant String := "' + "ab" * 300_000 + '";\n' + "Y := 1;" + " " * 200_000 + "\n"
    tokens = source_tokens(source_lines(sources(spark, text)))
    kinds = rows(tokens, "line", "kind", "start_offset")
    assert (1, "string", 23) in kinds and len([k for k in kinds if k[0] == 1]) == 7
    got = places(R.line_violations(source_lines(sources(spark, text)), all_rules_active(spark), R.LONG_LINE))
    assert got == [(1, 120, 600_026), (2, 120, 200_007)]


def test_constructs_of_odd_declarations(spark):
    # made up: an interface list after a discriminant, a case expression in a record, an abortable null statement
    spec = ("package P is\n   type T is new Base (D => 1) and Iface with null record;\n   type R is record\n"
            "      X : Integer := (case B is when others => 1);\n   end record;\nend P;\n")
    body = "procedure Q is\nbegin\n   select\n      delay 1.0;\n   then abort null;\n   end select;\nend Q;\n"
    found = source_constructs(source_tokens(source_lines(sources(spark, spec, body))))
    counted = found.where(F.col("kind").isin("bool_op", "case", "null_stmt"))
    assert rows(counted, "path", "kind") == [("f0.adb", "case"), ("f1.adb", "null_stmt")]


def test_other_line_separators_are_no_trailing_blanks(spark):
    lines = spark.createDataFrame([(1, "a", 1, "x \u2028"), (1, "a", 2, "x \u0085"), (1, "a", 3, "x \t"), (1, "a", 4, " " * 60_000 + "x")],
                                  "project_id long, path string, line int, text string")
    found = R.line_violations(lines, all_rules_active(spark), R.TRAILING_WHITESPACE)
    assert places(found) == [(3, 1, 3)]
