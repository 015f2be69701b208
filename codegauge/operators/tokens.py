"""Ada lexical elements of every line, with UTF-16 offsets.

The functions take whole sources or their lines; sources spare Spark a row for each line.
Constructs are marked on the way, while all tokens of a file are at hand, so
nothing later has to sort them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from codegauge.operators.constructs import MARKS, marks_of
from codegauge.operators.lexing import COMMENT, KINDS, lex, number_files, portions, whole_files

TOKEN_COLUMNS = ["project_id", "path", "line", "start_offset", "end_offset", "kind", "text"]
# What constructs and highlights are told by, beside the tokens.
CONTEXT_COLUMNS = ["after_pragma", "marks"]
LINE_FACTS = ["width", "tab_at", "tail_at"]

TOKEN = pa.struct([("start_offset", pa.int32()), ("end_offset", pa.int32()), ("kind", pa.string()), ("text", pa.string()),
                   ("after_pragma", pa.bool_())])
_ELEMENT = pa.schema([("line", pa.int32()), *list(TOKEN)[:4], *[(fact, pa.int32()) for fact in LINE_FACTS],
                      ("has_code", pa.bool_()), ("after_pragma", pa.bool_()), ("marks", MARKS), ("widths", pa.list_(pa.int32())), ("tokens", pa.list_(TOKEN))])


def _elements(batches: Iterator[pa.RecordBatch], every_token: bool, lists: bool) -> Iterator[pa.RecordBatch]:
    for given in whole_files(portions(batches)):
        texts = given.column("text").to_pylist()
        found, facts = lex("\n".join([*texts, ""]))
        count = np.fromiter((text.count("\n") + 1 for text in texts), np.int64, len(texts))
        of_line = np.repeat(np.arange(len(texts)), count)
        number = (given.column("line").to_numpy() - np.cumsum(count) + count)[of_line] + np.arange(len(of_line))
        line = number[found.row]
        code = found.kind != COMMENT
        code_line, file, code_text = line[code], number_files(given)[of_line][found.row][code], found.text.filter(pa.array(code))
        same_file = np.append(False, file[1:] == file[:-1])[:len(file)]
        openers, marks = marks_of(file, code_line, found._replace(start=found.start[code], end=found.end[code], kind=found.kind[code], text=code_text))
        has_code, after_pragma, place = np.zeros(len(of_line), bool), np.zeros(len(line), bool), np.full(len(line), -1)
        has_code[found.row[code]] = True
        is_pragma = pc.equal(pc.ascii_lower(code_text), "pragma").to_numpy(zero_copy_only=False)
        after_pragma[code] = same_file & np.append(False, is_pragma)[:len(file)]
        place[np.flatnonzero(code)[openers]] = np.arange(len(marks))
        tokens = [pa.array(found.start.astype(np.int32)), pa.array(found.end.astype(np.int32)), KINDS.take(pa.array(found.kind)), found.text]

        def rows(of: np.ndarray, **values) -> pa.RecordBatch:
            files = [given.column(name).take(pa.array(of)) for name in ("project_id", "path")]
            columns = [values.get(f.name, pa.nulls(len(files[0]), f.type)) for f in _ELEMENT]
            return pa.RecordBatch.from_arrays([*files, *columns], ["project_id", "path", *_ELEMENT.names])

        kept = np.flatnonzero(every_token | ~code | (place >= 0))
        start, end, kind, text = (x.take(pa.array(kept)) for x in tokens)
        at = place[kept]
        yield rows(of_line[found.row[kept]], line=pa.array(line[kept].astype(np.int32)), start_offset=start, end_offset=end, kind=kind,
                   text=text if every_token else pc.if_else(pc.equal(kind, "comment"), text, None),
                   after_pragma=pa.array(after_pragma[kept]), marks=marks.take(pa.array(at, mask=at < 0)))
        measured = {name: pa.array(fact.astype(np.int32), mask=fact < 0) for name, fact in facts._asdict().items()}
        none = np.zeros(len(of_line), np.int32)
        file_of_line = number_files(given)[of_line]
        opens_file = np.append(True, file_of_line[1:] != file_of_line[:-1])
        widths = pa.ListArray.from_arrays(pa.array(np.append(np.flatnonzero(opens_file), len(of_line)).astype(np.int32)), measured["width"])
        of_lines = {"line": pa.array(number.astype(np.int32)), "kind": pa.array(["line"]).take(pa.array(none)), "start_offset": pa.array(none),
                    "end_offset": measured["width"], "has_code": pa.array(has_code),
                    "widths": widths.take(pa.array(file_of_line, mask=~opens_file)).cast(pa.list_(pa.int32()))}
        if lists:
            bounds = np.searchsorted(found.row, np.arange(len(of_line) + 1)).astype(np.int32)
            of_lines["tokens"] = pa.ListArray.from_arrays(
                pa.array(bounds), pa.StructArray.from_arrays([*tokens, pa.array(after_pragma)], fields=list(TOKEN)), type=pa.list_(TOKEN))
        yield rows(of_line, **of_lines, **measured)


def _elements_of(texts: DataFrame, every_token: bool, lists: bool) -> DataFrame:
    if "content" in texts.columns:
        text = F.regexp_replace("content", "\r\n?", "\n")
        given = texts.select("project_id", "path", F.lit(1).alias("line"), text.alias("text"))
    else:
        given = texts.select("project_id", "path", "line", "text")
    schema = ", ".join([f"project_id {given.schema['project_id'].dataType.simpleString()}", "path string",
                        *[f"{f.name} {from_arrow_type(f.type).simpleString()}" for f in _ELEMENT]])
    return given.mapInArrow(partial(_elements, every_token=every_token, lists=lists), schema)


def source_elements(texts: DataFrame) -> DataFrame:
    """project_id, path, line, start_offset, end_offset, kind, text, width, tab_at, tail_at, has_code, after_pragma, marks, widths.

    ``texts`` are sources (project_id, path, content) or their lines.
    One pass over them gives a row of kind 'line' for each line, with what
    the line rules ask of it, and a row for each of its tokens.  Offsets are
    0-based, end-exclusive UTF-16 positions within the line.  ``has_code``
    holds for lines with a token other than a comment, ``after_pragma`` for the code
    token that follows the word; ``marks`` are the construct that a token opens.
    The first line of each file holds the ``widths`` of all its lines.
    Lines of one file must come together and in order, as ``source_lines`` gives them.
    """
    return _elements_of(texts, every_token=True, lists=False).drop("tokens")


def telling_elements(texts: DataFrame, keep_tokens: bool = False) -> DataFrame:
    """Those of ``source_elements`` that rules and metrics ask for, a fraction of all.

    These are the lines, the comments and the tokens with marks; only comments have their text.  With ``keep_tokens``, the
    rows of lines list all their tokens in ``tokens``.
    """
    elements = _elements_of(texts, every_token=False, lists=keep_tokens)
    return elements if keep_tokens else elements.drop("tokens")


def tokens_of(elements: DataFrame) -> DataFrame:
    """The tokens that the lines among ``elements`` list."""
    return (elements.where(F.col("kind") == "line").select("project_id", "path", "line", F.explode("tokens").alias("token"))
            .select("project_id", "path", "line", "token.*"))


def source_tokens(texts: DataFrame) -> DataFrame:
    """project_id, path, line, start_offset, end_offset, kind, text of every token, and what constructs are told by."""
    return source_elements(texts).where(F.col("kind") != "line").select(*TOKEN_COLUMNS, *CONTEXT_COLUMNS)
