"""Syntactic constructs recovered from the token stream, without a parser.

The structural rules and metrics need only a few facts about each file's
syntax: decision points (if, elsif, case, loops, boolean operators, exception
handlers), null statements, subprogram bodies, gotos, pragmas, package use
clauses and attribute references.  They are derived from what stands around the
words that may open them: whether brackets enclose them, their neighbours, and the
nearest words of some kinds before and after.  ``marks_of`` finds these for whole
files at once with a few vector operations per token, where the files are lexed.

Whether a ``when`` opens an exception handler depends on the enclosing block,
which a running sum cannot give (a package's ``end`` may have no ``begin``),
so ``handlers_among`` walks each file's block keywords with a stack.

Invalid Ada never raises: every rule degrades to a best effort.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codegauge.operators.lexing import DELIMITER, KINDS, RESERVED_WORDS, WORD, Tokens

FILE = ["project_id", "path"]
CONSTRUCT_COLUMNS = ["project_id", "path", "kind", "name", "line", "start_offset",
                     "end_line", "end_offset", "has_others", "has_null"]

_NOT_A_BODY_AFTER_IS = ["new", "abstract", "null", "separate", "(", "[", "<>"]
_FRAME_OWNERS = ["procedure", "function", "package", "task", "protected", "entry"]
_STATEMENT_START = [";", "begin", "then", "else", "loop", "do", ">>", "abort"]
_AND_OWNERS = ["new", "interface", "with", ";", ":=", "=>", "return", "if", "when", "while"]
_ARROW_OWNERS = ["when", "with", ",", ";", "is", "then", "else", "begin", "loop", "do", "select", "exception"]
# The words that may open a construct or change the block stack.
_OPENERS = ["if", "elsif", "case", "while", "for", "and", "or", "null", "procedure", "function", "goto", "pragma", "use", "'",
            "is", "declare", "select", "loop", "record", "do", "begin", "exception", "end", "when"]

# Words and delimiters that are told apart; "" is any other token.
_NAMES = pa.array([*RESERVED_WORDS, "(", ")", "[", "]", ";", ",", ".", ":", ":=", "=>", ">>", "<>", "'", ""])
_NUMBERS = {name: number for number, name in enumerate(_NAMES.to_pylist())}

# What marks a token: the construct that starts there.
MARKS = pa.struct([("kind", pa.string()), ("name", pa.string()),
                   *[(f, pa.int32()) for f in ["line", "start_offset", "end_line", "end_offset"]],
                   ("has_others", pa.bool_()), ("has_null", pa.bool_())])


def _first_of(cases: dict[str, np.ndarray]) -> np.ndarray:
    """For each row the first name whose condition holds, else None."""
    number = np.full(len(next(iter(cases.values()))), -1)
    for i, holds in reversed([*enumerate(cases.values())]):
        number[holds] = i
    return np.array([*cases, None], object)[number]


def handlers_among(file: list[int], ops: list[str | None], frames: list[str | None]) -> dict[int, tuple[int, bool]]:
    """The alternatives of exception handlers: which block word ends each (-1 for none), and whether it holds a null statement of its own.

    ``ops`` are what the words of the files do to the stack of open blocks.
    """
    found, stack, current = {}, [], None
    for i, op in enumerate(ops):
        if op is None:
            continue
        if file[i] != current:
            stack, last, current = [], {}, file[i]  # last: the open alternative by height of the stack
        top, height = stack[-1] if stack else None, len(stack)
        if top == "EXC" and op in ("when", "pop"):
            if height in last:
                opened = last.pop(height)
                found[opened] = (i, found[opened][1])
            if op == "when":
                found[i], last[height] = (-1, False), i
        elif top == "EXC" and op == "null" and height in last:
            found[last[height]] = (-1, True)
        if op == "push":
            stack.append(frames[i])
        elif op == "begin":
            stack[height - (top == "DECL"):] = ["STMT"]
        elif op == "exception" and top in ("STMT", "DO"):
            stack[-1] = "EXC"
        elif op == "pop" and stack:
            stack.pop()
    return found


def marks_of(file: np.ndarray, line: np.ndarray, tokens: Tokens) -> tuple[np.ndarray, pa.StructArray]:
    """The code tokens that open a construct, and the construct of each.

    ``tokens`` are the code tokens of whole files, which ``file`` numbers in order.
    """
    n = len(file)
    index = np.arange(n)
    file_start = np.maximum.accumulate(np.where(np.append(True, file[1:] != file[:-1])[:n], index, 0))
    name = pc.index_in(pc.utf8_lower(tokens.text), _NAMES).fill_null(_NUMBERS[""]).to_numpy(zero_copy_only=False)
    name = np.append(name, len(_NAMES)).astype(np.uint8)  # -1 is no token, and has no name
    every = slice(None, -1)

    def at(places, *names):
        table = np.zeros(len(_NAMES) + 1, bool)
        table[[_NUMBERS[x] for x in names]] = True
        return table[name[places]]

    def upto(values):
        total = np.append(np.cumsum(values), 0)
        return total[:-1] - total[file_start - 1]

    def before(found):
        last = np.append(-1, np.maximum.accumulate(np.where(found, index, -1)))[:n]
        return np.where(last >= file_start, last, -1)

    def after(found):
        following = np.append(np.minimum.accumulate(np.where(found, index, n)[::-1])[::-1], n)[1:]
        return np.where(np.append(file, -1)[following] == file, following, -1)

    prev, following = before(np.ones(n, bool)), after(np.ones(n, bool))
    opens = at(every, "(", "[")
    depth = upto(opens.astype(np.int64) - at(every, ")", "]")) - opens
    outside = depth == 0
    record = at(every, "record")
    in_record = upto((record & ~at(prev, "end", "null")).astype(np.int64) - (record & at(prev, "end"))) > 0
    word, reserved = tokens.kind == WORD, at(every, *RESERVED_WORDS)
    tick = at(every, "'") & np.append(word, False)[following]

    # An attribute's prefix goes back over dotted names and bracketed indexes; opening
    # brackets belong to the depth they open, so they break a prefix there.
    chain = (word & (~reserved | at(every, "all"))) | at(every, ".", ")", "]") | tick
    by_depth = np.lexsort((depth + opens, file))
    level, whose, linked = (depth + opens)[by_depth], file[by_depth], chain[by_depth]
    goes_on = np.append(False, (level[1:] == level[:-1]) & (whose[1:] == whose[:-1]) & linked[:-1])[:n]
    prefix = np.empty(n, np.int64)
    prefix[by_depth] = by_depth[np.maximum.accumulate(np.where(linked & ~goes_on, index, 0))]

    o = np.flatnonzero(at(every, *_OPENERS))
    before_names = before(~((word & ~reserved) | at(every, ".", "and")))[o]
    and_owner, arrow_owner = (before(outside & at(every, *names))[o] for names in (_AND_OWNERS, _ARROW_OWNERS))
    frame_owner = before(outside & at(every, *_FRAME_OWNERS, "type", "subtype", "case", ";"))[o]
    loop_stop, is_stop, choice_stop = (after(outside & at(every, *names))[o] for names in (["loop", ";"], ["is", ";"], ["=>", ";", "others"]))
    semi = after(at(every, ";"))[o]
    one_before, one_after = np.append(prev, -1), np.append(following, -1)
    prev, following, d0, in_record = prev[o], following[o], outside[o], in_record[o]

    not_after_end = ~at(prev, "end")
    null_stmt = (at(o, "null") & at(following, ";") & d0 & ~in_record
                 & (at(prev, *_STATEMENT_START) | (at(prev, "=>") & at(arrow_owner, "when"))))
    joins_interfaces = at(before_names, "new", "interface") | (d0 & at(and_owner, "new", "interface"))
    kinds = {
        "if": at(o, "if") & not_after_end,
        "elsif": at(o, "elsif"),
        "case": at(o, "case") & not_after_end & ~(in_record & d0),
        "while": at(o, "while"),
        "for": at(o, "for") & d0 & at(loop_stop, "loop"),
        "bool_op": (at(o, "or") & ~at(prev, ";")) | (at(o, "and") & ~joins_interfaces),
        "null_stmt": null_stmt,
        "subp_body": (at(o, "procedure", "function") & d0 & ~at(prev, "with", "access", "protected")
                      & at(is_stop, "is") & ~at(one_after[is_stop], *_NOT_A_BODY_AFTER_IS)),
        "goto": at(o, "goto"),
        "pragma": at(o, "pragma"),
        "use_package": (at(o, "use") & ((prev < 0) | at(prev, ";", "is", "declare", "private", "begin", "generic"))
                        & ~at(following, "type", "all")),
        "attribute": tick[o]}

    owned = at(frame_owner, *_FRAME_OWNERS) | (at(frame_owner, "type") & at(one_before[frame_owner], "task", "protected"))
    is_frame = at(o, "is") & owned & ~at(following, *_NOT_A_BODY_AFTER_IS)
    frame = _first_of({
        "DECL": d0 & (is_frame | at(o, "declare")),
        **{x.upper(): d0 & at(o, x) & not_after_end for x in ("if", "case", "select", "loop")},
        "RECORD": d0 & at(o, "record") & ~at(prev, "end", "null"),
        "DO": d0 & at(o, "do")})
    op = _first_of({
        "push": np.not_equal(frame, None),
        "begin": d0 & at(o, "begin"),
        "exception": d0 & at(o, "exception") & ~at(prev, ":"),
        "pop": d0 & at(o, "end"),
        "when": d0 & at(o, "when") & at(choice_stop, "=>", "others"),
        "null": d0 & null_stmt})
    handlers = handlers_among(file[o].tolist(), op.tolist(), frame.tolist())
    when, ends = np.array([*handlers], np.int64), np.array([end for end, _ in handlers.values()], np.int64)
    is_handler, has_null = np.zeros(len(o), bool), np.zeros(len(o), bool)
    is_handler[when], has_null[when] = True, [null for _, null in handlers.values()]
    kind = _first_of({**kinds, "handler": is_handler})

    # Pragmas and attributes are named by what follows; a literal there stands for its kind.
    named = at(o, "pragma") | tick[o]
    names = np.array([*_NAMES.to_pylist(), None], object)[name[o]]
    beside = following[named]
    literal = np.append(~np.isin(tokens.kind, [WORD, DELIMITER]), False)[beside]
    names[named] = pc.utf8_lower(tokens.text.take(pa.array(beside, mask=beside < 0))).to_numpy(zero_copy_only=False)
    names[np.flatnonzero(named)[literal]] = [f"<{KINDS[k]}>" for k in tokens.kind[beside[literal]].tolist()]

    line, start, end = (np.append(x, 0).astype(np.int32) for x in (line, tokens.start, tokens.end))
    first = np.where(tick[o], prefix[o], o)
    last_semi = at(o, "null", "goto", "pragma", "use") & (semi >= 0)
    last = np.where(tick[o], following, np.where(last_semi, semi, o))
    # An alternative ends before the word that ends it.
    last[when] = np.where(ends >= 0, prev[ends], o[when]) if len(when) else last[when]
    one = np.not_equal(kind, None)
    fields = [pa.array(kind[one], pa.string()), pa.array(names[one], pa.string()),
              *[pa.array(x[one]) for x in (line[first], start[first], line[last], end[last])],
              *[pa.array(x[one], mask=~is_handler[one]) for x in (at(choice_stop, "others"), has_null)]]
    return o[one], pa.StructArray.from_arrays(fields, fields=list(MARKS))


def mark_constructs(elements: DataFrame) -> DataFrame:
    """``elements`` with ``construct``, the kind, name and extent of the construct that a token opens, in place of their marks."""
    return elements.withColumnRenamed("marks", "construct")


def handlers_of(marked: DataFrame) -> DataFrame:
    """The exception handlers among marked elements."""
    return marked.where(F.col("construct.kind") == "handler").select(*FILE, "construct.*")


def constructs_of(marked: DataFrame, handlers: DataFrame) -> DataFrame:
    """All constructs of marked elements and their ``handlers``."""
    simple = marked.where(F.col("construct.kind") != "handler").select(*FILE, "construct.*")
    return simple.select(*CONSTRUCT_COLUMNS).unionByName(handlers)


def source_constructs(tokens: DataFrame) -> DataFrame:
    """project_id, path, kind, name, line, start_offset, end_line, end_offset, has_others, has_null.

    kinds: if, elsif, case, for, while, bool_op, handler, null_stmt, subp_body,
    goto, pragma, use_package, attribute.  Positions start at the construct's
    first token; the end is that of its last token, on that token's own line.
    """
    return mark_constructs(tokens).where(F.col("construct.kind").isNotNull()).select(*FILE, "construct.*")
