"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or one optional system turn and then pairs of a user and an assistant turn.
The cheapest repair is found by weighted interval parsing. The grammar is in Chomsky normal form: a symbol
``(p, q)`` stands for turns that lead an acceptor of sound conversations from state p to state q, and
``(p, q) -> (p, r) (r, q)``. The cell of a span holds the least (cost, audit) of each symbol. Any derivation is
in some state where a span is cut, so one cut gives the same cell as trying all of them; spans are
combined with their neighbours, doubling in length.

The audit has one letter for each edit: K keeps a turn, R gives it to the user or assistant, D deletes it and I
inserts an empty turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carbonbook.llm.sorted_runs import map_stream, runs

RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Where the acceptor goes from a state with a turn of system, user or assistant.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND = (0, 3)
BLANKS = "\t\n\x0b\x0c\r "
#: Turn numbers are parsed in blocks of this many, so that a long conversation is spread over tasks.
BLOCK_BITS = 12

Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Audits of equal cost over the same turns are never prefixes of each other, so the least ones stay
    least when they are joined.
    """
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, then) in right.items():
            if start == r:
                found = (cost + more, audit + then)
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _inserted() -> Cell:
    """The cell of a place between turns: any number of insertions."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    one = cell | {(p, q): (INSERT, "I") for (p, role), q in MOVES.items() if role != "s"}
    while (more := join_cells(cell, one)) != cell:
        cell = more
    return cell


INSERTED = _inserted()


@lru_cache(16)
def _turn(role: str, fault: str) -> Cell:
    """The cell of one turn and of what is inserted before it.

    The two letters of a turn's mark are its role's first (or "-" for roles that no sound conversation has)
    and its fault: b blank, d duplicate, t truncated, or "-".
    """
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        edits |= {(p, q): (RENAME + extra, "R") for (p, other), q in MOVES.items() if other != "s"}
        edits |= {(p, q): (extra, "K") for (p, other), q in MOVES.items() if other == role}
    return join_cells(INSERTED, edits)


def combine(cells: list[Cell]) -> Cell:
    """Combine the cells of neighbouring spans, bottom up."""
    while len(cells) > 1:
        odd = cells[len(cells) & ~1:]
        cells = [join_cells(a, b) for a, b in zip(cells[::2], cells[1::2])] + odd
    return cells[0] if cells else {(p, p): (0, "") for p in range(4)}


@lru_cache(20_000)
def _short_span(marks: str) -> Cell:
    return combine([_turn(r, f) for r, f in zip(marks[::2], marks[1::2])])


def span_cell(marks: str) -> Cell:
    """The cell of consecutive turns, of which short spans recur and are remembered."""
    return combine([_short_span(marks[i:i + 32]) for i in range(0, len(marks), 32)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """The least cost and audit that turn a whole conversation into a sound one."""
    whole = join_cells(cell, INSERTED)
    return min(whole[0, q] for q in SOUND if (0, q) in whole)


def _spoken(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one blank, and what orders turns of the same number."""
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    return known.withColumns({"head": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})


_ORDER = ["turn", "role", "head", "digest"]


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Returns conv_id; gaps (numbers
    missing between the first and last turn); the turns that are blank, duplicate (role and text stood
    earlier) or truncated (no end mark), each by its first fault; illegal (neighbours whose speakers do not
    follow each other); cost and audit of the cheapest repair, of equal ones the least audit in ASCII order.

    Turns without a number come first; those of one number are ordered by role and text. Null roles and
    texts are one blank; turns without a conv_id form one conversation. An empty table gives no rows.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    visible, role = F.rtrim("text", F.lit(BLANKS)), F.left("role", F.lit(1))
    fault = F.when(F.col("blank"), "b").when(F.row_number().over(seen) > 1, "d").when(~F.col("ended"), "t").otherwise("-")
    # Only marks travel, not texts.
    marked = (_spoken(turns).select("conv_id", "turn", "role", "head", "digest", (visible == "").alias("blank"),
                                    F.right(visible, F.lit(1)).isin(".", "!", "?").alias("ended"))
              .withColumn("mark", F.concat(F.when(role.isin("s", "u", "a"), role).otherwise("-"), fault))
              .withColumn("block", F.shiftright("turn", BLOCK_BITS)))
    blocks = (marked.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", *_ORDER)
              .select("conv_id", "block", "turn", "mark"))
    spans = map_stream(blocks, _block_spans, "conv_id long, block long, marks string, first long, last long, numbers long, "
                                             "cell array<struct<p: int, q: int, cost: long, audit: string>>")
    ordered = spans.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return map_stream(ordered, _whole_conversations, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                                     "illegal long, cost long, audit string")


def _block_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Parse the turns of each block of a conversation."""
    for (conv_id, block), parts in runs(batches, 2):
        marks, first, last, numbers = [], None, None, 0
        for part in parts:
            marks += part.column(3).to_pylist()
            for turn in part.column(2).to_pylist():
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
        joined = "".join(marks)
        yield conv_id, block, joined, first, last, numbers, [(*pq, *least) for pq, least in span_cell(joined).items()]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Join the spans of each conversation; together they are as long as its audit."""
    for (conv_id,), parts in runs(batches, 1):
        spans = [row for part in parts for row in part.to_pylist()]
        marks = "".join(s["marks"] for s in spans)
        roles, faults = marks[::2], marks[1::2]
        numbered = [s for s in spans if s["numbers"]]
        gaps = numbered[-1]["last"] - numbered[0]["first"] + 1 - sum(s["numbers"] for s in numbered) if numbered else 0
        follow = sum(roles.count(pair) for pair in ("su", "ua", "au"))
        cells = [{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in s["cell"]} for s in spans]
        yield conv_id, gaps, *(faults.count(f) for f in "bdt"), len(roles) - 1 - follow, *cheapest(combine(cells))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of every turn after the repairs of ``conversation_repairs``.

    Each partition holds whole conversations in order. Their turns are streamed, so a task's memory does
    not depend on the length of a conversation's texts.
    """
    plans = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.col("audit").alias("text"), F.lit("").alias("head"), F.lit(b"").alias("digest"))
    both = plans.unionByName(_spoken(turns).withColumn("kind", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER)
    return map_stream(ordered.select("conv_id", "role", "text"), _apply_repairs, "conv_id long, position long, role string, text string")


def _apply_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (conv_id,), parts in runs(batches, 1):
        rows = (row for part in parts for row in zip(part.column(1).to_pylist(), part.column(2).to_pylist()))
        _, audit = next(rows)
        position, system = 0, (len(audit) - audit.count("D")) % 2
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if (position - system) % 2 else "user"
            yield conv_id, position, role, text
            position += 1


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of ``repaired_turns``: the digest of its lines ``role:text``."""
    return map_stream(repaired, _digests, "conv_id long, repaired_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (conv_id,), parts in runs(batches, 1):
        digest, between = hashlib.sha256(), ""
        for part in parts:
            for role, text in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield conv_id, digest.hexdigest()
