"""Repair conversation structure with minimum-cost edits. See ``edit_path`` for the rules and the algorithm.

A normal-sized conversation is a single chunk, planned in one task. A longer one is split into chunks that are planned
in parallel with the same result: each chunk computes its state transition costs, a backward scan over those costs
records the remaining cost after each chunk, and a forward scan finds each chunk's entry state on the optimal path.
The planner receives one character per row; the texts stay in the JVM.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    desc,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from boxwright.functions.sql import exprs, literal, named
from boxwright.llm.documents import pack_columns, unpack_columns
from boxwright.llm.edit_path import (
    DOOMED,
    END,
    TERMINAL_COSTS,
    START,
    STATES,
    EditCosts,
    EditPlanner,
)
from boxwright.llm.plans import stored
from boxwright.llm.tasks import map_rows
from boxwright.plans.crowds import Crowds
from boxwright.plans.lookups import materialize_lookup_and_check_rows
from boxwright.plans.ordered import OrderedGroups, over
from boxwright.plans.shaping import with_columns_once

FAULTS = ("blank", "duplicate", "truncated")
REPORT_COUNTS = ("gaps", *FAULTS, "illegal", "cost")

# Allowed role transitions, as pairs of role initials.
_VALID_TRANSITIONS = ("su", "ua", "au")
_SORT_COLUMNS = ["turn", "role", "text"]
_CHUNK_KEY = ["conversation", "piece"]
_ROW_BYTES = "(octet_length(role) + octet_length(text) + 128L)"
_TRIMMED = f"trim(TRAILING {literal(' \t\n\v\f\r')} FROM text)"
_FAULT = f"""CASE WHEN {_TRIMMED} = '' THEN 'blank' WHEN NOT is_first THEN 'duplicate'
                  WHEN NOT ({" OR ".join(f"endswith({_TRIMMED}, '{mark}')" for mark in ".!?")}) THEN 'truncated' END"""
_ROLE_INITIAL = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_TURN_CODE = f"CASE WHEN fault IS NULL THEN {_ROLE_INITIAL} WHEN fault = 'truncated' THEN upper({_ROLE_INITIAL}) ELSE '{DOOMED}' END"


@dataclass(frozen=True)
class RepairPlan:
    """The planned edits for all conversations.

    Attributes:
        whole: One row per normal-sized conversation, with an ``edits`` array.
        divided: One row per chunk (``piece``) of the long conversations, with the same schema. None if there are none.
    """

    whole: DataFrame
    divided: DataFrame | None

    def edit_log(self) -> DataFrame:
        """Return one row per edit: ``conv_id``, 0-based ``step``, ``edit``, ``cost``, ``fault``, ``turn``, old and new role."""
        edits = self._pieces().selectExpr(
            "conversation.conv_id", "first_step", "posexplode(edits) AS (place, done)"
        )
        fields = (
            f"done.{name}"
            for name in ("edit", "cost", "fault", "turn", "old_role", "role")
        )
        return edits.selectExpr("conv_id", "first_step + place AS step", *fields)

    def turns(self) -> DataFrame:
        """Return the repaired conversations with the input columns plus each row's ``edit``.

        ``turn`` is renumbered from 0. Inserted rows have empty text and null in all pass-through columns.
        """
        retained_edits = (
            "posexplode(filter(edits, done -> done.edit != 'D')) AS (place, done)"
        )
        rows = (
            self._pieces()
            .selectExpr("conversation", "first_turn", retained_edits)
            .select("*", "done.given.*")
        )
        overrides = {name: f"done.{name}" for name in ("role", "text", "edit")}
        return unpack_columns(
            rows, conv_id="conversation.conv_id", turn="first_turn + place", **overrides
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` summarising the original conversation and its repair.

        ``gaps`` counts missing turn numbers, ``illegal`` counts invalid role transitions, and each column in ``FAULTS``
        counts rows with that fault. ``audit`` concatenates the edit initials and ``cost`` is the total edit cost.
        ``repaired_sha256`` is the digest of the ``role:text`` lines. Partial digests cannot be merged, so the chunks
        of a long conversation are streamed sequentially through one task.
        """
        gaps = "coalesce(last_no - first_no + 1 - n_numbers, 0) AS gaps"
        digest = "sha2(coalesce(lines, ''), 256) AS repaired_sha256"
        report = _chunk_stats(self.whole).selectExpr(
            "conversation", gaps, *REPORT_COUNTS[1:], "audit", digest
        )
        if self.divided is not None:
            schema = report.drop("conversation").schema.toDDL()
            report = report.unionByName(
                _scan_chunks(
                    _chunk_stats(self.divided), asc("piece"), _merge_chunk_stats, schema
                )
            )
        return report.selectExpr("conversation.conv_id", "* EXCEPT (conversation)")

    def _pieces(self) -> DataFrame:
        return (
            self.whole if self.divided is None else self.whole.unionByName(self.divided)
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_bytes: int = 2**22
) -> RepairPlan:
    """Plan the minimum-cost repair of each conversation, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn (nulls first), then role and text. Roles are identified by their initial. A row's fault is
    the first that applies: ``blank`` (only whitespace), ``duplicate`` (same role and text as an earlier row, including
    exact duplicates) or ``truncated`` (not ending in ``.``, ``!`` or ``?``). Blank and duplicate rows must be deleted.
    Ties between equal-cost repairs are broken by the ASCII order of their edit initials.

    A null role or text becomes a single space, and rows with a null id form one conversation. Texts are compared in
    full regardless of length, empty input produces no rows, and other columns pass through regardless of their names.
    ``piece_bytes`` limits how much of a conversation is collected into one row and does not affect the result.
    """
    planner = EditPlanner(costs)
    core_columns = {"conversation": "struct(conv_id)", "turn": "bigint(turn)"}
    core_columns |= {name: f"coalesce({name}, ' ')" for name in ("role", "text")}
    rows = pack_columns(turns, *named(**core_columns)).selectExpr(
        *core_columns, f"struct(* EXCEPT ({', '.join(core_columns)})) AS given"
    )
    # These fields only preserve column order, so clear them to avoid carrying the text twice.
    rows = rows.withColumn(
        "given",
        col("given").withField("row_text", lit("")).withField("row_role", lit("")),
    )

    sizes = rows.groupBy("conversation").agg(*named(crowd_size=f"sum({_ROW_BYTES})"))
    oversized, has_oversized = materialize_lookup_and_check_rows(
        sizes.where(f"crowd_size > {piece_bytes}")
    )
    skewed_keys = Crowds(
        ["conversation"], oversized if has_oversized else None, piece_bytes
    )
    chunked = (
        _with_edits(
            _split_into_chunks(skewed_keys.inside(rows), planner, piece_bytes), planner
        )
        if skewed_keys
        else None
    )
    return RepairPlan(
        _with_edits(_build_single_chunks(skewed_keys.outside(rows)), planner), chunked
    )


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    numbered = rows.withColumns(
        exprs(
            position=f"row_number() {over(['conversation'], _SORT_COLUMNS)}", piece="0L"
        )
    )
    is_first = exprs(
        is_first=f"row_number() {over(['conversation', 'role', 'text'], ['position'])} = 1"
    )
    boundary_columns = exprs(
        codes=f"concat(codes, '{END}')",
        state=str(START),
        after=literal(map(float, TERMINAL_COSTS)),
    )
    return _collect_chunks(numbered.withColumns(is_first)).withColumns(
        boundary_columns | exprs(first_step="0L", first_turn="0L")
    )


def _split_into_chunks(
    rows: DataFrame, planner: EditPlanner, piece_bytes: int
) -> DataFrame:
    """Split long conversations into chunks, each with its entry ``state`` and the remaining costs ``after`` it."""
    # A unique id breaks ties, so even a long run of identical rows can be split.
    rows_with_id = stored(rows.withColumn("serial", monotonically_increasing_id()))
    ordered = OrderedGroups.of(
        rows_with_id, ["conversation"], [*_SORT_COLUMNS, "serial"]
    )
    numbered = stored(ordered.running_sums(position="1", reach=_ROW_BYTES).result())
    first_occurrences = numbered.groupBy("conversation", "role", "text").agg(
        *named(position="min(position)", is_first="true")
    )
    flagged = numbered.join(
        first_occurrences.drop("role", "text"), ["conversation", "position"], "left"
    ).fillna(False, "is_first")
    chunks = stored(
        _collect_chunks(flagged.withColumns(exprs(piece=f"reach DIV {piece_bytes}")))
    )

    def compute_transition_costs(chunk_id: int, codes: str) -> tuple:
        return chunk_id, planner.crossing_costs(codes)

    def scan_backward(reversed_chunks: Iterable[tuple]) -> Iterator[tuple]:
        end_marker, costs_after = END, planner.costs_before(END)
        for chunk_id, cost_matrix in reversed_chunks:
            yield chunk_id, end_marker, TERMINAL_COSTS if end_marker else costs_after
            end_marker, costs_after = "", [
                min(map(add, costs_by_exit, costs_after))
                for costs_by_exit in cost_matrix
            ]

    def compute_path_stats(
        chunk_id: int, codes: str, costs_after: list[float]
    ) -> tuple:
        paths = (
            list(planner.cheapest_edits(codes, state, costs_after)) for state in STATES
        )
        return chunk_id, [
            (path[-1].state, len(path), sum(edit.letter != "D" for edit in path))
            for path in paths
        ]

    def scan_forward(ordered_chunks: Iterable[tuple]) -> Iterator[tuple]:
        state, first_step, first_turn = START, 0, 0
        for chunk_id, stats_by_entry in ordered_chunks:
            yield chunk_id, state, first_step, first_turn
            state, n_steps, n_turns = stats_by_entry[state]
            first_step = first_step + n_steps
            first_turn = first_turn + n_turns

    transition_costs = _map_chunks(
        chunks.select(*_CHUNK_KEY, "codes"),
        compute_transition_costs,
        "piece bigint, crossing array<array<double>>",
    )
    remaining_costs = stored(
        _scan_chunks(
            transition_costs,
            desc("piece"),
            scan_backward,
            "piece bigint, ending string, after array<double>",
        )
    )
    chunks = chunks.join(remaining_costs, _CHUNK_KEY).withColumns(
        exprs(codes="concat(codes, ending)")
    )
    path_stats = _map_chunks(
        chunks.select(*_CHUNK_KEY, "codes", "after"),
        compute_path_stats,
        "piece bigint, by_entry array<array<int>>",
    )
    entry_states = _scan_chunks(
        path_stats,
        asc("piece"),
        scan_forward,
        "piece bigint, state int, first_step bigint, first_turn bigint",
    )
    return chunks.join(stored(entry_states), _CHUNK_KEY)


def _collect_chunks(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per chunk, with its ordered ``members`` and their ``codes``."""
    encoded = rows.withColumns(exprs(fault=_FAULT)).withColumns(exprs(code=_TURN_CODE))
    members = """array_sort(collect_list(struct(position, turn, role, text, fault, code, given)),
                            (a, b) -> int(a.position - b.position))"""
    return (
        encoded.groupBy(*_CHUNK_KEY)
        .agg(*named(members=members))
        .withColumns(exprs(codes="array_join(members.code, '')"))
    )


def _with_edits(pieces: DataFrame, planner: EditPlanner) -> DataFrame:
    """Plan the edits for each chunk and pair them with the rows they apply to."""
    plan_type = DataType.fromDDL(
        "array<struct<edit string, cost bigint, role string, member int>>"
    )
    arrow_type = to_arrow_type(plan_type)

    def plan_chunk(codes: str, state: int, *costs_after: float) -> list[tuple]:
        member_ids = iter(range(len(codes)))
        edits = planner.cheapest_edits(codes, state, costs_after)
        return [
            (
                edit.letter,
                edit.cost,
                edit.role,
                None if edit.letter == "I" else next(member_ids),
            )
            for edit in edits
        ]

    def plan_batch(
        codes: pa.Array, states: pa.Array, remaining_costs: pa.Array
    ) -> pa.Array:
        # Cache the plans, since most conversations follow one of a few patterns.
        cached_plan = lru_cache(1024)(plan_chunk)
        inputs = zip(codes.to_pylist(), states.to_pylist(), remaining_costs.to_pylist())
        return pa.array(
            [
                cached_plan(code, state, *costs_after)
                for code, state, costs_after in inputs
            ],
            arrow_type,
        )

    member = "get(members, step.member)"
    edits = f"""transform(plan, step -> struct(
                    step.edit AS edit, step.cost AS cost, {member}.fault AS fault, {member}.turn AS turn,
                    {member}.role AS old_role, coalesce(step.role, {member}.role) AS role,
                    coalesce({member}.text, '') AS text, {member}.given AS given))"""
    planned = pieces.withColumn(
        "plan", arrow_udf(plan_batch, plan_type)("codes", "state", "after")
    )
    return with_columns_once(planned, edits=edits).select(
        *_CHUNK_KEY, "first_step", "first_turn", "edits"
    )


def _chunk_stats(pieces: DataFrame) -> DataFrame:
    """Compute per-chunk report statistics, in the column order that ``_merge_chunk_stats`` expects."""
    enriched = with_columns_once(
        pieces,
        numbers="array_distinct(array_compact(edits.turn))",
        initials="transform(array_compact(edits.old_role), role -> left(role, 1))",
    )
    is_illegal = f"place > 0 AND concat(initials[place - 1], initial) NOT IN {_VALID_TRANSITIONS}"
    lines = "transform(edits, done -> IF(done.edit = 'D', NULL, concat(done.role, ':', done.text)))"
    return enriched.select(
        *_CHUNK_KEY,
        *named(
            first_no="array_min(numbers)",
            last_no="array_max(numbers)",
            n_numbers="bigint(size(numbers))",
        ),
        *named(
            opening="initials[0]",
            closing="element_at(initials, -1)",
            audit="array_join(edits.edit, '')",
        ),
        *named(
            lines=f"IF(array_max(edits.edit) = 'D', NULL, array_join({lines}, '\\n'))"
        ),
        *named(
            **{
                fault: f"bigint(size(edits) - size(array_remove(edits.fault, '{fault}')))"
                for fault in FAULTS
            }
        ),
        *named(
            illegal=f"bigint(size(filter(initials, (initial, place) -> {is_illegal})))"
        ),
        *named(cost="aggregate(edits.cost, 0L, (total, cost) -> total + cost)"),
    )


def _merge_chunk_stats(pieces: Iterable[tuple]) -> Iterator[tuple]:
    totals = dict.fromkeys(REPORT_COUNTS, 0)
    audits = []
    digest = hashlib.sha256()
    prev_no, prev_initial, separator = None, None, b""
    for (
        _,
        first_no,
        last_no,
        n_numbers,
        first_initial,
        last_initial,
        audit,
        lines,
        *counts,
    ) in pieces:
        for name, count in zip(REPORT_COUNTS[1:], counts):
            totals[name] += count
        if n_numbers:
            boundary_gap = 0 if prev_no is None else max(0, first_no - prev_no - 1)
            totals["gaps"] += boundary_gap + last_no - first_no + 1 - n_numbers
            prev_no = last_no
        totals["illegal"] += (
            prev_initial is not None
            and prev_initial + first_initial not in _VALID_TRANSITIONS
        )
        prev_initial = last_initial
        audits.append(audit)
        if lines is not None:
            digest.update(separator + lines.encode())
            separator = b"\n"
    yield *totals.values(), "".join(audits), digest.hexdigest()


def _map_chunks(
    pieces: DataFrame, func: Callable[..., tuple], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to the columns that follow ``conversation`` in each row."""
    schema = StructType(
        [pieces.schema["conversation"], *StructType.fromDDL(output_ddl)]
    )
    return map_rows(
        pieces,
        lambda rows: ((conversation, *func(*rest)) for conversation, *rest in rows),
        schema,
    )


def _scan_chunks(
    pieces: DataFrame,
    order: Column,
    func: Callable[[Iterable[tuple]], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Stream each conversation's chunks through ``func`` in the given order, omitting the leading key column."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, itemgetter(0)):
            yield from (
                (conversation, *result) for result in func(row[1:] for row in group)
            )

    sorted_chunks = pieces.repartition("conversation").sortWithinPartitions(
        "conversation", order
    )
    return map_rows(
        sorted_chunks,
        process_partition,
        StructType([pieces.schema["conversation"], *StructType.fromDDL(output_ddl)]),
    )
