"""Repairing the structure of conversations at least cost.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, the assistant last; or no turn at all.  Turns may be kept, given the other
role, deleted or inserted empty.  Blank turns and repeats of an earlier turn are deleted;
keeping one that breaks off in mid-sentence costs extra.

What the best edits are depends only on each turn's role and fault, so a conversation is
written as one letter a turn.  Read from their ends, these signatures share most of their
suffixes: a word graph keeps each suffix once and knows, for every state of the grammar,
the least cost to the end and the edit that starts the best way there.  Distinct
signatures are sorted by their ends before they are dealt to tasks, so suffixes meet.

Turns are ordered by turn number (null first), then role and text.  Only short keys of the
turns are gathered to write a signature; texts are read once, in order, as a stream, so a
conversation of any length passes through flat memory.

Defined results: a null role or text counts as empty; a null conversation id is an id like
others; rows that repeat are repeats of a turn; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.lookups import looked_up
from sieve.llm.words import slices
from sieve.session import written

WHITE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
# Grammar states are named by the last role's initial; "" is the start.
STATES = ("", "s", "u", "a")
KEPT = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
NEVER = 1 << 60
MOST_NODES = 2_000_000
# Common signatures up to this length are broadcast, at most 2^15 of them (a few megabytes).
SHORT_SIGNATURE, FREQUENT_SIGNATURES = 64, 1 << 15
TURN_BLOCK = 4096


def next_role(state: str) -> str:
    """The role of a turn that is inserted or given another role after ``state``."""
    return "assistant" if state == "u" else "user"


class RepairGraph:
    """A word graph of signatures, shared from their ends, with the best repair from every node.

    Letters: s, u, a for the roles' initials and o for others; capitals for turns that break
    off; x for turns that must go.
    """

    def __init__(self):
        self.nodes: dict[tuple[str, int], int] = {}
        self.after = [0]
        # Per node and state: cost to the end, and the first edit on the way ("" at the end).
        self.best = [self._with_inserts({"": (0, ""), "s": (NEVER, ""), "u": (NEVER, ""), "a": (0, "")})]

    @staticmethod
    def _with_inserts(best: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
        for _ in STATES:  # an insert may pay only after another one
            for state in STATES:
                best[state] = min(best[state], (INSERT + best[next_role(state)[0]][0], "I"))
        return best

    def node(self, letter: str, after: int) -> int:
        """The node that reads ``letter`` and goes on at ``after``; of equal costs the first letter in ASCII wins."""
        found = self.nodes.get((letter, after))
        if found is not None:
            return found
        rest, initial, best = self.best[after], letter.lower(), {}
        extra = BROKEN_OFF if letter.isupper() else 0
        for state in STATES:
            ways = [(DELETE + rest[state][0], "D")]
            if letter != "x":
                ways.append((REROLE + extra + rest[next_role(state)[0]][0], "R"))
                if (state, initial) in KEPT:
                    ways.append((extra + rest[initial][0], "K"))
            best[state] = min(ways)
        self.after.append(after)
        self.best.append(self._with_inserts(best))
        self.nodes[letter, after] = len(self.after) - 1
        return len(self.after) - 1

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost of a sound conversation and the initials of its edits, in order."""
        node = 0
        for letter in reversed(signature):
            node = self.node(letter, node)
        cost, edits, state, at = self.best[node][""][0], [], "", 0
        while edit := self.best[node][state][1]:
            edits.append(edit)
            if edit in "RI":
                state = next_role(state)[0]
            elif edit == "K":
                state = signature[at].lower()
            if edit != "I":
                node, at = self.after[node], at + 1
        return cost, "".join(edits)


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn's place, role initial and first fault, without its text."""
    trimmed = F.rtrim("text", F.lit(WHITE))
    keys = turns.select("id", "turn", "role", "digest", (trimmed == "").alias("empty"), F.right(trimmed, F.lit(1)).alias("last"))
    same = Window.partitionBy("id", "role", "digest").orderBy("turn")
    order = Window.partitionBy("id").orderBy("turn", "role", "digest")
    fault = (
        F.when(F.col("empty"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    initial = F.left("role", F.lit(1))
    return (
        keys.withColumn("copy", F.row_number().over(same))
        .select("id", "turn", "role", "digest", initial.alias("initial"), fault.alias("fault"))
        .withColumn("place", F.row_number().over(order))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
        .withColumn("pair", F.concat(F.lag("initial").over(order), "initial"))
    )


def conversation_faults(turns: DataFrame) -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, signature) for every conversation."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    faults = ("blank", "duplicate", "truncated")
    # Letters are joined block by block, so that even a huge conversation is held as a string only.
    blocks = (
        judged_turns(turns)
        .withColumn("letter", letter)
        .groupBy("id", F.floor(F.col("place") / TURN_BLOCK).alias("block"))
        .agg(
            *(F.count_if(F.col("fault") == name).alias(name) for name in faults),
            F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.count_if("new_turn").alias("turns"),
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
            F.expr("listagg(letter) WITHIN GROUP (ORDER BY place)").alias("letters"),
        )
    )
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0))
    return blocks.groupBy("id").agg(
        gaps.cast("bigint").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*faults, "illegal")),
        F.expr("listagg(letters) WITHIN GROUP (ORDER BY block)").alias("signature"),
    )


def best_repairs(signatures: DataFrame) -> DataFrame:
    """``signatures(signature, ...)``, distinct, with cost and audit (the initials of the edits)."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = RepairGraph()
        for batch in batches:
            found = []
            for signature in batch.column("signature").to_pylist():
                if len(graph.after) > MOST_NODES:
                    graph = RepairGraph()
                found.append(graph.repair(signature))
            yield batch.append_column("cost", pa.array([c for c, _ in found], pa.int64())).append_column(
                "audit", pa.array([a for _, a in found], pa.string())
            )

    by_end = F.reverse("signature")
    schema = signatures.withColumn("cost", F.lit(0).cast("bigint")).withColumn("audit", F.lit("")).schema
    return signatures.repartitionByRange(by_end).sortWithinPartitions(by_end).mapInArrow(solve, schema)


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, each conversation led by a row with its audit, to the repaired turns."""
    conversation, audit, at, state, place = None, "", 0, "", 0
    names = ["id", "place", "edit", "role", "text"]

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, place
        while audit[at : at + 1] == "I":
            role = next_role(state)
            at, state, place = at + 1, role[0], place + 1
            yield conversation, place, "I", role, ""

    for batch in slices(batches, "text"):
        out: list[tuple] = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text"))):
            if row[1] is not None:
                out += inserted()
                conversation, audit, at, state, place = row[0], row[1], 0, "", 0
                continue
            out += inserted()
            edit, role = audit[at], row[2]
            at += 1
            if edit != "D":
                role = next_role(state) if edit == "R" else role
                state, place = role[0], place + 1
                out.append((conversation, place, edit, role, row[3]))
        kinds = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names)
    if rest := list(inserted()):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rest), kinds)], names)


class ConversationRepair:
    """Faults and repaired turns of ``conversations``, whose columns are named by the arguments."""

    def __init__(self, conversations: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.id_column = id_column
        self.turns = conversations.select(
            F.col(id_column).alias("id"),
            F.col(turn).cast("bigint").alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).withColumn("digest", F.unhex(F.sha2("text", 256)))
        found = written(conversation_faults(self.turns), "conversation-faults")
        signatures = written(found.groupBy("signature").agg(F.count("*").alias("conversations")), "signatures")
        repairs = written(best_repairs(signatures), "repairs")
        short = F.length("signature") <= SHORT_SIGNATURE
        self.audited = looked_up(found, repairs, ["signature"], "conversations", FREQUENT_SIGNATURES, short)

    def report(self) -> DataFrame:
        """(id, gaps, blank, duplicate, truncated, illegal, cost, audit) for every conversation."""
        return self.audited.drop("signature", "conversations").withColumnRenamed("id", self.id_column)

    def repaired_turns(self) -> DataFrame:
        """(id, place, edit, role, text): the turns of the repaired conversations.

        Those of one conversation stand one after another, in order, in one partition.
        """
        heads = self.audited.select("id", "audit")
        rows = self.turns.unionByName(heads, allowMissingColumns=True)
        # A conversation's head has no role, so it comes before its first turn.
        dealt = rows.repartition("id").sortWithinPartitions("id", F.col("role").isNotNull(), "turn", "role", "digest")
        kind = rows.schema["id"].dataType.simpleString()
        schema = f"id {kind}, place bigint, edit string, role string, text string"
        return dealt.select("id", "audit", "role", "text").mapInArrow(_applied, schema).withColumnRenamed("id", self.id_column)


def conversation_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, digest): SHA-256 over ``role:text`` of all turns, joined by line feeds.

    ``repaired`` has each conversation's turns in order in one partition, as repaired_turns()
    returns them; they are hashed as they pass.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, running = None, None
        for batch in slices(batches, "text"):
            done = []
            for key, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "place", "role", "text"))):
                if place == 1:
                    if running:
                        done.append((conversation, running.hexdigest()))
                    conversation, running = key, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield table(done, batch.schema.field("id").type)
        if running:
            yield table([(conversation, running.hexdigest())], batch.schema.field("id").type)

    def table(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["id", "digest"])

    rows = repaired.select(F.col(id_column).alias("id"), "place", "role", "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, digest string").withColumnRenamed("id", id_column)


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation."""
    repair = ConversationRepair(conversations)
    digests = conversation_digests(repair.repaired_turns()).withColumnRenamed("conv_id", "repaired_id")
    report = repair.report()
    return report.join(digests, report.conv_id.eqNullSafe(digests.repaired_id), "left").select(
        *report.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
