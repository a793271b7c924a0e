"""Conversations as training text from a declarative template, and back.

A template names the markers around a turn, the roles whose texts are learnt and the order in which
roles may follow each other.  Text that looks like a marker is broken up by backslashes, so a reader
finds the turns again whatever they say.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``after_role``, its text and ``closing``.

    Each marker needs two characters or more.  ``order`` gives the roles that may follow each role,
    ``ends`` the roles that may come last.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = " </turn>\n"
    learnt: tuple[str, ...] = ("assistant",)
    order: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


TEMPLATE = ChatTemplate()


def _escaped(text: Column, *markers: str) -> Column:
    """``text`` with a backslash before each backslash and inside all that starts like one of the markers."""
    inside = [f"(?<={re.escape(m[0])}){re.escape(m[1])}" for m in markers]
    return F.regexp_replace(text, "(" + "|".join([r"\\", *inside]) + ")", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _checked(roles: Column, template: ChatTemplate) -> Column:
    """The last role of the longest legal beginning, and how many turns it has."""
    legal = F.array(*[F.lit(f"{a}\n{z}") for a, after in template.order.items() for z in after])
    begin = F.struct(F.lit(START).alias("role"), F.lit(0).alias("turns"), F.lit(True).alias("legal"))

    def step(state: Column, role: Column) -> Column:
        fits = state.legal & F.array_contains(legal, F.concat_ws("\n", state.role, role))
        return F.struct(F.when(fits, role).otherwise(state.role).alias("role"),
                        (state.turns + fits.cast("int")).alias("turns"), fits.alias("legal"))

    return F.aggregate(roles, begin, step)


def format_chats(rows: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation in ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` are pieces of text in order, each with a ``loss`` flag; joined they are the formatted
    conversation.  ``legal`` says whether the roles follow the template's order to a permitted end, and
    ``legal_turns`` how many turns do; other conversations are formatted all the same.

    Turns are taken in order of ``turn``, nulls first; ties by role, then text.  A null role or text
    counts as empty, and rows without ``conv_id`` form one conversation.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.opening), _escaped(t.role, template.opening, template.closing.strip(), template.after_role),
                           F.lit(template.after_role))
        pieces = ((opening, F.lit(False)), (_escaped(t.text, template.opening, template.closing.strip()), t.role.isin(*template.learnt)),
                  (F.lit(template.closing), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces])

    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("state", _checked(F.col("turns.role"), template))
            .select("conv_id",
                    ((F.col("state.turns") == F.size("turns")) & F.col("state.role").isin(*template.ends)).alias("legal"),
                    F.col("state.turns").alias("legal_turns"), F.flatten(F.transform("turns", segments)).alias("segments")))


def read_chats(chats: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """The turns of formatted conversations, read from their text alone, and all text under the loss mask.

    Adds ``formatted`` (the whole text), ``turns`` (role and text) and ``learnt``.
    """

    def parsed(turn: Column) -> Column:
        rest = F.substring(turn, F.lit(len(template.opening) + 1), F.length(turn))
        role = F.substring_index(rest, template.after_role, 1)
        text = F.substring(rest, F.length(role) + len(template.after_role) + 1, F.length(rest))
        return F.struct(_unescaped(role).alias("role"), _unescaped(text).alias("text"))

    learnt = F.transform(F.filter("segments", lambda s: s.loss), lambda s: _unescaped(s.text))
    parts = F.split("formatted", re.escape(template.closing), -1)
    return (chats.withColumn("formatted", F.array_join("segments.text", ""))
            .withColumn("turns", F.transform(F.slice(parts, 1, F.size(parts) - 1), parsed))
            .withColumn("learnt", F.array_join(learnt, "")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and checksums of conversations read by :func:`read_chats`."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "legal", "legal_turns")
