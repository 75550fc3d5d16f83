"""The notice model: kept notices, their contact mentions and by-value joins.

A *batch* is one posting day and one notice type. Inside a batch, notices that
share a solicitation number are *namesakes*: each of them is paired with every
valid primary contact listed by any of them, and each pair with every valid
secondary contact (or none). The number is compared exactly and a null number
matches nothing unless ``null_keys_match`` is set, in which case the null
numbers of a batch form one group of their own.

Feed order is carried as data, never taken from row order:

* ``_nord``  a notice's place: ``(page_no, page_pos, notice_id)``
* ``_pord``  a primary mention's place: ``(its notice's _nord, contact_pos)``
* ``_sord``  the same for a secondary mention
* ``_rank``  the notice type's rank in ``r p o k s u a``

All plans below read the kept notices a fixed number of times and never
materialise more rows than their output needs: unique contacts and the upsert
batches are reduced per group *before* any fan-out, and the opportunity table
itself is produced by ``salted_join`` so that a hot solicitation number is
spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.text import first_name, has_at_sign, is_role, last_name
from tenderflow.operators.filters import kept_notice
from tenderflow.operators.reshape import type_rank
from tenderflow.operators.skew import (
    DEFAULT_ROWS_PER_TASK,
    fanout_buckets,
    hot_keys,
    salted_join,
)
from tenderflow.schemas import (
    ADDRESS_COLUMNS,
    CONTACT_SOURCES,
    NOTICE_COLUMNS,
    NOTICE_TEXT_FIELDS,
    OPPORTUNITY_COLUMNS,
    OPPORTUNITY_STORED_COLUMNS,
    PRIMARY_COLUMNS,
    REQUESTED_PTYPES,
    ROLE_PRIMARY,
    ROLE_SECONDARY,
    SECONDARY_COLUMNS,
)

# Join key of a namesake group. The number is split into a null flag and a
# non-null text so that equality never meets a null.
GROUP = ("batch_day", "ptype", "_key_null", "_key")

_ADDRESS_FIELDS = ("zipcode", "city", "state")


@dataclass(frozen=True)
class NoticeFrames:
    """The three join inputs of a run and the per-group row counts."""

    notices: DataFrame
    primaries: DataFrame
    secondaries: DataFrame
    stats: DataFrame
    null_keys_match: bool
    _hot: dict[int, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def hot_groups(self, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
        """The groups with more opportunity rows than a task should make, with their counts.

        No join of a group makes more rows than the opportunities do, so this one table,
        stored once a run, serves them all.
        """
        if rows_per_task not in self._hot:
            self._hot[rows_per_task] = hot_keys(self.stats, "n_rows", rows_per_task)
        return self._hot[rows_per_task]


def _valid_role(c: Column, role: str) -> Column:
    return is_role(c.getField("type"), role) & has_at_sign(c.getField("email"))


def keep_notices(
    notices: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    ptypes: Sequence[str] = REQUESTED_PTYPES,
) -> DataFrame:
    """Nested notices of the run's window and types that are marked active."""
    return notices.where(kept_notice(start, end, ptypes))


def prepare(kept: DataFrame, null_keys_match: bool = False) -> NoticeFrames:
    """Split kept nested notices into flat notices, primary and secondary mentions.

    ``kept`` has the landing envelope (``batch_day``, ``ptype``, ``page_no``,
    ``page_pos``, ``notice_id``) and the nested payload.
    """
    keyed = kept.withColumns(
        {
            "_key_null": F.col("solicitationNumber").isNull(),
            "_key": F.coalesce(F.col("solicitationNumber"), F.lit("")),
            "_nord": F.struct("page_no", "page_pos", "notice_id"),
        }
    )
    if not null_keys_match:
        keyed = keyed.where(~F.col("_key_null"))

    address = [
        F.col("officeAddress").getField(f).alias(c) for f, c in zip(_ADDRESS_FIELDS, ADDRESS_COLUMNS)
    ]
    poc = F.coalesce(F.col("pointOfContact"), F.array())
    own_primaries = F.filter(
        F.transform(poc, lambda c, i: F.struct(F.col("_nord"), i.alias("_contact_pos"), c.alias("_c"))),
        lambda m: _valid_role(m.getField("_c"), ROLE_PRIMARY),
    )
    notices = keyed.select(
        *GROUP, "_nord", "notice_id", *NOTICE_TEXT_FIELDS, *address, "uiLink",
        F.try_element_at(own_primaries, F.lit(-1)).alias("_last_primary"),
    )

    mentions = keyed.select(
        *GROUP,
        F.col("notice_id").alias("_mention_notice_id"),
        "_nord",
        F.posexplode("pointOfContact").alias("_contact_pos", "_c"),
    ).where(has_at_sign(F.col("_c").getField("email")))

    def role_frame(role: str, prefix: str, ord_name: str) -> DataFrame:
        c = F.col("_c")
        return mentions.where(c.getField("type") == F.lit(role)).select(
            *GROUP,
            F.struct(F.col("_nord"), F.col("_contact_pos")).alias(ord_name),
            F.col("_mention_notice_id").alias(f"{prefix}notice_id"),
            F.col("_contact_pos").alias(f"{prefix}contact_pos"),
            c.getField("email").alias(f"{prefix}email"),
            c.getField("phone").alias(f"{prefix}phone"),
            c.getField("title").alias(f"{prefix}title"),
            c.getField("fullName").alias(f"{prefix}fullName"),
            first_name(c.getField("fullName")).alias(f"{prefix}firstName"),
            last_name(c.getField("fullName")).alias(f"{prefix}lastName"),
        )

    primaries = role_frame(ROLE_PRIMARY, "primary_", "_pord")
    secondaries = role_frame(ROLE_SECONDARY, "secondary_", "_sord")

    stats = (
        keyed.groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("n_notices"),
            F.sum(F.size(F.filter(poc, lambda c: _valid_role(c, ROLE_PRIMARY)))).alias("n_primary"),
            F.sum(F.size(F.filter(poc, lambda c: _valid_role(c, ROLE_SECONDARY)))).alias("n_secondary"),
        )
        .withColumn("n_combos", F.col("n_primary") * F.greatest(F.col("n_secondary"), F.lit(1)))
        .withColumn("n_rows", F.col("n_notices") * F.col("n_combos"))
    )
    return NoticeFrames(notices, primaries, secondaries, stats, null_keys_match)


def group_number(key_null: str = "_key_null", key: str = "_key") -> Column:
    """The solicitation number of a group, back from its null-free key."""
    return F.when(F.col(key_null), F.lit(None).cast("string")).otherwise(F.col(key))


# --------------------------------------------------------------------------
# The full opportunity table (fan-out)
# --------------------------------------------------------------------------


def contact_combos(frames: NoticeFrames, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every (primary, secondary-or-none) pair of each group.

    A group without secondaries gets one row of nulls in their place, so one
    inner join serves all groups and may split either side.
    """
    none = frames.stats.where("n_secondary = 0").select(*GROUP)
    secondaries = frames.secondaries.unionByName(none, allowMissingColumns=True)
    buckets = None
    if rows_per_task:
        counts = frames.hot_groups(rows_per_task).withColumn("n_secondary", F.greatest("n_secondary", F.lit(1)))
        buckets = fanout_buckets(counts, GROUP, "n_primary", "n_secondary", "inner", rows_per_task)
    return salted_join(frames.primaries, secondaries, GROUP, "inner", buckets, ["_pord"], ["_sord"])


def opportunity_buckets(frames: NoticeFrames, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Into how many buckets the opportunity join splits the notices and contact pairs of each hot group."""
    return fanout_buckets(frames.hot_groups(rows_per_task), GROUP, "n_notices", "n_combos", "inner", rows_per_task)


def opportunity_rows(frames: NoticeFrames, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per kept notice x primary x secondary-or-none of its group.

    The notices meet the (much narrower) contact pairs of their group, so the
    wide notice payload is shuffled once and never multiplied before the last
    join. Hot groups are split by predicted output size.
    """
    combos = contact_combos(frames, rows_per_task)
    buckets = opportunity_buckets(frames, rows_per_task) if rows_per_task else None
    rows = salted_join(frames.notices, combos, GROUP, "inner", buckets, ["_nord"], ["_pord", "_sord"])
    return rows.withColumn("_rank", type_rank("ptype"))


def opportunity_table(rows: DataFrame) -> DataFrame:
    """The 27 upload columns of opportunity rows."""
    return rows.select(*OPPORTUNITY_COLUMNS)


def opportunities(kept: DataFrame, null_keys_match: bool = False, **kw) -> DataFrame:
    """The opportunity table of the kept notices (all their days and types)."""
    return opportunity_table(opportunity_rows(prepare(kept, null_keys_match), **kw))


# --------------------------------------------------------------------------
# Reductions computed without the fan-out
# --------------------------------------------------------------------------


_WHOLE_NOTICE = (*NOTICE_COLUMNS, "uiLink", "notice_id")
# The notice columns a unique contact takes from its first opportunity.
_CONTACT_NOTICE_COLUMNS = tuple(src for _, src in CONTACT_SOURCES if not src.startswith("primary_"))
# The columns made from a primary contact's full name.
_NAMES = {"primary_firstName": first_name, "primary_lastName": last_name}


def _first_notice(frames: NoticeFrames, agg=F.min, payload=_WHOLE_NOTICE) -> DataFrame:
    """The first (or, with ``max``, last) notice of each group, carrying ``payload``.

    Only the listed columns enter the aggregate, so the scan reads no more.
    """
    return frames.notices.groupBy(*GROUP).agg(agg(F.struct("_nord", *payload)).alias("_n"))


def primary_candidates(frames: NoticeFrames, payload=_WHOLE_NOTICE, secondary: bool = False) -> DataFrame:
    """One row per (group, valid primary mention), carrying the group's first notice.

    Among the opportunity rows of a primary mention, the first in feed order
    is always the one with its group's first notice, so this frame holds every
    candidate for "first row of an address" with no fan-out. With ``secondary``
    it carries the group's first secondary mention too, if there is one.
    """
    first = _first_notice(frames, F.min, payload)
    if secondary:
        # One row a group on both sides, so no number is hot here.
        first = first.join(_first_secondary(frames), list(GROUP), "left")
    # The contacts of a very common number meet its first notice in several tasks.
    buckets = fanout_buckets(frames.hot_groups().withColumn("_one", F.lit(1)), GROUP, "n_primary", "_one")
    rows = salted_join(frames.primaries, first, GROUP, "inner", buckets, ["_pord"], GROUP)
    return rows.withColumn("_rank", type_rank("ptype"))


def _first_secondary(frames: NoticeFrames) -> DataFrame:
    cols = [*SECONDARY_COLUMNS, "secondary_notice_id", "secondary_contact_pos"]
    return frames.secondaries.groupBy(*GROUP).agg(F.min(F.struct("_sord", *cols)).alias("_s"))


def first_rows_by_email(frames: NoticeFrames) -> DataFrame:
    """The whole first opportunity row of each (batch_day, primary_email).

    Order: type rank, the row's notice, the primary mention, then the
    secondary mention with "none" first. Rows are reduced with a ``min`` over
    an ordered struct, which Spark pre-aggregates on the map side, so a
    mailbox listed on a large share of notices never lands in one task whole.
    """
    cand = primary_candidates(frames, secondary=True)
    order = F.struct(
        F.col("_rank"),
        F.col("_n._nord").alias("n"),
        F.col("_pord").alias("p"),
        F.col("_s").isNotNull().alias("has_s"),
        F.col("_s._sord").alias("s"),
    )
    row = F.struct(
        *[F.col(f"_n.{c}").alias(c) for c in NOTICE_COLUMNS],
        *[F.col(c) for c in PRIMARY_COLUMNS],
        *[F.col(f"_s.{c}").alias(c) for c in SECONDARY_COLUMNS],
        F.col("_n.uiLink").alias("uiLink"),
        F.col("ptype"),
        F.col("_n.notice_id").alias("notice_id"),
    )
    best = cand.groupBy("batch_day", "primary_email").agg(
        F.min(F.struct(order.alias("o"), row.alias("r"))).alias("_b")
    )
    return best.select(
        "batch_day",
        F.col("_b.o").alias("_ord"),
        *[F.col(f"_b.r.{c}").alias(c) for c in OPPORTUNITY_COLUMNS],
        F.col("_b.r.ptype").alias("ptype"),
        F.col("_b.r.notice_id").alias("notice_id"),
    )


def unique_contact_rows(frames: NoticeFrames) -> DataFrame:
    """One row per (batch_day, exact primary e-mail) with the contact columns.

    Contact fields come from the first row's primary mention; address and
    organisation from that row's notice. ``_ord`` keeps the row's feed order
    for the keyed load. Names are split and title-cased last, for the rows that stay.
    """
    cand = primary_candidates(frames, _CONTACT_NOTICE_COLUMNS)
    order = F.struct(F.col("_rank"), F.col("_n._nord").alias("n"), F.col("_pord").alias("p"))
    row = F.struct(
        *[
            F.col(src if src.startswith("primary_") else f"_n.{src}").alias(dst)
            for dst, src in CONTACT_SOURCES
            if src not in _NAMES
        ],
        "primary_fullName",
    )
    best = cand.groupBy("batch_day", "primary_email").agg(
        F.min(F.struct(order.alias("o"), row.alias("r"))).alias("_b")
    )
    return best.select(
        "batch_day",
        F.col("_b.o").alias("_ord"),
        *[
            (_NAMES[src]("_b.r.primary_fullName") if src in _NAMES else F.col(f"_b.r.{dst}")).alias(dst)
            for dst, src in CONTACT_SOURCES
        ],
    )


def last_rows_by_number(frames: NoticeFrames, by_day: bool = True) -> DataFrame:
    """The last opportunity row (22 stored columns) of each (batch_day, number).

    Without ``by_day``, that of each number, from the last of its days; rows without a
    number are then left out. The result stays partitioned by number for a load.

    The last row of a group pairs its last notice with its last primary
    mention; across the types of a day the highest type rank wins. Groups
    without a valid primary yield no opportunity and are skipped. Every notice
    brings its own last mention along, so one pass finds both without a join.
    """
    per_group = (
        frames.notices.groupBy(*GROUP)
        .agg(F.max(F.struct("_nord", *_WHOLE_NOTICE)).alias("_n"), F.max("_last_primary").alias("_p"))
        .where(F.col("_p").isNotNull())
        .withColumn("_rank", type_rank("ptype"))
    )
    mention = F.struct(F.col("_p._nord"), F.col("_p._contact_pos"))
    order = F.struct(F.col("_rank"), F.col("_n._nord").alias("n"), mention.alias("p"))
    row = F.struct(*[F.col(f"_n.{c}").alias(c) for c in (*NOTICE_COLUMNS, "uiLink")], F.col("_p._c").alias("_c"))
    if by_day:
        keyed, number = per_group.groupBy("batch_day", "_key_null", "_key"), group_number()
    else:
        keyed, number = per_group.where(~F.col("_key_null")).groupBy("_key"), F.col("_key")
    best = keyed.agg(F.max(F.struct("batch_day", order.alias("o"), row.alias("r"))).alias("_b"))

    def stored_column(name: str) -> Column:
        if name == "solicitationNumber":
            return number
        if name in _NAMES:
            return _NAMES[name]("_b.r._c.fullName")
        return F.col(f"_b.r._c.{name.removeprefix('primary_')}" if name in PRIMARY_COLUMNS else f"_b.r.{name}")

    return best.select(
        "_b.batch_day",
        F.col("_b.o").alias("_ord"),
        *[stored_column(c).alias(c) for c in OPPORTUNITY_STORED_COLUMNS],
    )


def group_counts(frames: NoticeFrames) -> DataFrame:
    """Per group: notices, valid primaries and secondaries and opportunity rows."""
    return frames.stats.select(
        "batch_day",
        "ptype",
        group_number().alias("solicitationNumber"),
        "n_notices",
        F.coalesce("n_primary", F.lit(0)).cast("long").alias("n_primary"),
        F.coalesce("n_secondary", F.lit(0)).cast("long").alias("n_secondary"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )
