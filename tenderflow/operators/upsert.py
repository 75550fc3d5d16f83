"""Keyed loads into snapshot tables: contacts by e-mail, opportunities by number.

A snapshot is a plain table; a load produces a *new* snapshot and never
rewrites the one it reads. The rules:

* A batch row carries its posting day (``loaded_day``) and its feed order
  (``_ord``). Batch rows sharing a key reduce to the last one, latest day
  first, so one pass can apply many days and still equal applying them one
  by one in any order.
* A target row written by a later day than the batch row stays; otherwise it
  is replaced whole, nulls included. A key not in the target is inserted.
* Contacts match on the lower-cased, untrimmed address. A key held by two or
  more target rows is not updated and its batch row is rejected.

All reductions are aggregations of ordered structs, so hot keys are
pre-aggregated on the map side; target rows are only joined with one row per
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.text import email_key, has_at_sign
from tenderflow.operators.skew import fanout_buckets, hot_keys, salted_join
from tenderflow.schemas import (
    CONTACT_COLUMNS,
    OPPORTUNITY_STORED_COLUMNS,
    TARGET_CONTACT_COLUMNS,
    TARGET_OPPORTUNITY_COLUMNS,
)

KEY = "_key"


def _key_or_own(key: Column, rows: DataFrame) -> Column:
    """The key, or for a row without one a key of its own that matches nothing.

    Rows without a key would otherwise all meet in one task of a join.
    """
    return F.coalesce(key, F.concat(F.lit("\n"), F.xxhash64(*rows.columns).cast("string")))


def _last_per_key(batch: DataFrame, key: Column, columns) -> DataFrame:
    """The last row of each key by (loaded_day, _ord); rows with a null key are skipped."""
    keyed = batch.withColumn(KEY, key).where(F.col(KEY).isNotNull())
    best = keyed.groupBy(KEY).agg(
        F.max(F.struct(F.col("loaded_day"), F.col("_ord"), *[F.col(c) for c in columns])).alias("_b")
    )
    return best.select(
        KEY,
        F.col("_b.loaded_day").alias("loaded_day"),
        F.col("_b._ord").alias("_ord"),
        *[F.col(f"_b.{c}").alias(c) for c in columns],
    )


# --------------------------------------------------------------------------
# Contacts
# --------------------------------------------------------------------------


def reduce_contact_batch(batch: DataFrame) -> DataFrame:
    """One batch row per lower-cased address: the last kept row."""
    return _last_per_key(batch, email_key("EmailAddress"), CONTACT_COLUMNS)


def contact_decisions(batch: DataFrame, target: DataFrame) -> DataFrame:
    """What a contact load does with each reduced batch row.

    ``action`` is ``reject`` (two or more target rows share the key),
    ``keep_newer`` (one, written by a later day), ``update`` (one, written by
    the same or an earlier day) or ``insert`` (none).
    """
    reduced = reduce_contact_batch(batch)
    held = (
        target.withColumn(KEY, email_key("EmailAddress"))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_target_rows"), F.max("loaded_day").alias("_target_day"))
    )
    joined = reduced.join(held, KEY, "left").withColumn(
        "n_target_rows", F.coalesce(F.col("n_target_rows"), F.lit(0)).cast("long")
    )
    action = (
        F.when(F.col("n_target_rows") >= 2, F.lit("reject"))
        .when(F.col("n_target_rows") == 0, F.lit("insert"))
        .when(F.col("_target_day") > F.col("loaded_day"), F.lit("keep_newer"))
        .otherwise(F.lit("update"))
    )
    return joined.withColumn("action", action)


def apply_contact_decisions(target: DataFrame, decisions: DataFrame) -> DataFrame:
    """The new contact snapshot from the target and the batch's decisions."""
    written = decisions.where(F.col("action").isin("update", "insert"))
    replaced = written.where(F.col("action") == "update").select(KEY)
    kept = (
        target.withColumn(KEY, _key_or_own(email_key("EmailAddress"), target))
        .join(replaced, KEY, "left_anti")
        .select(*TARGET_CONTACT_COLUMNS)
    )
    return kept.unionByName(written.select(*TARGET_CONTACT_COLUMNS))


def upsert_contacts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or update contacts by case-insensitive address (see module rules)."""
    return apply_contact_decisions(target, contact_decisions(batch, target))


def contact_rejects(decisions: DataFrame) -> DataFrame:
    """Batch rows refused because several target rows hold their key."""
    return decisions.where(F.col("action") == "reject").select(
        "EmailAddress", F.col("n_target_rows").alias("n_matches")
    )


def multi_match_keys(target: DataFrame) -> DataFrame:
    """Target keys held by two or more rows: the key, rows and distinct spellings."""
    return (
        target.where(F.col("EmailAddress").isNotNull())
        .groupBy(email_key("EmailAddress").alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("EmailAddress").alias("n_spellings"),
        )
        .where(F.col("n_rows") >= 2)
    )


def merge_same_contacts(contacts: DataFrame) -> DataFrame:
    """One row for each address, ignoring case, so that later loads can update it.

    The row loaded last stays, whole. Of several, that with the smallest values in column
    order stays, nulls coming last. Rows without an ``@`` in their address
    identify nobody and all stay.
    """
    known = has_at_sign("EmailAddress")
    newest_first = F.datediff(F.lit("1970-01-01").cast("date"), "loaded_day")
    order = [newest_first.isNull(), newest_first]
    for column in CONTACT_COLUMNS:
        order += [F.col(column).isNull(), F.col(column)]
    keys = [part.alias(f"_{k}") for k, part in enumerate(order)]
    first = contacts.where(known).groupBy(email_key("EmailAddress")).agg(
        F.min(F.struct(*keys, *TARGET_CONTACT_COLUMNS)).alias("_row")
    )
    merged = first.select(*[F.col(f"_row.{c}").alias(c) for c in TARGET_CONTACT_COLUMNS])
    return merged.unionByName(contacts.where(~known).select(*TARGET_CONTACT_COLUMNS))


# --------------------------------------------------------------------------
# Opportunities
# --------------------------------------------------------------------------


def reduce_opportunity_batch(batch: DataFrame) -> DataFrame:
    """One batch row per exact solicitation number: the last row."""
    return _last_per_key(batch, F.col("solicitationNumber"), OPPORTUNITY_STORED_COLUMNS)


def opportunity_decisions(batch: DataFrame, target: DataFrame) -> DataFrame:
    """What an opportunity load does with each key: insert, keep_newer, unchanged or update."""
    reduced = reduce_opportunity_batch(batch)
    current = target.select(
        F.col("solicitationNumber").alias(KEY),
        F.col("loaded_day").alias("_target_day"),
        F.struct(*[F.col(c) for c in OPPORTUNITY_STORED_COLUMNS]).alias("_target_row"),
    )
    joined = reduced.join(current, KEY, "left")
    incoming = F.struct(*[F.col(c) for c in OPPORTUNITY_STORED_COLUMNS])
    action = (
        F.when(F.col("_target_row").isNull(), F.lit("insert"))
        .when(F.col("_target_day") > F.col("loaded_day"), F.lit("keep_newer"))
        .when(incoming.eqNullSafe(F.col("_target_row")), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return joined.withColumn("action", action)


def upsert_opportunities(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or update opportunities by exact number, never overwriting newer rows.

    Target and batch meet once, in a full join, so neither is computed or moved twice.
    """
    old = target.select(F.col("solicitationNumber").alias(KEY), F.struct(*TARGET_OPPORTUNITY_COLUMNS).alias("_old"))
    new = reduce_opportunity_batch(batch).select(KEY, F.struct(*TARGET_OPPORTUNITY_COLUMNS).alias("_new"))
    stays = F.col("_new").isNull() | (F.col("_old.loaded_day") > F.col("_new.loaded_day"))
    row = F.when(stays, F.col("_old")).otherwise(F.col("_new"))
    return old.join(new, KEY, "full").select(row.alias("_row")).select("_row.*")


# --------------------------------------------------------------------------
# Links
# --------------------------------------------------------------------------


def link_to_contacts(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each opportunity with the contact address its primary e-mail matches, ignoring case.

    Several matching spellings give the smallest; none, or a null e-mail,
    give null. Contacts are reduced to one row per key first, so the join
    never adds or drops opportunities.
    """
    by_key = (
        contacts.where(F.col("EmailAddress").isNotNull())
        .groupBy(email_key("EmailAddress").alias(KEY))
        .agg(F.min("EmailAddress").alias("linked_email"))
    )
    keyed = opportunities.withColumn(KEY, _key_or_own(email_key("primary_email"), opportunities))
    # Those of a busy mailbox are split, so that they don't meet in one task either.
    counts = hot_keys(keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")), "_n").withColumn("_one", F.lit(1))
    buckets = fanout_buckets(counts, [KEY], "_n", "_one", "left")
    return salted_join(keyed, by_key, [KEY], "left", buckets, opportunities.columns, [KEY]).drop(KEY)
