"""Requester -> address resolution: pass-through, exact, partial and directory tiers.

Each tier sees only the distinct names the earlier tiers missed. The two
substring tiers ("key contains name", "name contains key", "display name
contains name") would plan as nested-loop joins; here they are equi-joins
instead: one side is exploded into its substrings, restricted to the lengths
that occur on the other side, and joined on equality. That is exact, scales
with the data and lets Spark pick broadcast or sort-merge per side size
(adaptive execution splits a skewed substring key).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_address, normalize_key, strip_ws
from ..session import reliable_checkpoint
from .substrings import distinct_lengths, first_holders, first_per_substring, narrowed, substrings_of_lengths

PASSTHROUGH = "passthrough"
EXACT = "exact"
PARTIAL = "partial"
DIRECTORY = "directory"
UNRESOLVED = "unresolved"


class SubstringIndexes(NamedTuple):
    """Stored indexes of a mapping's keys and of an address book's lower-cased display names."""

    keys: DataFrame
    display_names: DataFrame


def key_texts(mapping: DataFrame) -> DataFrame:
    """The mapping's keys, in the order in which they are tried."""
    return mapping.select(F.col("user_key").alias("text"), F.struct("pos", "user_key", "email").alias("entry"))


def display_texts(directory: DataFrame) -> DataFrame:
    """The distinct lower-cased display names, each with its first entry."""
    return (directory.groupBy(F.lower("display_name").alias("text")).agg(F.min(F.struct("pos", "smtp")).alias("entry"))
            .filter("text is not null"))


def resolve_exact(names: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left equi-join of names on their normalised key: (name, matched_key, email)."""
    keyed = names.select("name", normalize_key("name").alias("_key"))
    hits = mapping.select(F.col("user_key").alias("_key"), "email")
    return (keyed.join(hits, "_key", "left")
            .select("name",
                    F.when(F.col("email").isNotNull(), F.col("_key")).alias("matched_key"),
                    "email"))


def resolve_partial(names: DataFrame, mapping: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Earliest mapping entry whose key contains norm(name) or is contained in it.

    ``candidates`` counts all such entries. ``names`` has ``name``; ``mapping`` has
    user_key (unique), email, pos. Entries are reduced to one row per substring of
    their keys before names are looked up, so a one-letter name that fits nearly
    every entry still costs one row. A stored ``index`` of the keys saves cutting them again.
    """
    keyed = names.select("name", normalize_key("name").alias("nkey")).filter(F.col("nkey") != "")
    wanted = keyed.select("nkey").distinct()
    containing = (first_holders(wanted.withColumnRenamed("nkey", "sub"), key_texts(mapping), index)
                  .select(F.col("sub").alias("nkey"), F.col("entry").alias("_b"), "n"))
    # Equal keys are counted above, so only shorter ones are looked for inside a name.
    contained = (substrings_of_lengths(wanted, "nkey", distinct_lengths(mapping, "user_key"), "user_key")
                 .filter(F.length("user_key") < F.length("nkey")).join(mapping, "user_key")
                 .select("nkey", F.struct("pos", "user_key", "email").alias("_b"), F.lit(1).cast("long").alias("n")))
    best = containing.unionByName(contained).groupBy("nkey").agg(
        F.min("_b").alias("_b"), F.sum("n").alias("candidates"))
    return keyed.join(best, "nkey").select(
        "name", F.col("_b.user_key").alias("matched_key"), F.col("_b.pos").alias("matched_pos"),
        F.col("_b.email").alias("email"), "candidates")


def resolve_directory(names: DataFrame, directory: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """First address-book entry whose lower-cased display name contains the
    lower-cased, untrimmed name: (name, entry_pos, email).

    email is that first entry's smtp, null when it has none (later entries
    are not tried). Entries are reduced to the first one per substring before
    names are looked up. A stored ``index`` of the display names saves cutting them again.
    """
    lowered = names.select("name", F.lower("name").alias("lname")).filter(F.col("lname") != "")
    wanted = lowered.select(F.col("lname").alias("sub")).distinct()
    if index is None:
        entries = directory.select(F.lower("display_name").alias("text"), F.struct("pos", "smtp").alias("entry"))
        first = first_per_substring(entries, distinct_lengths(wanted, "sub"))
    else:
        first = first_holders(wanted, display_texts(directory), index)
    return lowered.join(first.withColumnRenamed("sub", "lname"), "lname").select(
        "name", F.col("entry.pos").alias("entry_pos"), F.col("entry.smtp").alias("email"))


def resolve_cascade(names: DataFrame, mapping: DataFrame, directory: DataFrame,
                    indexes: SubstringIndexes | None = None) -> DataFrame:
    """Resolve distinct names through the tiers; first fitting rule wins.

    1 blank -> unresolved; 2 holds '@' and '.' -> passthrough (unchanged);
    3 exact; 4 partial; 5 directory with an smtp; 6 unresolved.
    Returns (name, method, email, matched_key): one branch per tier, unioned,
    each tier fed only by the names the earlier tiers missed. ``indexes`` must be of this
    mapping and directory; they change the plan, not the rows.
    """
    # Every tier reads the distinct names and the mapping. Checkpointing both
    # (small tables) keeps the tiers from each re-scanning the lines they came
    # from: filters pushed into each branch would make those scans differ, so
    # Spark could not reuse one for the others.
    names = reliable_checkpoint(names.select("name").distinct())
    mapping = reliable_checkpoint(mapping).select("user_key", "email", "pos")
    keys = display_names = None
    if indexes:
        keys = narrowed(indexes.keys, names.select(normalize_key("name").alias("sub")).distinct())
        display_names = narrowed(indexes.display_names, names.select(F.lower("name").alias("sub")).distinct())
    blank = strip_ws("name") == ""
    none = F.lit(None).cast("string")
    unresolved_blank = names.filter(blank).select("name", F.lit(UNRESOLVED).alias("method"),
                                                  none.alias("email"), none.alias("matched_key"))
    passthrough = names.filter(~blank & is_address("name")).select(
        "name", F.lit(PASSTHROUGH).alias("method"), F.col("name").alias("email"), none.alias("matched_key"))
    looked_up = names.filter(~blank & ~is_address("name"))
    exact = resolve_exact(looked_up, mapping)
    exact_hits = exact.filter(F.col("email").isNotNull()).select(
        "name", F.lit(EXACT).alias("method"), "email", "matched_key")
    exact_miss = exact.filter(F.col("email").isNull()).select("name")
    partial = resolve_partial(exact_miss, mapping, keys)
    partial_hits = partial.select("name", F.lit(PARTIAL).alias("method"), "email", "matched_key")
    partial_miss = exact_miss.join(partial.select("name"), "name", "left_anti")
    last = partial_miss.join(resolve_directory(partial_miss, directory, display_names), "name", "left").select(
        "name", F.when(F.col("email").isNotNull(), F.lit(DIRECTORY)).otherwise(F.lit(UNRESOLVED)).alias("method"),
        "email", none.alias("matched_key"))
    return (unresolved_blank.unionByName(passthrough).unionByName(exact_hits)
            .unionByName(partial_hits).unionByName(last))


def resolve_lists(lists: DataFrame, list_col: str, key_cols: list[str],
                  mapping: DataFrame, directory: DataFrame, indexes: SubstringIndexes | None = None) -> DataFrame:
    """Resolve every element of an array column by the cascade, keeping list order.

    Returns key_cols + (pos, element, email): one row per non-null element.
    Elements are resolved once per distinct value, then joined back.
    """
    elements = lists.select(*key_cols, F.posexplode(list_col).alias("pos", "element")).filter(
        F.col("element").isNotNull())
    resolved = resolve_cascade(elements.select(F.col("element").alias("name")), mapping, directory, indexes)
    return elements.join(resolved.select(F.col("name").alias("element"), "email"), "element", "left")
