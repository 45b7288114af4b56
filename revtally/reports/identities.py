"""Entity resolution for account ids, using redirects and exact and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.operators.chains import resolve_roots
from revtally.operators.components import connected_components
from revtally.operators.joins import join_many_to_many, lookup_join
from revtally.operators.similarity import find_fuzzy_matches
from revtally.operators.versions import get_max_row_per_key
from revtally.storage.scratch import materialize


def resolve_account_ids(redirects: DataFrame) -> DataFrame:
    """Map each retired id to its current id, or mark it 'loop' if its redirects lead to a cycle.

    If an id has multiple redirects, the latest one is used.
    """
    latest_redirects = get_max_row_per_key(
        redirects.dropna(subset="new_account_id"), ["old_account_id"], ["retired_on"]
    )
    roots = resolve_roots(
        latest_redirects.select("old_account_id", "new_account_id").toDF(
            "node", "parent"
        )
    )
    return roots.select(
        F.col("node").alias("old_account_id"),
        F.col("root").alias("current_account_id"),
        F.col("hops").cast("int"),
        F.when(F.isnull("root"), "loop").otherwise("resolved").alias("status"),
    )


def cluster_accounts(entries: DataFrame, redirects: DataFrame) -> DataFrame:
    """Assign each account id to a cluster of accounts connected by redirects or shared names.

    Name matching ignores case, whitespace and punctuation. Accounts that share a name are each
    linked to the smallest id among them, which needs one edge per account instead of one per pair.
    """
    normalized_name = F.regexp_replace(F.lower("account_name"), r"[^\p{L}\p{Nd}]+", "")
    accounts = materialize(
        entries.dropna(subset="account_id")
        .select("account_id", normalized_name.alias("name"))
        .distinct()
    )
    named_accounts = accounts.filter(F.col("name") != "")
    shared_names = (
        named_accounts.groupBy("name")
        .agg(F.min("account_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    name_matches = lookup_join(named_accounts, shared_names, ["name"], "inner")
    name_edges = name_matches.select("account_id", "first_holder")
    redirect_edges = redirects.select("old_account_id", "new_account_id")
    components = connected_components(name_edges.union(redirect_edges)).toDF(
        "account_id", "root"
    )
    cluster_sizes = components.groupBy(F.col("root").alias("cluster_id")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = (
        accounts.select("account_id")
        .union(
            redirect_edges.select(F.explode(F.array(redirect_edges.columns))).dropna()
        )
        .distinct()
        .join(components, "account_id", "left")
        .select("account_id", F.coalesce("root", "account_id").alias("cluster_id"))
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )


def fuzzy_match_orphan_accounts(entries: DataFrame) -> DataFrame:
    """Pair sponsorship-only and bookings-only accounts whose names are within edit distance 2."""
    normalized_name = F.nullif(F.lower(F.trim("account_name")), F.lit(""))
    orphans = materialize(
        entries.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            F.min(normalized_name).alias("name"),
            F.bool_and("is_sponsorship").alias("only_sponsorship"),
            F.bool_and(~F.col("is_sponsorship")).alias("only_booked"),
        )
        .filter(
            F.isnotnull("name") & (F.col("only_sponsorship") | F.col("only_booked"))
        )
    )
    sponsorship_only, booked_only = (
        orphans.filter(f"only_{side}")
        .select("account_id", "name")
        .toDF(f"{side}_account_id", f"{side}_name")
        for side in ("sponsorship", "booked")
    )
    name_matches = find_fuzzy_matches(
        sponsorship_only.select("sponsorship_name"), booked_only.select("booked_name")
    )
    name_matches = name_matches.toDF("sponsorship_name", "booked_name", "distance")
    candidates = materialize(name_matches.join(sponsorship_only, "sponsorship_name"))
    account_pairs = join_many_to_many(candidates, booked_only, ["booked_name"])
    return account_pairs.select(
        "sponsorship_account_id", "booked_account_id", *name_matches.columns
    )
