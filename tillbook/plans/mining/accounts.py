"""Entity resolution: link customer accounts that belong to the same person or household."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    trim,
    xxhash64,
)

from tillbook.operators.components import connected_components
from tillbook.operators.frames import repartition_by_key
from tillbook.operators.joins import tiled_join, tiled_self_join, salted_join, skew_join
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Shop

_BLOCKING_KEYS = ["zip", "birthdate"]
# Combined width of the two name columns plus a space. Longer names, which a load rejects, are compared pairwise.
_MAX_NAME_LENGTH = 63


def _normalize_text(column_name: str) -> Column:
    return lower(trim(column_name))


def find_likely_duplicates(
    customers: DataFrame, max_distance: int = 2, max_pairwise_size: int = 32
) -> DataFrame:
    """Find account pairs with the same zip and birthdate whose names are at most `max_distance` edits apart.

    A placeholder zip and birthdate can cover a large share of all accounts, so only blocks of up to
    `max_pairwise_size` accounts are compared pairwise. Larger blocks use symmetric delete matching: only names
    that become equal after deleting at most `max_distance` characters from each are compared.
    """
    name = concat(_normalize_text("first_name"), lit(" "), _normalize_text("last_name"))
    accounts = customers.select(
        "customer_id", *_BLOCKING_KEYS, name.alias("name")
    ).dropna()
    blocks = (
        accounts.groupBy(*_BLOCKING_KEYS)
        .agg(count("*").alias("block_size"))
        .where(col("block_size") > 1)
    )
    accounts = materialize(
        salted_join(accounts, blocks, _BLOCKING_KEYS, salt=["customer_id"])
    )

    variants = materialize(
        _generate_name_variants(
            accounts.drop("customer_id").distinct(), max_distance, max_pairwise_size
        )
    )
    accounts = accounts.drop("block_size")
    similar_names = (
        tiled_self_join(variants, [*_BLOCKING_KEYS, "form"], "name")
        .select(
            *_BLOCKING_KEYS, col("low").alias("name"), col("high").alias("other_name")
        )
        .distinct()
        .withColumn("distance", levenshtein("name", "other_name"))
        .where(col("distance") <= max_distance)
    )
    other_accounts = accounts.withColumnsRenamed(
        {"customer_id": "other_id", "name": "other_name"}
    )
    pairs = tiled_join(
        skew_join(accounts, similar_names, [*_BLOCKING_KEYS, "name"]),
        other_accounts,
        [*_BLOCKING_KEYS, "other_name"],
    )
    id_columns = "customer_id", "other_id"
    fuzzy_matches = pairs.where("customer_id != other_id").select(
        least(*id_columns), greatest(*id_columns), "distance"
    )
    exact_matches = tiled_self_join(
        accounts, [*_BLOCKING_KEYS, "name"], "customer_id"
    ).select("low", "high", lit(0))
    return fuzzy_matches.union(exact_matches).toDF(*id_columns, "distance")


def _generate_name_variants(
    names: DataFrame, max_deletions: int, max_pairwise_size: int
) -> DataFrame:
    """Generate variant keys (`form`) per name, such that any two similar names in a block share at least one."""
    is_small_block = col("block_size") <= max_pairwise_size
    length = F.length("name")
    pairwise_names = names.where(is_small_block | (length > _MAX_NAME_LENGTH)).select(
        *_BLOCKING_KEYS, "name", lit(0).alias("form")
    )

    variants = repartition_by_key(
        names.where(~is_small_block & (length <= _MAX_NAME_LENGTH + max_deletions)),
        *_BLOCKING_KEYS,
        "name"
    )
    variants = variants.withColumns({"form": col("name"), "gap": lit(1)})
    for _ in range(max_deletions):
        # Delete from left to right; a `gap` position just past the end of the string is a no-op.
        variants = variants.withColumn(
            "gap", explode(sequence("gap", F.length("form") + 1))
        )
        variants = variants.withColumn("form", overlay("form", lit(""), col("gap"), 1))
    return pairwise_names.union(
        variants.select(*_BLOCKING_KEYS, "name", xxhash64("form")).distinct()
    )


def assign_households(
    customers: DataFrame, max_accounts_per_email: int = 20
) -> DataFrame:
    """Assign each customer a `household_id` (the lowest id in its connected component) and `household_size`.

    A shared email or postal address links two accounts. An email used by more than `max_accounts_per_email`
    accounts is treated as a placeholder entered at checkout and ignored.
    """
    emails = customers.select(
        "customer_id", _normalize_text("email").alias("link")
    ).where(col("link") != "")
    address = struct(
        "zip",
        _normalize_text("address1"),
        coalesce(_normalize_text("address2"), lit("")),
    )
    customers_with_address = customers.where(
        isnotnull("zip") & (trim("address1") != "")
    )
    email_edges = _build_star_edges(emails).where(
        col("holders") <= max_accounts_per_email
    )
    address_edges = _build_star_edges(
        customers_with_address.select("customer_id", address.alias("link"))
    )

    members = connected_components(
        email_edges.unionByName(address_edges).drop("holders")
    )
    households = members.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    assignments = salted_join(members, households, ["component"], salt=["node"])
    return customers.join(
        assignments.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("lowest", "customer_id").alias("household_id"),
        coalesce("size", lit(1)).alias("household_size"),
    )


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect accounts that share a `link` value to the lowest id among them, using one edge per account."""
    hubs = links.groupBy("link").agg(
        F.min("customer_id").alias("neighbour"), count("*").alias("holders")
    )
    edges = salted_join(
        links, hubs.where(col("holders") > 1), ["link"], salt=["customer_id"]
    )
    return edges.select(col("customer_id").alias("node"), "neighbour", "holders")


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts using fuzzy name matching.

    Returns one row per pair with the same zip and birthdate and a name `distance` of at most two edits.
    """
    return find_likely_duplicates(Shop.from_folder(spark, data_dir).customer)


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every account to a household by shared email or address, to deduplicate mailings."""
    return assign_households(Shop.from_folder(spark, data_dir).customer)
