"""Exact product co-occurrence counts that avoid generating every pair of lines in long orders.

Short orders have at most `max_basket_size` lines, so generating their pairs has a bounded cost per line. For
long orders, products that appear in exactly the same long orders are grouped into an equivalence class
(`kind`). A class's largest order (`home`) is only counted or probed, never expanded into pairs. An order
containing the whole catalogue, or any number of copies of it, therefore has a cost linear in its lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from tillbook.functions.money import coalesce_zero
from tillbook.operators.batches import Batch
from tillbook.operators.frames import repartition_by_key, union_all
from tillbook.operators.joins import tiled_join, skew_join
from tillbook.operators.nesting import collect_sorted_list
from tillbook.operators.ranking import top_k_per_group
from tillbook.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256


@dataclass(frozen=True)
class Cooccurrence:
    """Product co-occurrence counts, split between short and long orders.

    `short_pairs` holds (product_id, other_id, together) for the short orders, in both directions.
    """

    short_pairs: DataFrame
    long: "LongOrders | None"

    @classmethod
    def of(
        cls, lines: DataFrame, max_basket_size: int = MAX_SMALL_BASKET_SIZE
    ) -> "Cooccurrence":
        """Build the counts from distinct (order_id, product_id) rows."""
        lines = lines.select("order_id", "product_id")
        order_sizes = lines.groupBy("order_id").agg(count("*").alias("order_size"))
        long_orders = materialize(
            order_sizes.where(col("order_size") > max_basket_size)
        )
        if long_orders.isEmpty():
            return cls(_count_pairs(lines), None)
        short_lines = lines.join(long_orders, "order_id", "left_anti")
        return cls(
            _count_pairs(short_lines),
            LongOrders(materialize(lines.join(long_orders, "order_id"))),
        )

    def top_partners(self, k: int, min_count: int = 2) -> DataFrame:
        """Return each product's top `k` co-occurring products, with `place`, `other_id` and `together`."""
        if min_count < 2:
            raise ValueError("Partners must share at least two orders.")
        pairs = self.long.add_to(self.short_pairs, k) if self.long else self.short_pairs
        frequent_pairs = pairs.where(col("together") >= min_count)
        return top_k_per_group(
            frequent_pairs, ["product_id"], [desc("together"), "other_id"], k
        )

    def degrees(self) -> DataFrame:
        """Return the degree (`n_partners`) and summed pair count (`weight`) of each co-occurring product."""
        if self.long is None:
            contributions = self.short_pairs.withColumn("n_partners", lit(1))
        else:
            only_in_short = (col("shared") == 0).cast("int")
            short_degrees = self.long.with_shared(self.short_pairs).withColumn(
                "n_partners", only_in_short
            )
            contributions = union_all([short_degrees, self.long.degrees()])
        return contributions.groupBy("product_id").agg(
            F.sum("n_partners").alias("n_partners"), F.sum("together").alias("weight")
        )


class LongOrders:
    """Co-occurrence counts for long orders. `lines` has order_id, product_id and order_size.

    Three tables are stored: each product's equivalence class (`kind`) and largest order (`home`), the classes
    present in each order, and the co-occurrence count of each class pair outside the first class's largest
    order (`away`). A product pair's count is `away`, plus one if that order also contains the second product.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines
        # A product's set of long orders is too large to collect, so identify it by a 128-bit fingerprint.
        hashes = (bit_xor(xxhash64("order_id", lit(seed))) for seed in (1, 2))
        fingerprint = struct(count("*"), *hashes)
        profiles = lines.groupBy("product_id").agg(
            fingerprint.alias("fingerprint"),
            F.max(struct("order_size", "order_id")).alias("home"),
            F.sum(col("order_size") - 1).alias("together"),
        )
        classes = profiles.groupBy("fingerprint").agg(
            F.min("product_id").alias("kind"), count("*").alias("kind_size")
        )
        self._members = Batch.of(
            materialize(
                skew_join(profiles, classes, ["fingerprint"]).drop("fingerprint")
            )
        )
        self._kinds = self._members.rows.where(col("product_id") == col("kind"))

        class_orders = materialize(
            lines.join(self._kinds, "product_id").select("order_id", "kind", "home")
        )
        self._present = Batch.of(
            class_orders.selectExpr("order_id", "kind AS other_kind", "1 AS at_home")
        )
        other_orders = class_orders.where(
            col("order_id") != col("home.order_id")
        ).select("order_id", "kind")
        class_pairs = tiled_join(
            other_orders, self._present.rows, ["order_id"]
        ).groupBy("kind", "other_kind")
        self._met_away = Batch.of(
            materialize(class_pairs.agg(count("*").alias("away")))
        )

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add `shared`, the number of long orders containing both product_id and other_id."""
        product_classes = self._members.rows.select(
            "product_id", "kind", "home.order_id"
        )
        other_classes = self._members.rows.selectExpr(
            "product_id AS other_id", "kind AS other_kind"
        )
        joined = self._members.derive(product_classes).join_to(
            pairs, ["product_id"], "left"
        )
        joined = self._members.derive(other_classes).join_to(
            joined, ["other_id"], "left"
        )
        joined = self._met_away.join_to(joined, ["kind", "other_kind"], "left")
        joined = self._present.join_to(joined, ["order_id", "other_kind"], "left")
        return joined.select(
            *pairs.columns,
            (coalesce_zero("away") + coalesce_zero("at_home")).alias("shared")
        )

    def add_to(self, short_pairs: DataFrame, k: int) -> DataFrame:
        """Return total counts for `short_pairs` and any other pair that could rank in a product's top `k`.

        Products in one class have equal long-order counts and ties are broken by lower id, so only the lowest
        `k + 1` ids of each class are candidates.
        """
        top_members = top_k_per_group(
            self._members.rows, ["kind"], ["product_id"], k + 1
        )
        partners = top_members.select(
            col("kind").alias("other_kind"), col("product_id").alias("other_id")
        )
        matches = self._met_away.rows.join(partners, "other_kind").selectExpr(
            "kind AS product_id", "other_id"
        )
        top_pairs = top_k_per_group(
            self.with_shared(matches),
            ["product_id"],
            [desc("shared"), "other_id"],
            k + 1,
        )
        expanded = skew_join(
            self._members.rows,
            top_pairs.selectExpr("product_id AS kind", "other_id"),
            ["kind"],
        )
        long_pairs = expanded.where(col("product_id") != col("other_id")).select(
            "product_id", "other_id"
        )
        candidates = union_all([short_pairs, long_pairs]).groupBy(
            "product_id", "other_id"
        )
        pairs = self.with_shared(candidates.agg(F.sum("together").alias("together")))
        return pairs.select(
            "product_id",
            "other_id",
            (coalesce_zero("together") + col("shared")).alias("together"),
        )

    def degrees(self) -> DataFrame:
        """Count each product's partners: those in its largest order, plus those only in its other orders."""
        class_sizes = self._kinds.select(col("kind").alias("other_kind"), "kind_size")
        extra_partner_counts = (
            self._met_away.rows.join(
                self._kinds.select("kind", "home.order_id"), "kind"
            )
            .join(self._present.rows, ["order_id", "other_kind"], "left_anti")
            .join(class_sizes, "other_kind")
            .groupBy("kind")
            .agg(F.sum("kind_size").alias("elsewhere"))
        )
        n_partners = col("home.order_size") - 1 + coalesce_zero("elsewhere")
        paired_products = self._members.rows.where(col("together") > 0)
        return skew_join(
            paired_products, extra_partner_counts, ["kind"], "left"
        ).select("product_id", "together", n_partners.alias("n_partners"))


def _count_pairs(short_lines: DataFrame) -> DataFrame:
    """Count each unordered product pair once, then emit it in both directions."""
    pair_counts = (
        repartition_by_key(short_lines, "order_id")
        .groupBy("order_id")
        .agg(collect_sorted_list(col("product_id")).alias("basket"))
        .select("basket", posexplode("basket").alias("position", "high"))
        .select("high", explode(F.slice("basket", 1, col("position"))).alias("low"))
        .groupBy("low", "high")
        .agg(count("*").alias("together"))
    )
    directions = (
        struct(col(a).alias("product_id"), col(b).alias("other_id"))
        for a, b in (("low", "high"), ("high", "low"))
    )
    return pair_counts.select(inline(array(*directions)), "together")
