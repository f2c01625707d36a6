"""Seller packages and spend from order lines, products and the snapshot calendar.

A few dealers hold a large share of all order lines. Every step here either
aggregates map-side before its shuffle (labels, tiers, spend) or works on
rows that are already one per seller and day, so a hot seller never has to
fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlead import config
from carlead.functions.packages import package_tier
from carlead.operators.temporal import active_interval_join, earliest_rows, first_active_day

LINE_FIELDS = [
    "ccl_numero",
    "date_snapshot",
    "ccl_type_de_bien",
    "pk_produit_id",
    "produit_nom",
    "produit_type_vitrine",
    "product_famille_de_produit",
    "commande_volume_forfait",
    "commande_quantity",
    "commande_prix_total",
]


def product_lookup(subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its product's name, showcase type and family (NULLs when unknown).

    The product dimension is small and fixed; adaptive execution broadcasts it
    once its measured size is under the broadcast threshold.
    """
    product_columns = products.select(
        "pk_produit_id", "produit_nom", "produit_type_vitrine", "product_famille_de_produit"
    )
    return subscriptions.join(product_columns, "pk_produit_id", "left").select(
        *subscriptions.columns, "produit_nom", "produit_type_vitrine", "product_famille_de_produit"
    )


def valid_subscriptions(
    lines: DataFrame,
    site: str = config.MAIN_SITE,
    families: Sequence[str] = config.ALL_FAMILIES,
    void_reasons: Sequence[str] = config.VOID_CLOSURE_REASONS,
) -> DataFrame:
    """Lines of one site, not cancelled or erroneous, in the given product families."""
    reason = F.col("commande_motif_de_fermeture")
    return lines.where(
        (F.col("commande_site_label") == site)
        & (reason.isNull() | ~reason.isin(*void_reasons))
        & F.col("product_famille_de_produit").isin(*families)
    )


def subscription_active_days(valid_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day inside each valid line's closed validity interval."""
    return active_interval_join(valid_lines, calendar).select(*LINE_FIELDS)


def subscription_first_days(valid_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each valid line on its first active calendar day only.

    Enough for whatever looks at a seller's first active day (``seller_package``,
    ``seller_spend``), at one row per line instead of one per line and day.
    """
    return first_active_day(valid_lines, calendar).select(*LINE_FIELDS)


def package_label(active_days: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Per seller, day, goods type, showcase type and product name: the package label.

    ``'Pack MOTO'`` for motorbike goods, else the showcase type, else the
    product name. Duplicate lines collapse. With ``families``, only lines of
    those families count.
    """
    keys = ["ccl_numero", "date_snapshot", "ccl_type_de_bien", "produit_type_vitrine", "produit_nom"]
    if families is not None:
        active_days = active_days.where(F.col("product_famille_de_produit").isin(*families))
    return active_days.select(*keys, _label().alias("niveau_pack")).distinct()


def _label() -> Column:
    return F.when(F.col("ccl_type_de_bien") == config.MOTO_GOODS_TYPE, F.lit(config.MOTO_PACKAGE_LABEL)).otherwise(
        F.coalesce(F.col("produit_type_vitrine"), F.col("produit_nom"))
    )


def package_tiers(labels: DataFrame) -> DataFrame:
    """Distinct (seller, day, goods type, tier), with package names folded into tiers."""
    return labels.select(
        "ccl_numero", "date_snapshot", "ccl_type_de_bien", package_tier(F.col("niveau_pack")).alias("niveau_pack")
    ).distinct()


def tiers_of_days(active_days: DataFrame, families: Sequence[str] = config.PACK_FAMILIES) -> DataFrame:
    """``package_tiers(package_label(...))`` in one aggregate.

    Both steps reduce to one distinct over (seller, day, goods type, tier) of the
    lines in ``families``.
    """
    members = active_days.where(F.col("product_famille_de_produit").isin(*families))
    return members.select(
        "ccl_numero", "date_snapshot", "ccl_type_de_bien", package_tier(_label()).alias("niveau_pack")
    ).distinct()


def seller_package(tiers: DataFrame) -> DataFrame:
    """Tiers each seller held on its first active day; several rows when several tiers."""
    return earliest_rows(tiers, keys=["ccl_numero"], day="date_snapshot")


def daily_spend(
    active_days: DataFrame,
    pack_families: Sequence[str] = config.PACK_FAMILIES,
    base_families: Sequence[str] = config.BASE_FAMILIES,
    small_price_family: str = config.SMALL_PRICE_FAMILY,
) -> DataFrame:
    """Per seller and day: parking slots, pack flag, total spend and spend without options.

    * ``nb_place_parking``: the largest package volume if positive, else the
      quantities of small-price lines (other lines count 0).
    * ``selection_pack``: 1 if any line is a pack family.
    * ``total_price``: all line prices; ``total_price_hors_option``: pack and
      small-price lines only, NULL when there are none.
    """
    family = F.col("product_famille_de_produit")
    volume = F.max("commande_volume_forfait")
    small_price_quantity = F.sum(
        F.when(family == small_price_family, F.col("commande_quantity")).otherwise(F.lit(0))
    )
    return active_days.groupBy("ccl_numero", "date_snapshot").agg(
        F.when(volume > 0, volume.cast("bigint")).otherwise(small_price_quantity).alias("nb_place_parking"),
        F.max(F.when(family.isin(*pack_families), F.lit(1)).otherwise(F.lit(0))).alias("selection_pack"),
        F.sum("commande_prix_total").alias("total_price"),
        F.sum(F.when(family.isin(*base_families), F.col("commande_prix_total"))).alias("total_price_hors_option"),
    )


def seller_spend(spend: DataFrame) -> DataFrame:
    """Each seller's spend row on its first active day, exactly one row per seller.

    ``daily_spend`` is unique per (seller, day), so the earliest row is a
    single ``min_by`` aggregate.
    """
    measures = ["date_snapshot", "nb_place_parking", "selection_pack", "total_price", "total_price_hors_option"]
    first = spend.groupBy("ccl_numero").agg(F.min_by(F.struct(*measures), "date_snapshot").alias("_first"))
    return first.select("ccl_numero", *[F.col(f"_first.{m}").alias(m) for m in measures])


def seller_match_key(owner: str = "owner_correlation_id") -> F.Column:
    """The seller code of a listing's owner: Unicode upper case, untrimmed."""
    return F.upper(F.col(owner))


def seller_join(cohort: DataFrame, packages: DataFrame) -> DataFrame:
    """Each cohort row with its seller's first-day tiers; k matches give k rows, none gives NULLs."""
    left = cohort.select("reference", "date_snapshot", "owner_correlation_id")
    right = packages.select("ccl_numero", "ccl_type_de_bien", "niveau_pack")
    joined = left.join(right, seller_match_key() == right["ccl_numero"], "left")
    return joined.select(
        "reference", "date_snapshot", "owner_correlation_id", "ccl_numero", "ccl_type_de_bien", "niveau_pack"
    )


def seller_profile(packages: DataFrame, spend: DataFrame) -> DataFrame:
    """Per seller, its first-day tier rows combined with its first-day spend row.

    A seller with k tiers and a spend row gives k rows; with only one of the
    two it gives that side's rows with NULLs for the other. Joining a listing
    to this table once is the same as joining it to both tables in turn.
    """
    tiers = packages.select("ccl_numero", "ccl_type_de_bien", "niveau_pack")
    money = spend.select(
        "ccl_numero", "nb_place_parking", "selection_pack", "total_price", "total_price_hors_option"
    )
    return tiers.join(money, "ccl_numero", "full_outer")
