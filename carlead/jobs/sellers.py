"""Jobs over seller order lines: validity, active days, packages and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead import config
from carlead.jobs.sqlparts import (
    ALL_SQL,
    CALENDAR_CTE,
    COHORT_CTE,
    LINES_CTE,
    PACK_SQL,
    SELLER_CTES,
    TIERS_CTE,
    active_days_cte,
)
from carlead.operators import listings as L
from carlead.operators import sellers as S
from carlead.sources.tables import Tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return S.product_lookup(tables.subscriptions, tables.products)


def _active_days(spark: SparkSession, data_dir: str, families, days_of=S.subscription_active_days) -> DataFrame:
    calendar = L.snapshot_calendar(Tables(spark, data_dir).listing_snapshots)
    valid = S.valid_subscriptions(_lines(spark, data_dir), config.MAIN_SITE, families)
    return days_of(valid, calendar)


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product's name, showcase type and family."""
    return _lines(spark, data_dir)


PRODUCT_LOOKUP_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"


def valid_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-site lines, not cancelled or erroneous, in the ten product families."""
    return S.valid_subscriptions(_lines(spark, data_dir))


VALID_SUBSCRIPTIONS_SQL = f"""
WITH {LINES_CTE}
SELECT * FROM lines
WHERE commande_site_label = 'Site Auto'
  AND (commande_motif_de_fermeture IS NULL
       OR commande_motif_de_fermeture NOT IN ('Annulation de commande', 'Annulation de la commande', 'Erreur'))
  AND product_famille_de_produit IN {ALL_SQL}
"""


def subscription_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines expanded to each calendar snapshot day inside their validity interval."""
    return _active_days(spark, data_dir, config.ALL_FAMILIES)


SUBSCRIPTION_ACTIVE_DAYS_SQL = f"""
WITH {CALENDAR_CTE}, {LINES_CTE}, {active_days_cte('days', ALL_SQL)} SELECT * FROM days
"""


def package_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, day and product: the package label held by valid pack-family lines."""
    return S.package_label(_active_days(spark, data_dir, config.PACK_FAMILIES))


_PACK_CTES = f"{CALENDAR_CTE}, {LINES_CTE}, {active_days_cte('pack_days', PACK_SQL)}, {TIERS_CTE}"

PACKAGE_LABEL_SQL = f"WITH {_PACK_CTES} SELECT * FROM labels"


def package_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and day, the distinct package tiers held."""
    return S.package_tiers(package_label(spark, data_dir))


PACKAGE_TIERS_SQL = f"WITH {_PACK_CTES} SELECT * FROM tiers"


def seller_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package tiers each seller held on its first active snapshot day."""
    return S.seller_package(S.tiers_of_days(_active_days(spark, data_dir, config.PACK_FAMILIES, S.subscription_first_days)))


SELLER_PACKAGE_SQL = f"WITH {_PACK_CTES} SELECT * FROM packages"


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and day: parking slots, pack flag, total spend and spend without options."""
    return S.daily_spend(_active_days(spark, data_dir, config.ALL_FAMILIES))


DAILY_SPEND_SQL = f"WITH {SELLER_CTES} SELECT * FROM spend_days"


def seller_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's slots and spend on its first active snapshot day."""
    return S.seller_spend(S.daily_spend(_active_days(spark, data_dir, config.ALL_FAMILIES, S.subscription_first_days)))


SELLER_SPEND_SQL = f"WITH {SELLER_CTES} SELECT * FROM spend"


def seller_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listings matched to their seller's first-day package tiers through the owner code."""
    cohort = L.listing_cohort(Tables(spark, data_dir).listing_snapshots)
    return S.seller_join(cohort, seller_package(spark, data_dir))


SELLER_JOIN_SQL = f"""
WITH {COHORT_CTE}, {_PACK_CTES}
SELECT c.reference, c.date_snapshot, c.owner_correlation_id, p.ccl_numero, p.ccl_type_de_bien, p.niveau_pack
FROM cohort c LEFT JOIN packages p ON upper(c.owner_correlation_id) = p.ccl_numero
"""


def seller_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: how many calendar days it held a valid line, and the first and last of them.

    Two aggregation levels, (seller, day) first and combined map-side, so a
    dealer with lines everywhere is reduced to one row per day before it
    meets a single task.
    """
    days = _active_days(spark, data_dir, config.ALL_FAMILIES).select("ccl_numero", "date_snapshot").distinct()
    return days.groupBy("ccl_numero").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("date_snapshot").alias("first_active_day"),
        F.max("date_snapshot").alias("last_active_day"),
    )


SELLER_ACTIVE_DAYS_SQL = f"""
WITH {CALENDAR_CTE}, {LINES_CTE}, {active_days_cte('days', ALL_SQL)}
SELECT ccl_numero, count(DISTINCT date_snapshot) AS active_days, min(date_snapshot) AS first_active_day,
       max(date_snapshot) AS last_active_day
FROM days GROUP BY ccl_numero
"""
