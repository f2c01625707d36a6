"""Jobs that look back: listing histories, seller cost per contact, prediction outcomes and feature drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlead.jobs.analytics import _INCREMENTS
from carlead.jobs.outcomes import listing_contacts
from carlead.jobs.sqlparts import (
    ALL_SQL,
    CLEAN_COUNTERS_CTE,
    COHORT_CTE,
    CONTACT_FILTER,
    LINES_CTE,
    events_cte,
    latest_day_total_cte,
)
from carlead.operators import listings as L
from carlead.operators import reviews as V
from carlead.operators import sellers as S
from carlead.operators.drift import feature_drift
from carlead.schemas import COHORT_COLUMNS
from carlead.session import run_folder
from carlead.sources.tables import Tables

# The last snapshot day whose 45-day horizon ends within the default range.
LAST_REVIEWED = dt.date(2024, 4, 1)
# Listings from this day on are compared with the earlier ones that models learned from.
DRIFT_SINCE = dt.date(2024, 3, 1)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged price and online status of every listing, with their first and last days."""
    return V.listing_periods(Tables(spark, data_dir).listing_snapshots)


LISTING_HISTORY_SQL = """WITH days AS (SELECT DISTINCT reference, date_snapshot, price, f_status_online FROM listing_snapshots),
marked AS (
  SELECT *, CASE WHEN lag(date_snapshot) OVER w IS NOT NULL AND price IS NOT DISTINCT FROM lag(price) OVER w
                  AND f_status_online IS NOT DISTINCT FROM lag(f_status_online) OVER w THEN 0 ELSE 1 END AS changed
  FROM days WINDOW w AS (PARTITION BY reference ORDER BY date_snapshot)
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY reference ORDER BY date_snapshot) AS period FROM marked),
periods AS (
  SELECT reference, period, min(date_snapshot) AS valid_from, any_value(price) AS price,
         bool_or(f_status_online) AS f_status_online, count(*) AS snapshots
  FROM numbered GROUP BY reference, period
)
SELECT reference, valid_from, lead(valid_from) OVER (PARTITION BY reference ORDER BY valid_from) - 1 AS valid_to,
       price, f_status_online, snapshots
FROM periods"""


def seller_cost_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per professional seller and month: its spend on the site, its buyer contacts and the cost of one."""
    tables = Tables(spark, data_dir)
    lines = S.valid_subscriptions(S.product_lookup(tables.subscriptions, tables.products))
    return V.seller_cost_per_contact(lines, tables.listing_snapshots, L.clean_counters(tables.event_counters))


# States the spread day by day: every line gives a row for each of its days.
SELLER_COST_PER_CONTACT_SQL = f"""WITH {LINES_CTE}, {CLEAN_COUNTERS_CTE}, {_INCREMENTS.format(source='clean')},
days AS (
  SELECT ccl_numero, coalesce(CAST(commande_prix_total AS DOUBLE), 0) / (commande_date_de_fin - commande_date_de_debut + 1) AS amount,
         unnest(generate_series(CAST(commande_date_de_debut AS TIMESTAMP), CAST(commande_date_de_fin AS TIMESTAMP), INTERVAL 1 DAY)) AS day
  FROM lines
  WHERE commande_site_label = 'Site Auto' AND product_famille_de_produit IN {ALL_SQL}
    AND coalesce(commande_motif_de_fermeture, '') NOT IN ('Annulation de commande', 'Annulation de la commande', 'Erreur')
    AND commande_date_de_fin >= commande_date_de_debut
),
spend AS (
  SELECT ccl_numero, CAST(date_trunc('month', day) AS DATE) AS month, sum(amount) AS spend
  FROM days WHERE day BETWEEN DATE '2023-11-01' AND DATE '2024-05-16' GROUP BY ALL
),
owners AS (SELECT DISTINCT upper(owner_correlation_id) AS seller, reference FROM listing_snapshots),
contacts AS (
  SELECT seller, CAST(date_trunc('month', event_date) AS DATE) AS month, sum(daily_count) AS n
  FROM increments JOIN owners ON reference = classified_ref
  WHERE {CONTACT_FILTER} AND event_date BETWEEN DATE '2023-11-01' AND DATE '2024-05-16' GROUP BY ALL
)
SELECT s.ccl_numero, s.month, s.spend, CAST(coalesce(n, 0) AS BIGINT) AS contacts,
       CASE WHEN n > 0 THEN s.spend / n END AS cost_per_contact
FROM spend s LEFT JOIN contacts c ON c.seller = s.ccl_numero AND c.month = s.month"""


def prediction_outcome_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: how the published contact predictions compare with the contacts that followed."""
    tables = Tables(spark, data_dir)
    cohort = L.listing_cohort(tables.listing_snapshots)
    return V.prediction_review(tables.prediction_store, cohort, listing_contacts(spark, data_dir), LAST_REVIEWED)


PREDICTION_OUTCOME_REVIEW_SQL = f"""WITH {COHORT_CTE}, {CLEAN_COUNTERS_CTE},
{events_cte('contact_rows', CONTACT_FILTER)}, {latest_day_total_cte('contacts', 'contact_rows', 'total_ic')},
actual AS (
  SELECT c.reference, coalesce(any_value(total_ic), 0) AS actual
  FROM cohort c LEFT JOIN contacts t ON t.reference = c.reference
  GROUP BY c.reference HAVING max(c.date_snapshot) <= DATE '2024-04-01'
),
reviewed AS (
  SELECT model_version, CAST(final_prediction AS DOUBLE) AS p, actual AS a
  FROM prediction_store JOIN actual USING (reference)
  WHERE regexp_full_match(final_prediction, '-?[0-9]+(\\.[0-9]+)?')
),
errors AS (
  SELECT model_version, count(*) AS n, avg(p) AS mean_prediction, avg(a) AS mean_contacts,
         avg(abs(p - a)) AS mean_absolute_error, sqrt(avg((p - a) * (p - a))) AS root_mean_squared_error
  FROM reviewed GROUP BY model_version
),
versions AS (SELECT model_version, count(*) AS predictions FROM prediction_store GROUP BY model_version)
SELECT v.model_version, predictions, coalesce(n, 0) AS reviewed, mean_prediction, mean_contacts,
       mean_absolute_error, root_mean_squared_error
FROM versions v LEFT JOIN errors e ON e.model_version IS NOT DISTINCT FROM v.model_version"""

NOT_FEATURES = (
    "reference", "vehicle_id", "owner_correlation_id", "date_snapshot", "first_online_date", "constructor_warranty_end_date",
)
DRIFT_FEATURES = [c for c in COHORT_COLUMNS if c not in NOT_FEATURES]


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each listing feature has drifted since the months that the models learned from."""
    cohort = L.listing_cohort(Tables(spark, data_dir).listing_snapshots).distinct()
    rows = cohort.withColumn("zip_code", F.left("zip_code", F.lit(2)))
    return feature_drift(rows, DRIFT_FEATURES, F.col("date_snapshot") < F.lit(DRIFT_SINCE), run_folder(spark, "feature_drift"))
