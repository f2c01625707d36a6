"""Declared schemas of the marketplace tables and of the built tables.

Reading with a declared schema keeps types stable across files and sources
(Parquet, CSV, JDBC) and lets Spark prune columns before it reads them.
"""

from __future__ import annotations

# The 54 listing columns that the new-listing cohort and both built tables keep.
COHORT_FIELDS = [
    ("reference", "string"),
    ("vehicle_id", "string"),
    ("owner_correlation_id", "string"),
    ("date_snapshot", "date"),
    ("first_online_date", "date"),
    ("constructor_warranty_end_date", "date"),
    ("vehicle_make", "string"),
    ("vehicle_model", "string"),
    ("vehicle_commercial_name", "string"),
    ("vehicle_version", "string"),
    ("vehicle_trim_level", "string"),
    ("vehicle_category", "string"),
    ("vehicle_gearbox", "string"),
    ("vehicle_energy", "string"),
    ("vehicle_motorization", "string"),
    ("vehicle_external_color", "string"),
    ("vehicle_internal_color", "string"),
    ("vehicle_condition", "string"),
    ("vehicle_pollution_norm", "string"),
    ("vehicle_crit_air", "string"),
    ("zip_code", "string"),
    ("customer_type", "string"),
    ("good_deal_badge", "string"),
    ("mileage_badge", "string"),
    ("vehicle_first_hand", "boolean"),
    ("autoviza_display", "boolean"),
    ("initial_price", "decimal(18,2)"),
    ("price", "decimal(18,2)"),
    ("vehicle_brut_quotation", "decimal(18,2)"),
    ("vehicle_refined_quotation", "decimal(18,2)"),
    ("vehicle_year", "int"),
    ("vehicle_doors", "int"),
    ("vehicle_seats", "int"),
    ("vehicle_owners", "int"),
    ("vehicle_power_din", "int"),
    ("vehicle_rated_horse_power", "int"),
    ("vehicle_cubic", "int"),
    ("vehicle_mileage", "int"),
    ("vehicle_average_mileage", "int"),
    ("manufacturer_warranty_duration", "int"),
    ("network_warranty_duration", "int"),
    ("pictures_data_count", "int"),
    ("pictures_data_count_valid", "int"),
    ("pictures_data_count_valid_photosphere", "int"),
    ("pictures_data_count_valid360_exterieur", "int"),
    ("vehicle_co2", "double"),
    ("vehicle_trunk_volume", "double"),
    ("vehicle_length", "double"),
    ("vehicle_height", "double"),
    ("vehicle_weight", "double"),
    ("vehicle_reliability_index", "double"),
    ("good_deal_rate", "double"),
    ("good_deal_badge_value", "double"),
    ("mileage_badge_value", "double"),
]

# Load-day partition columns, held as text (padding varies).
PARTITION_FIELDS = [("year", "string"), ("month", "string"), ("day", "string")]

SNAPSHOT_FIELDS = (
    COHORT_FIELDS
    + [("vehicle_first_circulation_date", "date"), ("f_status_online", "boolean")]
    + PARTITION_FIELDS
)

COUNTER_FIELDS = [
    ("classified_ref", "string"),
    ("date_snapshot", "date"),
    ("nb_occurence_total", "bigint"),
    ("event_type", "string"),
    ("event_page", "string"),
    ("completion_quality", "string"),
    ("event_source", "string"),
] + PARTITION_FIELDS

SUBSCRIPTION_FIELDS = [
    ("ccl_numero", "string"),
    ("ccl_type_de_bien", "string"),
    ("pk_produit_id", "bigint"),
    ("commande_date_de_debut", "date"),
    ("commande_date_de_fin", "date"),
    ("commande_site_label", "string"),
    ("commande_motif_de_fermeture", "string"),
    ("commande_volume_forfait", "int"),
    ("commande_quantity", "int"),
    ("commande_prix_total", "decimal(18,2)"),
]

PRODUCT_FIELDS = [
    ("pk_produit_id", "bigint"),
    ("produit_nom", "string"),
    ("produit_type_vitrine", "string"),
    ("product_famille_de_produit", "string"),
]

CATALOG_FIELDS = PARTITION_FIELDS + [
    ("v_label", "string"),
    ("v_version_id", "string"),
    ("v_specs_price", "double"),
    ("r_model", "string"),
    ("r_make", "string"),
    ("r_commercial_model", "string"),
    ("v_start_date", "date"),
    ("v_end_date", "date"),
]

VEHICLE_FIELDS = [
    ("vehicle_id", "string"),
    ("nb_options", "int"),
    ("options", "string"),
    ("total_options_price", "decimal(18,2)"),
]

PREDICTION_FIELDS = [
    ("reference", "string"),
    ("final_prediction", "string"),
    ("model_version", "string"),
    ("written_at", "timestamp"),
]

# Columns that the built tables add to the 54 cohort columns.
OPTION_COLUMNS = ["nb_options", "options", "total_options_price"]
PACKAGE_COLUMNS = ["ccl_type_de_bien", "niveau_pack"]
SPEND_COLUMNS = ["nb_place_parking", "selection_pack", "total_price", "total_price_hors_option"]
OUTCOME_COLUMNS = ["nb_ic", "nb_listing", "nb_detail"]
INFERENCE_EXTRA = OPTION_COLUMNS + PACKAGE_COLUMNS + SPEND_COLUMNS
TRAINING_EXTRA = INFERENCE_EXTRA + OUTCOME_COLUMNS

TRAINING_FIELDS = COHORT_FIELDS + [
    ("nb_options", "int"),
    ("options", "string"),
    ("total_options_price", "decimal(18,2)"),
    ("ccl_type_de_bien", "string"),
    ("niveau_pack", "string"),
    ("nb_place_parking", "bigint"),
    ("selection_pack", "int"),
    ("total_price", "decimal(28,2)"),
    ("total_price_hors_option", "decimal(28,2)"),
    ("nb_ic", "bigint"),
    ("nb_listing", "bigint"),
    ("nb_detail", "bigint"),
]
INFERENCE_FIELDS = TRAINING_FIELDS[: len(TRAINING_FIELDS) - len(OUTCOME_COLUMNS)]

DOCUMENT_FIELDS = [
    ("doc_id", "bigint"),
    ("text", "string"),
    ("lang", "string"),
    ("source", "string"),
    ("n_chars", "bigint"),
]

TABLE_FIELDS = {
    "documents": DOCUMENT_FIELDS,
    "listing_snapshots": SNAPSHOT_FIELDS,
    "event_counters": COUNTER_FIELDS,
    "subscriptions": SUBSCRIPTION_FIELDS,
    "products": PRODUCT_FIELDS,
    "vehicle_catalog": CATALOG_FIELDS,
    "vehicles": VEHICLE_FIELDS,
    "prediction_store": PREDICTION_FIELDS,
}


def ddl(fields: list[tuple[str, str]]) -> str:
    """A Spark DDL schema string, e.g. ``"reference STRING, price DECIMAL(18,2)"``."""
    return ", ".join(f"`{name}` {kind.upper()}" for name, kind in fields)


def names(fields: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in fields]


COHORT_COLUMNS = names(COHORT_FIELDS)
SNAPSHOT_COLUMNS = names(SNAPSHOT_FIELDS)
COUNTER_COLUMNS = names(COUNTER_FIELDS)
TRAINING_COLUMNS = names(TRAINING_FIELDS)
INFERENCE_COLUMNS = names(INFERENCE_FIELDS)
