"""Business constants of the listing and lead jobs.

Every value here is a default: the operators take them as arguments so that a
caller can change the study range, the site or the product families without
touching code.
"""

from __future__ import annotations

import datetime as dt

# Default study range of the jobs, both ends inclusive.
DEFAULT_START = dt.date(2023, 11, 1)
DEFAULT_END = dt.date(2024, 5, 16)

# Outcome horizon in days after the snapshot, both ends inclusive (46 days).
HORIZON_DAYS = 45

# The marketplace's main site, the only one whose order lines count.
MAIN_SITE = "Site Auto"

# Partner event sources whose counters are left out of every outcome.
EXCLUDED_EVENT_SOURCES = (
    "classified:showcase:partner",
    "classified:newcar:web",
    "classified:newcar:mobile",
)

# Completion-quality codes that keep a counter row; NULL counts as "0".
ACCEPTED_COMPLETION_QUALITY = ("-1", "0")

# Counter kinds: event type and page of each outcome.
DISPLAYED = "CLASSIFIED_DISPLAYED"
CONTACT_EVENT_TYPES = ("PHONE_CLICKED", "EDIT_MAIL_CLICKED")
LISTING_PAGE = "LISTING"
DETAIL_PAGE = "DETAIL"

# Closure reasons that void an order line: cancellations and input errors.
VOID_CLOSURE_REASONS = ("Annulation de commande", "Annulation de la commande", "Erreur")

# Product families. PACK families carry a listing package; BASE adds the
# small-price tariff; ALL adds the paid options.
PACK_FAMILIES = ("Pack Annonces", "PAI", "Tarif", "Pack Petits Prix", "Vitrine")
SMALL_PRICE_FAMILY = "Tarif Petits Prix"
BASE_FAMILIES = PACK_FAMILIES + (SMALL_PRICE_FAMILY,)
ALL_FAMILIES = BASE_FAMILIES + (
    "Option de visibilité BoostVO",
    "Call Tracking",
    "Livraison",
    "ProPulse",
)

# Goods type of motorbike sellers and the label their packages get.
MOTO_GOODS_TYPE = "MOTO"
MOTO_PACKAGE_LABEL = "Pack MOTO"

# Package names folded into four tiers; any other label passes through.
PACKAGE_TIERS = {
    "FULL STOCK": "MOTO",
    "Forfait 7 annonces Internet": "FAI",
    "Forfait 20 annonces Internet": "FAI",
    "Forfait 50 annonces Internet": "FAI",
    "Forfait supérieur à 50 annonces Internet": "FAI",
    "Forfait 2 annonces": "FA",
    "Pack 8 annonces": "FA",
    "Pack 5 annonces": "FA",
    "Pack 2 annonces": "FA",
    "Tarif Petits Prix": "PETITS PRIX",
}

# Colour words, English then French, and the canonical French colour of each.
COLOR_TRANSLATIONS = {
    "blue": "bleu",
    "red": "rouge",
    "green": "vert",
    "yellow": "jaune",
    "orange": "orange",
    "purple": "violet",
    "pink": "rose",
    "gray": "gris",
    "grey": "gris",
    "black": "noir",
    "white": "blanc",
    "brown": "marron",
    "bleu": "bleu",
    "rouge": "rouge",
    "vert": "vert",
    "jaune": "jaune",
    "violet": "violet",
    "rose": "rose",
    "gris": "gris",
    "noir": "noir",
    "blanc": "blanc",
    "marron": "marron",
}

# Added to the model mean price before dividing, so a zero mean cannot fail.
TRIM_INDEX_EPSILON = 1e-6

# Boosting settings of every model: rounds, tree depth and learning rate.
BOOSTING_ROUNDS = 1000
BOOSTING_DEPTH = 6
BOOSTING_STEP = 0.1
