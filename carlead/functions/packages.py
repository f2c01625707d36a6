"""Package tier recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carlead import config


def package_tier(label: Column, tiers: Mapping[str, str] = config.PACKAGE_TIERS) -> Column:
    """Fold package names into tiers, exactly and case-sensitively; other labels (NULL too) pass."""
    result = None
    for tier in dict.fromkeys(tiers.values()):
        members = [name for name, t in tiers.items() if t == tier]
        result = (F.when if result is None else result.when)(label.isin(*members), F.lit(tier))
    return label if result is None else result.otherwise(label)
