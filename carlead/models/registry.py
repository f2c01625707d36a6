"""Where fitted models and encoding tables are kept, and how they are saved and loaded."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from carlead.session import work_dir
from carlead.sources.catalog import missing_path

LEAD_MODEL = "lead_model"
CONTACTS_REGRESSOR = "contacts_regressor"
SEGMENT_MODELS = "segment_models"
ENCODERS = "encoders"


def model_home(spark: SparkSession, data_dir: str) -> str:
    """The models folder of one input data folder, under the shared working folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/models/{tag}"
