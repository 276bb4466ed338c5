"""Cleaning, staging and the model's training table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.rules import ML_SINCE, ml_window, passes_cleaning
from meterflow.schema import FEATURES, LABEL, RAW_NAMES, STAGING_RENAMES


def clean_trips(raw: DataFrame) -> DataFrame:
    """Raw rows passing the four quality rules, all 20 columns unchanged.

    Keeps rows with passenger_count > 0, trip_distance > 0, payment_type
    other than 6 (voided) and total_amount > 0; a NULL or NaN in any of them
    drops the row. Dates, other charges and zones are not checked, and
    repeated rows stay repeated. Applying it twice changes nothing.
    """
    return raw.where(passes_cleaning()).select(*RAW_NAMES)


def stg_trips(raw: DataFrame) -> DataFrame:
    """The staging model: cleaned rows, six columns renamed, passenger_count integral.

    The filter uses the stored double passenger count, so 0.4 passes and
    becomes 0; the count is rounded half away from zero before the cast.
    """
    cols = []
    for name in RAW_NAMES:
        if name == "passenger_count":
            cols.append(F.round(F.col(name)).cast("long").alias(name))
        else:
            cols.append(F.col(name).alias(STAGING_RENAMES.get(name, name)))
    return clean_trips(raw).select(*cols)


def ml_dataset(clean: DataFrame, as_of: dt.date | str, since: str = ML_SINCE) -> DataFrame:
    """Recent card and cash trips of the cleaned table.

    Pickups from ``since`` to the end of ``as_of``'s calendar year, payment
    type 1 or 2; all 20 columns unchanged.
    """
    return clean.where(ml_window(as_of, since))


def ml_features(ml: DataFrame) -> DataFrame:
    """The eleven model features and the label, unchanged, NULLs included."""
    return ml.select(*FEATURES, LABEL)
