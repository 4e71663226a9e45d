"""Schemas, column groups and the preprocessing recipe for the home-sales tables."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lintel.operators.feeds import CHANGE_KIND, feed_schema
from lintel.operators.impute import FillRule
from lintel.plans.recipe import Recipe

KEY = "id"
LABEL = "sale_price"
TARGET = "log_price"
NEIGHBORHOOD = "neighborhood"
DWELLING_CLASS = "ms_sub_class"

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()

# Feature columns and their types, in schema order.
FEATURE_TYPES = {
    "ms_sub_class": _INT,
    "ms_zoning": _TEXT,
    "lot_frontage": _DOUBLE,
    "lot_area": _LONG,
    "road_surface": _TEXT,
    "alley": _TEXT,
    "neighborhood": _TEXT,
    "overall_qual": _INT,
    "overall_cond": _INT,
    "year_built": _INT,
    "exterior_1st": _TEXT,
    "exterior_2nd": _TEXT,
    "mas_vnr_type": _TEXT,
    "mas_vnr_area": _DOUBLE,
    "exter_qual": _TEXT,
    "exter_cond": _TEXT,
    "bsmt_qual": _TEXT,
    "bsmt_cond": _TEXT,
    "bsmt_exposure": _TEXT,
    "bsmt_fin_type1": _TEXT,
    "bsmt_fin_sf1": _DOUBLE,
    "bsmt_fin_type2": _TEXT,
    "bsmt_fin_sf2": _DOUBLE,
    "bsmt_unf_sf": _DOUBLE,
    "total_bsmt_sf": _DOUBLE,
    "heating_qc": _TEXT,
    "central_air": _TEXT,
    "electrical": _TEXT,
    "first_flr_sf": _DOUBLE,
    "second_flr_sf": _LONG,
    "gr_liv_area": _LONG,
    "bsmt_full_bath": _DOUBLE,
    "bsmt_half_bath": _DOUBLE,
    "full_bath": _LONG,
    "half_bath": _LONG,
    "bedroom_abv_gr": _INT,
    "kitchen_abv_gr": _INT,
    "kitchen_qual": _TEXT,
    "tot_rms_abv_grd": _DOUBLE,
    "functional": _TEXT,
    "fireplaces": _INT,
    "fireplace_qu": _TEXT,
    "garage_type": _TEXT,
    "garage_yr_blt": _DOUBLE,
    "garage_finish": _TEXT,
    "garage_cars": _DOUBLE,
    "garage_area": _DOUBLE,
    "garage_qual": _TEXT,
    "garage_cond": _TEXT,
    "wood_deck_sf": _LONG,
    "open_porch_sf": _LONG,
    "enclosed_porch": _LONG,
    "screen_porch": _LONG,
    "pool_area": _LONG,
    "pool_qc": _TEXT,
    "fence": _TEXT,
    "misc_feature": _TEXT,
    "mo_sold": _INT,
    "yr_sold": _INT,
    "sale_type": _TEXT,
}

FEATURES = list(FEATURE_TYPES)
NUMBER_COLUMNS = [name for name, dtype in FEATURE_TYPES.items() if dtype != _TEXT]
NUMERIC = [name for name in NUMBER_COLUMNS if name != DWELLING_CLASS]

# Ratings, counts and dates; the other numeric features are continuous.
DISCRETE = [
    "overall_qual",
    "overall_cond",
    "bsmt_full_bath",
    "bsmt_half_bath",
    "full_bath",
    "half_bath",
    "bedroom_abv_gr",
    "kitchen_abv_gr",
    "tot_rms_abv_grd",
    "fireplaces",
    "garage_cars",
    "mo_sold",
    "yr_sold",
]
CONTINUOUS = [name for name in NUMERIC if name not in DISCRETE]

# The four ordinal scales, ordered from absent to best, and the columns that use each.
ABSENT = "NA"
_QUALITY_SCALE = [ABSENT, "Po", "Fa", "TA", "Gd", "Ex"]
_BASEMENT_FINISH_SCALE = [ABSENT, "Unf", "LwQ", "Rec", "BLQ", "ALQ", "GLQ"]
_EXPOSURE_SCALE = [ABSENT, "No", "Mn", "Av", "Gd"]
_FENCE_SCALE = [ABSENT, "MnWw", "GdWo", "MnPrv", "GdPrv"]
ORDINAL_SCALES = {
    "exter_qual": _QUALITY_SCALE,
    "exter_cond": _QUALITY_SCALE,
    "bsmt_qual": _QUALITY_SCALE,
    "bsmt_cond": _QUALITY_SCALE,
    "bsmt_exposure": _EXPOSURE_SCALE,
    "bsmt_fin_type1": _BASEMENT_FINISH_SCALE,
    "bsmt_fin_type2": _BASEMENT_FINISH_SCALE,
    "heating_qc": _QUALITY_SCALE,
    "kitchen_qual": _QUALITY_SCALE,
    "fireplace_qu": _QUALITY_SCALE,
    "garage_qual": _QUALITY_SCALE,
    "garage_cond": _QUALITY_SCALE,
    "fence": _FENCE_SCALE,
}
ORDINAL = list(ORDINAL_SCALES)

# Features that are collinear with another, mostly missing or weak predictors of price.
DROPPED = {
    "collinear": ["garage_yr_blt", "tot_rms_abv_grd", "first_flr_sf", "garage_cars"],
    "sparse": ["pool_qc", "misc_feature", "alley"],
    "weak": ["mo_sold", "yr_sold"],
}
NOMINAL = [
    name for name in FEATURES if name not in {*NUMERIC, *ORDINAL, *DROPPED["sparse"]}
]

# Outlier thresholds, in feet or square feet. Sales above any of them are excluded from training.
UPPER_BOUNDS = {
    "lot_frontage": 200,
    "lot_area": 100_000,
    "bsmt_fin_sf1": 4000,
    "total_bsmt_sf": 5000,
    "gr_liv_area": 4000,
}

# Columns where a missing value means the home lacks the feature, and those imputed by mode or mean.
FILLED_AS_ABSENT = [*ORDINAL, "garage_type", "garage_finish"]
FILLED_BY_LOCAL_MODE = [
    "mas_vnr_type",
    "ms_zoning",
    "exterior_1st",
    "exterior_2nd",
    "sale_type",
    "electrical",
    "functional",
]
FILLED_BY_LOCAL_MEAN = ["lot_frontage", "garage_area"]
FILLED_BY_MEAN = [
    "bsmt_half_bath",
    "bsmt_full_bath",
    "bsmt_fin_sf1",
    "bsmt_fin_sf2",
    "bsmt_unf_sf",
    "total_bsmt_sf",
    "mas_vnr_area",
]

# Features derived by summing columns, and the size columns that also get a presence indicator.
SUM_FEATURES = {
    "total_lot": ["lot_frontage", "lot_area"],
    "total_bsmt_fin": ["bsmt_fin_sf1", "bsmt_fin_sf2"],
    "total_sf": ["total_bsmt_sf", "second_flr_sf"],
    "total_bath": ["full_bath", "half_bath"],
    "total_porch": ["open_porch_sf", "enclosed_porch", "screen_porch"],
}
INDICATOR_COLUMNS = [
    "mas_vnr_area",
    "total_bsmt_fin",
    "total_bsmt_sf",
    "second_flr_sf",
    "wood_deck_sf",
    "total_porch",
]

RECIPE = Recipe(
    key=KEY,
    label=LABEL,
    target=TARGET,
    carried=[CHANGE_KIND],
    dropped=DROPPED,
    near_constant_percent=96,
    codes=[DWELLING_CLASS],
    discrete=DISCRETE,
    upper_bounds=UPPER_BOUNDS,
    fills=[
        FillRule("constant", FILLED_AS_ABSENT, value=ABSENT),
        FillRule("mode", FILLED_BY_LOCAL_MODE, by=NEIGHBORHOOD),
        FillRule("mean", FILLED_BY_LOCAL_MEAN, by=NEIGHBORHOOD),
        FillRule("mode", ["ms_zoning"], by=DWELLING_CLASS),
        FillRule("mean", FILLED_BY_MEAN),
    ],
    scales=ORDINAL_SCALES,
    totals=SUM_FEATURES,
    flags=INDICATOR_COLUMNS,
    learn_from="all",
)

_KEY_FIELD = StructField(KEY, _LONG)
_LABEL_FIELD = StructField(LABEL, _DOUBLE)
UNLABELLED_SCHEMA = StructType(
    [_KEY_FIELD, *(StructField(*f) for f in FEATURE_TYPES.items())]
)
LABELLED_SCHEMA = StructType([*UNLABELLED_SCHEMA, _LABEL_FIELD])
HOME_FEED_SCHEMA = feed_schema(UNLABELLED_SCHEMA)
PRICE_FEED_SCHEMA = feed_schema(StructType([_KEY_FIELD, _LABEL_FIELD]))

# Column headers in the source export, in the same order as LABELLED_SCHEMA.
_SOURCE_HEADERS = """
    Id MSSubClass MSZoning LotFrontage LotArea RoadSurface Alley Neighborhood OverallQual
    OverallCond YearBuilt Exterior1st Exterior2nd MasVnrType MasVnrArea ExterQual ExterCond BsmtQual
    BsmtCond BsmtExposure BsmtFinType1 BsmtFinSF1 BsmtFinType2 BsmtFinSF2 BsmtUnfSF TotalBsmtSF
    HeatingQC CentralAir Electrical 1stFlrSF 2ndFlrSF GrLivArea BsmtFullBath BsmtHalfBath FullBath
    HalfBath BedroomAbvGr KitchenAbvGr KitchenQual TotRmsAbvGrd Functional Fireplaces FireplaceQu
    GarageType GarageYrBlt GarageFinish GarageCars GarageArea GarageQual GarageCond WoodDeckSF
    OpenPorchSF EnclosedPorch ScreenPorch PoolArea PoolQC Fence MiscFeature MoSold YrSold SaleType
    SalePrice
"""
HEADER_MAPPING = dict(zip(_SOURCE_HEADERS.split(), LABELLED_SCHEMA.names, strict=True))


def standard_name(name: str) -> str:
    """Convert a CamelCase header to the recipe's snake_case, e.g. '1stFlrSF' to 'first_flr_sf'."""
    expanded_name = re.sub("^2nd", "Second", re.sub("^1st", "First", name))
    word_boundary = "(?<=[a-z])(?=[A-Z]|1st|2nd)|(?<=[A-Z])(?=[A-Z][a-z])"
    return re.sub(word_boundary, "_", expanded_name).lower()
