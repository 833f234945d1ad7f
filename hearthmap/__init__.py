"""Property sales, map features and local price models on Apache Spark."""

from hearthmap.domain import MAINLAND, PROPERTY_TYPES, Box
from hearthmap.functions.projection import ENGLAND_AND_WALES, EPSG_3310
from hearthmap.operators.evaluation import CrossValidation
from hearthmap.operators.features import Closest, Count, PoiFeatures
from hearthmap.operators.market import Market
from hearthmap.operators.neighbourhoods import Growth
from hearthmap.operators.pricing import value_properties
from hearthmap.operators.transactions import transactions
from hearthmap.operators.valuation import Valuer
from hearthmap.session import build_session
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.price_database import PriceDatabase

__version__ = "0.2.0"

__all__ = [
    "ENGLAND_AND_WALES",
    "EPSG_3310",
    "MAINLAND",
    "PROPERTY_TYPES",
    "Box",
    "Closest",
    "Count",
    "CrossValidation",
    "Dataset",
    "Growth",
    "Market",
    "PoiFeatures",
    "PriceDatabase",
    "Valuer",
    "build_session",
    "transactions",
    "value_properties",
]
