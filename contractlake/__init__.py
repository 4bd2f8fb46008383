"""Contract-driven bronze, silver and gold tables of crop yield and weather, on Spark."""

from contractlake.contracts import WEATHER, YIELD, Contract, Field, load_contract
from contractlake.operators.cleaning import clean
from contractlake.operators.validation import explain_failures, validate
from contractlake.plans.layers import (
    build_gold,
    clean_silver,
    ingest_bronze,
    rebuild_gold,
    rebuild_silver,
)
from contractlake.plans.lot_codes import merge_lot_codes
from contractlake.session import create_session
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.lake import Lake

__all__ = [
    "WEATHER",
    "YIELD",
    "Contract",
    "Deliveries",
    "Field",
    "Lake",
    "build_gold",
    "clean",
    "clean_silver",
    "create_session",
    "explain_failures",
    "ingest_bronze",
    "load_contract",
    "merge_lot_codes",
    "rebuild_gold",
    "rebuild_silver",
    "validate",
]
