"""Data contracts: declarative definitions of each table's schema and quality rules."""

from pathlib import Path

from contractlake.contracts.model import Contract, Field, load_contract

_CONTRACTS_DIR = Path(__file__).parent

YIELD = load_contract(_CONTRACTS_DIR / "yield.toml")
WEATHER = load_contract(_CONTRACTS_DIR / "weather.toml")
RELAXED_WEATHER = load_contract(_CONTRACTS_DIR / "weather_relaxed.toml")
ORDER_LINES = load_contract(_CONTRACTS_DIR / "order_lines.toml")

DATASETS = (YIELD, WEATHER)
MEASURES = tuple(field.name for field in WEATHER.fields_of_type("numeric"))

__all__ = [
    "DATASETS",
    "MEASURES",
    "ORDER_LINES",
    "RELAXED_WEATHER",
    "WEATHER",
    "YIELD",
    "Contract",
    "Field",
    "load_contract",
]
