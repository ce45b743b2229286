"""Observation-mode codes and their two-letter labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mode code -> label of the CO2 product: nadir, glint, target, transition, snapshot area map.
CO2_MODES: dict[int, str] = {0: "ND", 1: "GL", 2: "TG", 3: "XS", 4: "AM"}
# Mode code -> label of the fluorescence product, where snapshot mode is code 3.
SIF_MODES: dict[int, str] = {0: "ND", 1: "GL", 2: "TG", 3: "AM", 4: "XS"}
# Label of any code missing from a map.
UNKNOWN_MODE = "UN"

PRODUCT_MODES: dict[str, dict[int, str]] = {"co2": CO2_MODES, "sif": SIF_MODES}


def mode_code_of(label: str, modes: Mapping[int, str]) -> list[int]:
    """All codes that carry a label in a mode map."""
    return sorted(code for code, name in modes.items() if name == label)


def decode_mode(code: Column, modes: Mapping[int, str], unknown: str = UNKNOWN_MODE) -> Column:
    """Label of a numeric mode code, `unknown` for codes not in the map (and for null)."""
    pairs: list[Column] = []
    for k, v in sorted(modes.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code.cast("int")), F.lit(unknown))
