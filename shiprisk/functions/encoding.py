"""Fixed serving encodings of categorical inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serving codes of the four shipping modes; anything else encodes as 0.0.
SHIPPING_MODE_CODES = {
    "Standard Class": 0.0,
    "First Class": 1.0,
    "Second Class": 2.0,
    "Same Day": 3.0,
}

SHIPPING_MODES = list(SHIPPING_MODE_CODES)


def encode_mode(col, mapping: dict[str, float] | None = None, default: float = 0.0) -> Column:
    """Map exact mode text to its code; unknown, mis-cased, padded or NULL text
    gets ``default``. Compiles to one CASE expression."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = mapping or SHIPPING_MODE_CODES
    expr = None
    for text, code in mapping.items():
        expr = (F.when(c == F.lit(text), F.lit(float(code))) if expr is None
                else expr.when(c == F.lit(text), F.lit(float(code))))
    return expr.otherwise(F.lit(float(default)))
