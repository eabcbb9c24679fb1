"""Tax and payment fee rates used to calculate a sale's profit from its gross amount."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self


@dataclass(frozen=True)
class Rates:
    """Rates as fractions of the gross amount, looked up by exact string match.

    With a default of ``None``, an unmatched sale gets a null rate, and therefore null cost and profit.
    """

    tax_by_category: Mapping[str, float]
    default_tax: float | None
    fee_by_payment: Mapping[str, float]
    default_fee: float | None

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load rates from a JSON file containing an object with this class's four fields."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


# The retail chain's tax rates per product category and fee rates per payment method.
STANDARD_RATES = Rates(
    tax_by_category={"Acessórios": 0.1, "Eletrônicos": 0.075},
    default_tax=0.05,
    fee_by_payment={"Crédito": 0.05, "Débito": 0.05, "Boleto": 0.025, "Pix": 0.0},
    default_fee=None,
)
