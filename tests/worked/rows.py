"""Helpers for building source rows. Unspecified columns default to null."""

from datetime import date

from tests.builders import at

FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)
MID_MAY = date(2025, 5, 15)


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build row dicts for the space-separated `columns`, parsing `created_at` strings as timestamps."""
    records = (dict(zip(columns.split(), row, strict=True)) | constants for row in rows)
    return [
        row | {"created_at": at(row["created_at"])} if row.get("created_at") else row
        for row in records
    ]


def loans(columns: str, *rows: tuple, **constants) -> dict[str, list[dict]]:
    return {
        "operacoes_credito_cp_histo": table(
            f"num_operacao dt_processamento {columns}", *rows, **constants
        )
    }
