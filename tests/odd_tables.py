"""Small test tables with frequent edge cases and key skew: one customer accounts for a third of the rows.

All names, addresses and malformed values are synthetic.
"""

import datetime
import random

from tripcadence import schemas

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "nan",
    "OTHER",
    'say "hi", ok',
    "d'Água",
    "a\\b",
    "`x`.y",
    "～",
    "\U0001f68c",
)
EDGE_CASE_DATES = (
    None,
    "",
    "2023-02-30",
    "2024-1-5",
    "2024-01-05\n",
    " 2024-01-05",
    "0000-01-01",
    "05/01/2024",
    "2024",
)
EDGE_CASE_TIMES = (
    None,
    "",
    "24:00:00",
    "10:00",
    "10:00:00.5",
    "14h30",
    " 10:00:00",
    "23:59:60",
    "x" * 21,
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    "1,5",
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "\t5",
    " 7 ",
    "+3.",
    ".5",
    "-2",
    "0",
    "2.0e1",
)
BOUNDARY_NUMBERS = (
    "1.005",
    "-1.005",
    "0.004",
    "99999999.994",
    "99999999.995",
    "2147483647",
    "2147483648",
    "-2147483648",
)
STATES = ("SP", "SP", "SP", "RJ", "MG", "BA", "PR")
CITIES = (
    "Vila Alta",
    "Vila Alta",
    "Vila Alta",
    "Porto Novo",
    "Rio Manso",
    *(f"Cidade {n}" for n in range(9)),
)
REGIONS = ("Sudeste", "Sudeste", "Sul", "Norte")
START_DATE = datetime.date(2018, 9, 1)


def _make_travel_export(generator):
    rows = [generator.export_row() for _ in range(900)]
    rows += generator.sample(rows, 25)
    base_row = {
        **rows[0],
        "hora_compra": "10:00:00",
        "valor_total_passagem": "50",
        "quantidade_passagens": "1",
    }
    for email, dates, overrides in (
        ("ancient", ["0001-01-01"], {"genero": "only on a first purchase"}),
        ("calendar gap", ["1582-10-10"], {}),
        ("far future", ["9999-12-31"], {"hora_compra": "later"}),
        ("long pause", ["1985-03-01", "1985-03-02", "2018-12-31", "2019-01-01"], {}),
        ("never priced", ["2018-10-01", "2018-10-05"], {"valor_total_passagem": None}),
        ("never dated", ["soon", None], {}),
        ("stateless", ["2018-10-01"], dict.fromkeys(schemas.STATE_COLUMNS)),
    ):
        rows += [
            {**base_row, "email_cliente": email, "data_compra": date, **overrides}
            for date in dates
        ]
    return generator.numbered(rows)
