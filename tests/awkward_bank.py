"""Generate a small banking dataset with a high density of edge cases.

All data is synthetic, including the personal details and the deliberately malformed messages.
Values are sampled from small sets of business-rule boundary values, so ties, duplicates, nulls
and near matches are common.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, timedelta

from counthouse.functions.dates import month_ends
from counthouse.plans.feed.decode import TOPIC_PREFIX
from tests.builders import at

# One month is missing, and one date falls mid-month.
DATES = [*month_ends(date(2024, 11, 1), date(2024, 12, 31)), date(2025, 5, 15)]
DATES += [
    *month_ends(date(2025, 2, 1), date(2025, 6, 30)),
    date(2025, 3, 31),
    *[date(2025, 5, 31)] * 3,
]
DAYS = [
    date(2025, 5, 31) - timedelta(days)
    for days in (-9, 0, 30, 31, 61, 90, 91, 180, 181, 270, 271)
]
DAYS += [date(1900, 1, 1)]
TIMESTAMPS = [
    at(day) + timedelta(minutes=minutes, microseconds=micros)
    for day in (
        "2025-03-31",
        "2025-05-25",
        "2025-06-01",
        "2025-06-10",
        "2025-06-24",
        "2025-06-30",
    )
    for minutes in (-30, 0, 30, 60, 1440)
    for micros in (-1, 0, 0, 1)
]
OPERATIONAL_ROW_COUNTS = {"customers": 40, "accounts": 25, "transactions": 600}
UNITS = [0, 1, 1, 1, 2, 3, 4, 5, 999_999_999]
PERSONS = [1, 1, 2, 3]
LOAN_PRODUCTS = [1, 1, 1, 2, 2, 3, 1402, 1808]
MARGIN_PRODUCTS = [1, 1, 2, 3, 4, 1804, 6867, 6867, 500101, 80001804]
AMOUNTS = [0, 0.01, 10, 10, 1250, 2500, -10.5]
WEIGHTS = [0, 0.35, 0.5, 1.25]
FIRST_NAMES = ["Ana", " ana ", "ANA", "", "Zoë", "Zoë", 'Jo "J"']
LAST_NAMES = [
    "Reis",
    "reis ",
    "Rei",
    "Reiss",
    "Ries",
    "Rels",
    "Re😀s",
    "",
    "R",
    "Ωμ",
    "Ων",
    "Sá",
    "Sá",
]
TRANSACTION_TYPES = [
    "DEPOSIT",
    "WITHDRAWAL",
    "TRANSFER",
    "TRANSFER",
    "TRANSFER",
    "transfer",
    "DEPOSIT ",
    "FEE",
]
STATUSES = ["COMPLETED", "COMPLETED", "COMPLETED", "PENDING", "FAILED", "REVERSED", ""]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    "plain words",
    "{}",
    '{"payload":{"op":"c","after":{"id":1',
    '{"op":"c","after":{"id":1}} trailing',
    '{"op":"c","after":{"id":1}},{"op":"c"}',
    '[{"op":"c","after":{"id":1}}]',
    '{"op":"c","after":{}}',
    '{"op":"c","after":[1]}',
    '{"op":"c","after":"{\\"id\\":1}"}',
    '{"payload":{},"op":"c","after":{"id":1}}',
]


class EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        operation_ids = [*(str(number) for number in range(1, 25)), "", "é", "😀", "￮"]
        return {
            "bank_changes": [
                self._message(msg_id) for msg_id in self.random.sample(range(5000), 700)
            ],
            **{
                f"bank_{name}": self._operational(name, size)
                for name, size in OPERATIONAL_ROW_COUNTS.items()
            },
            "operacoes_credito_cp_histo": self._rows(
                400,
                num_operacao=operation_ids,
                dt_processamento=DATES,
                num_operacao_ant=[None] * 300 + operation_ids + ["unknown"],
                c_nuc=UNITS,
                c_nic=PERSONS,
                c_produto=LOAN_PRODUCTS,
                c_situacao=[1, 1, 2, 11, 11, 15, 16, 99],
                vl_emprestimo=AMOUNTS,
                vl_devedor=AMOUNTS,
                vl_total_util=AMOUNTS,
                num_total_prest=[0, 12],
                c_period_cobr_utiliz=["M", "", "1900-01-01"],
                dt_abertura=DAYS,
                dt_ult_prest=DAYS[:3] + DAYS[-1:] * 9,
                dt_ini_incump=DAYS,
                dt_carregamento=DAYS[:2],
            ),
            "nuc_histo": self._rows(
                120, c_nuc=UNITS, dt_processamento=DATES, c_orgao_resp=range(7)
            ),
            "preaprovados_nic_limites_histo": self._rows(
                50,
                c_nic=PERSONS,
                dt_processamento=DAYS,
                c_categoria=[32, 32, 7],
                vl_risco_disponivel=AMOUNTS,
            ),
            "a_resumo_nuc_fm": self._rows(
                9, nuc=UNITS, num_contribuinte=["100", "200"], cod_balcao_resp=range(7)
            ),
            "operacoes_margens_histo": self._rows(
                500,
                num_operacao=[1, 2, 3, 75001012],
                dt_referencia=DATES,
                c_produto=MARGIN_PRODUCTS,
                c_nic=PERSONS[:3],
                c_nuc=UNITS,
                c_moeda=["EUR", "USD"],
                c_aplicacao=[
                    "CREDITO",
                    "GARANTIAS",
                    "ESTRANG",
                    "estrang",
                    "GARANTIAS ",
                ],
                vl_saldo_medio=[*AMOUNTS[:-1], -7.77],
                vl_saldo_fim_periodo=AMOUNTS[:3],
                vl_margem=[0, *AMOUNTS],
            ),
            "rentabilidade_be_rwa_histo": self._rows(
                600,
                num_operacao=[
                    "1",
                    "2",
                    "3",
                    "01",
                    "5001011",
                    "5001012",
                    "50010175001012",
                ],
                dt_processamento=[date(2024, 12, 24), *DATES[2:]],
                c_mes=[202503, 202505],
                c_produto=[
                    "1",
                    " 1 ",
                    "1.0",
                    "N/D",
                    "1804",
                    "80001804",
                    "500101",
                    "500101",
                    "500101 ",
                ],
                c_nic=PERSONS[:3],
                vl_oper=AMOUNTS[:3],
                vl_rw=WEIGHTS,
                vl_rw_rent=[None, *WEIGHTS],
                vl_rwa=AMOUNTS[:2],
                vl_imparidade=AMOUNTS[:2],
                key_dgr=["k", "k", "kf", "kF", "kf ", ""],
            ),
            "comissoes_consolidada_histo": self._rows(
                200,
                c_nuc=UNITS,
                dt_processamento=DATES,
                c_mes=[202504, 202505],
                c_produto=MARGIN_PRODUCTS,
                c_item=[1, 2, 3],
                vl_comissao=AMOUNTS,
            ),
            "lookup_lists": [
                {"list_name": name, **row}
                for name, rows in self._lookups().items()
                for row in rows
            ],
        }

    def _pick(self, values: Sequence, null_probability: float = 0.0):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(values)
        )

    def _rows(self, count: int, **column_choices: Sequence) -> list[dict]:
        """Generate random rows in which any column may be null, duplicating every tenth row."""
        rows = [
            {
                name: self._pick(choices, 0.06)
                for name, choices in column_choices.items()
            }
            for _ in range(count)
        ]
        return rows + rows[::10]

    def _lookups(self) -> dict[str, list[dict]]:
        days = [date(2024, 12, 1) + timedelta(offset) for offset in range(212)] + [
            date(2025, 4, 30)
        ]
        product_categories = [
            (1, 1),
            (1, 1),
            (2, 2),
            (2, 3),
            (3, 3),
            (1804, 1),
            (80001804, 1),
            (500101, 1),
            (None, 1),
        ]
        return {
            "l_orgao": self._rows(
                9,
                c_orgao_resp=range(6),
                d_orgao_resp="AB",
                c_area=[1, 1, 2, 2, 3],
                c_regiao=[1, 2],
                c_rede=[1, 2],
            ),
            "l_area": [{"c_area": 1, "d_area": "North"}, {"c_area": 2}],
            "l_regiao": [{"c_regiao": code, "d_regiao": "Coast"} for code in (1, 2, 2)],
            "l_rede": [
                {"c_rede": 1, "d_rede": "Retail"},
                {"c_rede": 2, "d_rede": "Firms"},
            ],
            "l_situacao": [
                {"c_situacao": code, "d_situacao": "label"}
                for code in (1, 2, 11, 11, 15, 16)
            ],
            "l_produto_histo": self._rows(
                60,
                c_produto=LOAN_PRODUCTS,
                dt_referencia=sorted(set(DATES)),
                d_produto="PQ",
                c_subfammis=[1, 1, 51],
            ),
            "l_produto": [
                {"c_produto": code, "c_grande_rubrica_agr": category}
                for code, category in product_categories
            ],
            "comissoes_l_itens": [{"c_item": item} for item in (1, 2, 2, None)],
            "rentabilidade_be_param": [
                {
                    "dt_processamento": day,
                    "taxa_nvl_cap_proprio": self._pick([0.08, 0.105], 0.1),
                }
                for day in DATES[1:-1]
            ],
            "l_dia": [
                {"c_dia": day, "c_trim": day.year * 10 + (day.month + 2) // 3}
                for day in days
            ],
            "t_dia": [
                {"prox_fim_mes": day}
                for day in month_ends(days[0], date(2025, 6, 30)) * 2
            ],
        }

    def _row(self, table: str, row_id: int) -> dict:
        pick = self._pick
        fields = {
            "customers": {
                "first_name": pick(FIRST_NAMES),
                "last_name": pick(LAST_NAMES),
                "email": pick(["ana", " ANA", "ana+bank", "", "+x", *"bcdefghijk"])
                + f"@{row_id}.test",
            },
            "accounts": {
                "customer_id": pick([1, 1, 1, 2, 3, 99]),
                "account_type": pick(["CHECKING", "CHECKING", "SAVINGS"]),
                "balance": pick(AMOUNTS[:4] + AMOUNTS[-1:]),
                "currency": pick(["USD", "USD", "EUR", ""]),
            },
            "transactions": {
                "account_id": pick([1] * 10 + list(range(30))),
                "txn_type": pick(TRANSACTION_TYPES),
                "amount": pick(AMOUNTS),
                "related_account_id": pick([1] * 10 + list(range(30)), 0.1),
                "status": pick(STATUSES),
            },
        }
        return {"id": row_id, **fields[table], "created_at": pick(TIMESTAMPS, 0.05)}

    def _operational(self, table: str, size: int) -> list[dict]:
        return [self._row(table, row_id) for row_id in range(2, size)]

    def _as_json(self, name: str, value):
        """Encode a field in a random format the CDC feed may emit, including unparseable ones."""
        if name == "created_at" and value:
            micros = (value - at("1970-01-01")) // timedelta(microseconds=1)
            iso_with_offset = f"{value + timedelta(hours=1):%Y-%m-%dT%H:%M:%S.%f}+01:00"
            value = self._pick(
                [micros, f"{value:%Y-%m-%dT%H:%M:%S.%f}Z", iso_with_offset]
            )
        if isinstance(value, int | float) and self.random.random() < 0.1:
            return self._pick([str(value), str(value), "n/a", True, 1.5])
        return self._pick([value], 0.03)

    def _message(self, msg_id: int) -> dict:
        table = self._pick(
            ["customers", "accounts", "accounts", "transactions", "transactions"]
        )
        row = self._row(table, self._pick([1] * 8 + list(range(16)) + [2**40 + 1]))
        if self.random.random() < 0.9:
            row["created_at"] = TIMESTAMPS[row["id"] % len(TIMESTAMPS)]
        if table == "customers" and msg_id % 2:
            row["email"] = row["email"].partition("@")[0].strip() + "@shared.test"
        fields = {name: self._as_json(name, value) for name, value in row.items()}
        fields.pop(self._pick(list(fields), 0.9), None)
        if self.random.random() < 0.2:
            fields[self._pick(["channel", "ID", "a.b"])] = self._pick(
                ["app", 1, 1e30, False, None, {}, [1]]
            )

        op = self._pick(["r", "c", "c", "u", "u", "u", "d", "t"], 0.03)
        committed_ms = int(self._pick(TIMESTAMPS).timestamp() * 1000)
        envelope = {
            "op": op,
            "before": fields if op == "d" else None,
            "after": None if op == "d" else fields,
            "source": {
                "lsn": self._as_json("lsn", self.random.randrange(60)),
                "ts_ms": self._as_json("ts_ms", committed_ms),
            },
        }
        body = self._pick(
            [
                envelope,
                {"schema": {}, "payload": envelope},
                {"payload": None, **envelope},
            ]
        )
        value = json.dumps(
            body, indent=self._pick([None, 1]), ensure_ascii=self._pick([True, False])
        )
        return {
            "msg_id": msg_id,
            "topic": self._pick([TOPIC_PREFIX] * 30 + ["banking_server.archive."])
            + table,
            "msg_ts": self._pick(TIMESTAMPS),
            "msg_key": self._pick([f'{{"id":{row["id"]}}}'], 0.05),
            "msg_value": (
                self._pick(MALFORMED_VALUES) if self.random.random() < 0.12 else value
            ),
        }
