"""Explicit schemas for every source. Nothing is inferred, so bad input cannot change a column's type."""

from collections.abc import Mapping

from counthouse.functions.money import MONEY, RATE

type Columns = Mapping[str, str]

MESSAGE_SCHEMA: Columns = {
    "msg_id": "bigint",
    "topic": "string",
    "msg_ts": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

# Operational database tables captured by the change feed.
OPERATIONAL_SCHEMAS: Mapping[str, Columns] = {
    "customers": {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "created_at": "timestamp",
    },
    "accounts": {
        "id": "bigint",
        "customer_id": "bigint",
        "account_type": "string",
        "balance": MONEY,
        "currency": "string",
        "created_at": "timestamp",
    },
    "transactions": {
        "id": "bigint",
        "account_id": "bigint",
        "txn_type": "string",
        "amount": MONEY,
        "related_account_id": "bigint",
        "status": "string",
        "created_at": "timestamp",
    },
}

LOAN_SCHEMA: Columns = {
    "num_operacao": "string",
    "dt_processamento": "date",
    "num_operacao_ant": "string",
    "c_nuc": "bigint",
    "c_nic": "bigint",
    "c_produto": "bigint",
    "c_situacao": "int",
    "vl_emprestimo": MONEY,
    "vl_devedor": MONEY,
    "vl_total_util": MONEY,
    "num_total_prest": "int",
    "prazo_carencia": "int",
    "prazo_amortiz": "int",
    "c_period_cobr_utiliz": "string",
    "dt_abertura": "date",
    "dt_vencimento": "date",
    "dt_prim_utilizacao": "date",
    "dt_ult_prest": "date",
    "dt_prox_prest": "date",
    "dt_ini_incump": "date",
    "dt_carregamento": "date",
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "bank_changes": MESSAGE_SCHEMA,
    **{f"bank_{name}": columns for name, columns in OPERATIONAL_SCHEMAS.items()},
    "operacoes_credito_cp_histo": LOAN_SCHEMA,
    "operacoes_credito_cp_global_histo": LOAN_SCHEMA,
    "nuc_histo": {
        "c_nuc": "bigint",
        "dt_processamento": "date",
        "c_orgao_resp": "bigint",
    },
    "preaprovados_nic_limites_histo": {
        "c_nic": "bigint",
        "dt_processamento": "date",
        "c_categoria": "int",
        "vl_risco_disponivel": MONEY,
    },
    "a_resumo_nuc_fm": {
        "nuc": "bigint",
        "num_contribuinte": "string",
        "cod_gestor_nuc": "bigint",
        "cod_balcao_resp": "bigint",
        "nome_nuc": "string",
    },
    "operacoes_margens_histo": {
        "num_operacao": "bigint",
        "dt_referencia": "date",
        "c_produto": "bigint",
        "c_nic": "bigint",
        "c_nuc": "bigint",
        "c_moeda": "string",
        "c_aplicacao": "string",
        "vl_saldo_medio": MONEY,
        "vl_saldo_fim_periodo": MONEY,
        "vl_margem": MONEY,
    },
    "rentabilidade_be_rwa_histo": {
        "num_operacao": "string",
        "dt_processamento": "date",
        "c_mes": "int",
        "c_produto": "string",
        "c_nic": "bigint",
        "vl_oper": MONEY,
        "vl_rw": RATE,
        "vl_rw_rent": RATE,
        "vl_rwa": MONEY,
        "vl_imparidade": MONEY,
        "key_dgr": "string",
    },
    "comissoes_consolidada_histo": {
        "c_nuc": "bigint",
        "dt_processamento": "date",
        "c_mes": "int",
        "c_produto": "bigint",
        "c_item": "bigint",
        "vl_comissao": MONEY,
    },
}

# Small lookup tables, delivered in one combined table and identified by its `list_name` column.
LOOKUP_SCHEMAS: Mapping[str, Columns] = {
    "l_orgao": {
        "c_orgao_resp": "bigint",
        "d_orgao_resp": "string",
        "c_area": "bigint",
        "c_regiao": "bigint",
        "c_rede": "bigint",
    },
    "l_area": {"c_area": "bigint", "d_area": "string"},
    "l_regiao": {"c_regiao": "bigint", "d_regiao": "string"},
    "l_rede": {"c_rede": "bigint", "d_rede": "string"},
    "l_situacao": {"c_situacao": "int", "d_situacao": "string"},
    "l_produto_histo": {
        "c_produto": "bigint",
        "dt_referencia": "date",
        "d_produto": "string",
        "c_subfammis": "int",
    },
    "l_produto": {"c_produto": "bigint", "c_grande_rubrica_agr": "int"},
    "comissoes_l_itens": {"c_item": "bigint"},
    "rentabilidade_be_param": {
        "dt_processamento": "date",
        "taxa_nvl_cap_proprio": RATE,
    },
    "l_dia": {"c_dia": "date", "c_trim": "int"},
    "t_dia": {"c_dia": "date", "prox_fim_mes": "date"},
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
