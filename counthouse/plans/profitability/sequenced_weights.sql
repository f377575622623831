-- The risk weights of every date, numbered and with repaired codes.
SELECT dt_processamento, c_mes,
       if(w.c_produto = '500101', replace(w.num_operacao, '500101', ''), w.num_operacao) AS num_operacao,
       try_cast(regexp_extract(w.c_produto, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS c_produto,
       c_nic, vl_oper, vl_rw, vl_rw_rent, vl_rwa, vl_imparidade, key_dgr,
       (row_number() OVER exposures)::INT AS chave, w.c_produto AS product_text
FROM rentabilidade_be_rwa_histo w
WINDOW exposures AS (
    PARTITION BY dt_processamento, w.num_operacao, w.c_produto, c_nic
    ORDER BY vl_oper DESC NULLS FIRST, vl_rw_rent DESC NULLS FIRST, vl_rw DESC NULLS FIRST,
             vl_rwa DESC NULLS FIRST, vl_imparidade DESC NULLS FIRST, key_dgr DESC NULLS FIRST,
             c_mes DESC NULLS FIRST
)
