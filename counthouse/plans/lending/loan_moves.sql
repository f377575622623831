-- Each loan's move from one month-end to the next.
-- uses: loan_states
SELECT a.dt_processamento, a.c_produto, a.vl_devedor, a.state AS from_state, coalesce(b.state, 'gone') AS to_state
FROM loan_states a
LEFT JOIN loan_states b ON b.num_operacao = a.num_operacao AND b.dt_processamento = a.next_month_end
WHERE a.dt_processamento < a.latest
